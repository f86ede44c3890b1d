from panelmill.plans.upkeep import cell_table, merge_observations
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_COUNTRIES
from tests.support import assert_rows, work_done


def test_large_batch_is_upserted_with_bounded_task_size(spark, records, tmp_path):
    table = cell_table(spark, tmp_path)
    with work_done(spark) as metrics:
        merge_observations(table, records())
        merge_observations(table, records(N_CELLS, N_COUNTRIES // 2, "2"))
        counts = table.read().groupBy("merge_action", "value").count()
        assert_rows(
            counts, [("kept", 1.0, N_CELLS // 2), ("updated", 2.0, N_CELLS // 2)]
        )
    assert metrics["rows_per_task"] < MAX_ROWS_PER_TASK

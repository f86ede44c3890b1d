from panelmill.streaming.daily_stats import stats_table, update_stats
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, work_done


def test_task_size_stays_bounded_for_large_single_day_batch(spark, records, tmp_path):
    with work_done(spark) as metrics:
        update_stats(records().union(records(n_countries=5)), tmp_path)
    assert_rows(
        stats_table(spark, tmp_path).read().select("n_records"),
        [(N_COUNTRIES,)] * N_INDICATORS,
    )
    assert metrics["rows_per_task"] < MAX_ROWS_PER_TASK

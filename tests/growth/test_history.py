from pyspark.sql.functions import count, expr

from panelmill.plans.history import cell_versions
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_INDICATORS
from tests.support import assert_rows, work_done


def test_history_uses_one_shuffle_with_bounded_task_size(spark, records):
    revisions = records(N_CELLS, 2, "2").withColumn(
        "fetched_at", expr("timestamp '2020-02-01'")
    )
    with work_done(spark) as metrics:
        versions = cell_versions(records().union(revisions).union(revisions))
        counts = versions.groupBy("version_no", "value").agg(
            count("*"), count("valid_to")
        )
        assert_rows(
            counts, [(1, 1.0, N_CELLS, 2 * N_INDICATORS), (2, 2.0, 2 * N_INDICATORS, 0)]
        )
    assert (
        metrics["rows_shuffled"] < 1.05 * N_CELLS
        and metrics["rows_per_task"] < MAX_ROWS_PER_TASK
    )

from pyspark.sql.functions import col, lit

from panelmill.sources.observations import wb_indicator_panel
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS
from tests.support import assert_rows, work_done


def test_hot_key_revisions_are_deduplicated_before_shuffle(spark, records, catalog):
    hot_key = {
        "indicator_id": lit("0"),
        "country": col("country").withField("value", lit("land 0")),
    }
    observations = records().union(records(N_CELLS, 2500, "id").withColumns(hot_key))
    with work_done(spark) as metrics:
        counts = (
            wb_indicator_panel(observations, catalog, "survey")
            .values()
            .groupBy("value")
            .count()
        )
        assert_rows(counts, [(1.0, N_CELLS - 1), (99_999.0, 1)])
    assert (
        metrics["rows_shuffled"] < 1.05 * N_CELLS
        and metrics["rows_per_task"] < MAX_ROWS_PER_TASK
    )

from panelmill.sources.observations import wb_indicator_panel
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_INDICATORS
from tests.support import assert_rows, work_done


def test_survey_panel_shuffles_once_with_bounded_task_size(spark, records, catalog):
    feed = (
        records().union(records(N_CELLS, 3, "2")).union(records(2 * N_CELLS, 1, "NULL"))
    )
    with work_done(spark) as metrics:
        counts = (
            wb_indicator_panel(feed, catalog, "survey")
            .values()
            .groupBy("value")
            .count()
        )
        assert_rows(
            counts, [(1.0, N_CELLS - 3 * N_INDICATORS), (2.0, 2 * N_INDICATORS)]
        )
    assert (
        metrics["rows_shuffled"] < 1.05 * N_CELLS
        and metrics["rows_per_task"] < MAX_ROWS_PER_TASK
    )

from panelmill.operators.themes import (
    Theme,
    indicator_statistics,
    top_indicator_per_theme,
)
from panelmill.sources.observations import wb_indicator_panel
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, work_done


def test_top_indicators_are_computed_from_feed_with_bounded_task_size(
    spark, records, catalog
):
    with work_done(spark) as metrics:
        panel = wb_indicator_panel(
            records(value=f"id % {N_INDICATORS}"), catalog, "survey"
        ).pinned()
        top_indicators = top_indicator_per_theme(
            indicator_statistics(panel), [Theme("share 1", "first")]
        )
        assert_rows(
            top_indicators.select("indicator", "median_value", "n_values"),
            [("share 19", 19.0, N_COUNTRIES)],
        )
    assert metrics["rows_per_task"] < MAX_ROWS_PER_TASK

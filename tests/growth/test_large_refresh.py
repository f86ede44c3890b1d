import pytest

from panelmill.operators.changes import merge_cells
from panelmill.operators.panel import Panel, make_indicators
from panelmill.sources.observations import revised_cells
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_INDICATORS
from tests.support import assert_rows, settings, work_done


def test_large_refresh_finds_revised_cells_in_one_shuffle(spark, records, catalog):
    late_records = records(0, 1000, "2")
    feed = late_records.union(records(N_CELLS).where("indicator_id != '0'")).union(
        records(2 * N_CELLS, 1, "NULL")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}), work_done(
        spark
    ) as metrics:
        revised = revised_cells(late_records, feed, catalog).selectExpr(
            "indicator = 'share 0' AS is_first", "value"
        )
        expected_retained = [(True, 2.0, 999), (False, 1.0, 999 * (N_INDICATORS - 1))]
        expected_deleted = [(True, None, 1), (False, None, N_INDICATORS - 1)]
        assert_rows(
            revised.groupBy("is_first", "value").count(),
            expected_retained + expected_deleted,
        )
    assert (
        metrics["rows_shuffled"] < 1.35 * N_CELLS
        and metrics["rows_per_task"] < MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("add", "merged"), [(True, ("A", 6.0, 2.0, 7.0)), (False, ("A", 5.0, None, 7.0))]
)
def test_merge_cells_upserts_into_panel_rows(frame, any_scale, add, merged):
    existing = frame(
        [("A", 1.0, 2.0), ("B", 3.0, None)], "area string, x double, y double"
    )
    rows = [("A", "x", 5.0), ("A", "y", None), ("A", "z", 7.0), ("C", "y", 8.0)]
    cells = frame(rows, "area string, indicator string, value double").selectExpr(
        "*", "'s' AS source"
    )
    panel = merge_cells(
        Panel.from_columns(existing, make_indicators("s", "xy")),
        cells,
        make_indicators("s", "xyz"),
        add,
    )
    assert_rows(
        panel.titled(), [merged, ("B", 3.0, None, None), ("C", None, 8.0, None)]
    )

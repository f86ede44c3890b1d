import pytest

from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import Panel, make_indicators
from panelmill.sources.sdmx import sdmx_panel
from tests.growth.conftest import N_CELLS, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, work_done


def test_supply_panel_shuffles_rows_instead_of_cells(spark):
    # Synthetic observations, each appearing twice.
    observations = spark.range(2 * N_CELLS).selectExpr(
        "'A' AS freq",
        f"string(id div {2 * N_INDICATORS}) AS area",
        f"string(id % {N_INDICATORS}) AS code",
        "if(id < 0, '2016', '2017') AS time_period",
        "1.5D AS value",
    )
    codes = Lookup(
        spark.range(N_INDICATORS).selectExpr(
            "string(id) AS code", "concat('level ', id) AS description"
        )
    )
    areas = spark.range(N_COUNTRIES).selectExpr("string(id) AS code")
    with work_done(spark) as metrics:
        counts = (
            sdmx_panel(observations, codes, areas, "supply")
            .values()
            .groupBy("value")
            .count()
        )
        assert_rows(counts, [(3.0, N_CELLS)])
    assert metrics["rows_shuffled"] < 1.1 * N_COUNTRIES


@pytest.mark.parametrize("width", [3, 300])
def test_from_sums_aggregates_cells_and_omits_nulls(frame, width):
    rows = [
        ("A", 0, 1.0),
        ("A", 0, 2.0),
        ("A", 2, 1.0),
        ("A", 2, -1.0),
        ("B", 1, None),
        (None, 1, 4.0),
    ]
    values = frame(rows, "area string, ordinal int, value double")
    panel = Panel.from_sums(values, make_indicators("supply", map(str, range(width))))
    assert_rows(panel.frame, [("A", {0: 3.0, 2: 0.0}), ("B", {}), (None, {1: 4.0})])

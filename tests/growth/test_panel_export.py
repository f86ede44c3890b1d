from panelmill.operators.panel import Panel, make_indicators
from tests.support import assert_rows


def test_wide_export_avoids_per_column_map_lookups(spark):
    cells_expr = "CASE id WHEN 0 THEN map(2, 3D, 0, 1D) WHEN 1 THEN map() END AS cells"
    wide_df = Panel(
        spark.range(3).selectExpr("id", cells_expr), make_indicators("survey", "abcd")
    ).titled()
    assert wide_df.columns == ["id", *"abcd"]
    assert_rows(
        wide_df,
        [
            (0, 1.0, None, 3.0, None),
            (1, None, None, None, None),
            (2, None, None, None, None),
        ],
    )
    assert "GetMapValue" not in wide_df._jdf.queryExecution().optimizedPlan().toJSON()

"""Evenly spaced points along a chart's axis."""

from pyspark.sql import DataFrame


def with_grid(
    curves: DataFrame, start_sql: str, end_sql: str, n_points: int
) -> DataFrame:
    """Explode each row into grid points with a zero-based ``grid_no`` and ``x`` from `start_sql` to `end_sql`."""
    if n_points < 2:
        raise ValueError("A grid needs at least its two end points")
    x = f"if(grid_no = {n_points - 1}, {end_sql}, {start_sql} + grid_no * (({end_sql} - {start_sql}) / {n_points - 1}))"
    return curves.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS grid_no"
    ).selectExpr("*", f"{x} AS x")

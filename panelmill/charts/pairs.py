"""Pair plots for all combinations of two variables. Pairs are formed from a few columns per row, not across rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelmill.functions.expressions import column, double_sql, typed_literal, quoted
from panelmill.operators.filters import filter_not_null


def pair_points(
    df: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode rows into pairs of non-null values, returning `keep`, ``x_var``, ``y_var``, ``x`` and ``y``."""
    pairs = list(combinations(variables, 2))
    points = ", ".join(f"struct({quoted(x)} AS x, {quoted(y)} AS y)" for x, y in pairs)
    names = typed_literal(
        [{"x_var": x, "y_var": y} for x, y in pairs],
        "array<struct<x_var:string, y_var:string>>",
    )
    exploded = df.selectExpr(
        *map(quoted, keep), f"posexplode(array({points})) AS (_place, _point)"
    )
    labelled = exploded.withColumn("_names", names[col("_place")]).select(
        *map(column, keep), "_names.*", "_point.*"
    )
    return filter_not_null(labelled, "x", "y")


def compute_pairwise_histograms(
    df: DataFrame,
    variables: Sequence[str],
    hue: str,
    low: float = 0,
    high: float = 100,
    n_bins: int = 20,
) -> DataFrame:
    """Compute a 2D histogram per variable pair and `hue` value, for data too large for a scatter plot.

    Only values from `low` to `high` inclusive are counted; `high` falls in the last bin.
    """
    start, end, width = map(double_sql, (low, high, (high - low) / n_bins))
    bin_exprs = [
        f"if({name} BETWEEN {start} AND {end}, int(least(floor(({name} - {start}) / {width}), {n_bins - 1})), NULL)"
        for name in map(quoted, variables)
    ]
    binned = (
        filter_not_null(df, hue)
        .selectExpr(quoted(hue), *bin_exprs)
        .toDF(hue, *variables)
    )
    return (
        pair_points(binned, variables, [hue])
        .groupBy("x_var", "y_var", column(hue), expr("x AS x_bin"), expr("y AS y_bin"))
        .agg(expr("count(*) AS n_points"))
    )

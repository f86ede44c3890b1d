"""Box plot statistics and strip plot points for the indicators in each theme.

Both functions take a long-format table with a ``value`` column, its `rank_by_median` result, and the join keys
`on` that identify an indicator in both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.operators.lookup import Lookup
from panelmill.operators.panel import SHARE_SIGN

# Tukey fences at 1.5 * IQR beyond the quartiles. A value exactly on a fence is not an outlier.
_IS_OUTLIER_SQL = "(value < q1 - 1.5D * (q3 - q1) OR value > q3 + 1.5D * (q3 - q1))"


def compute_box_stats(
    values: DataFrame, ranked: Lookup, on: Sequence[str]
) -> DataFrame:
    """Add ``whisker_low``, ``whisker_high``, ``n_outliers`` and the theme-level ``log_axis`` flag to each box."""
    quartiles = ranked.select(*on, "q1", "q3", "theme_no")
    whiskers = (
        quartiles.join(values.select(*on, "value"), on)
        .groupBy(*on, "theme_no")
        .agg(
            expr(f"min(if({_IS_OUTLIER_SQL}, NULL, value)) AS whisker_low"),
            expr(f"max(if({_IS_OUTLIER_SQL}, NULL, value)) AS whisker_high"),
            expr(f"count_if({_IS_OUTLIER_SQL}) AS n_outliers"),
        )
    )
    use_log_axis = expr(
        f"NOT bool_or(contains(indicator, '{SHARE_SIGN}')) OVER (PARTITION BY theme_no)"
    )
    return whiskers.join(ranked.hinted, [*on, "theme_no"]).withColumn(
        "log_axis", use_log_axis
    )


def build_strip_plot_points(
    values: DataFrame, ranked: Lookup, on: Sequence[str]
) -> DataFrame:
    """Return each value once per theme of its indicator, with its box statistics and an ``is_outlier`` flag."""
    return ranked.join(values, on).withColumn("is_outlier", expr(_IS_OUTLIER_SQL))

"""Exact and approximate descriptive statistics. Null, NaN and infinite values are treated as missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.functions.numbers import finite_or_null, is_finite
from panelmill.operators.columns import columns_of_type
from panelmill.operators.quantiles import MEDIAN, QUARTILES, summarize

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_LOG2_REGISTERS = 15


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row of `summarize` statistics per ``column_name``. Defaults to all numeric columns."""
    names = list(columns_of_type(df, NumericType) if columns is None else columns)
    cells = df.selectExpr(
        f"posexplode(array({', '.join(f'double({quoted(n)})' for n in names)})) AS (place, value)"
    )
    # Pad each column with one null so that it gets a summary row even when the input is empty.
    padding = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)"
    )
    summary = summarize(cells.union(padding), ["place"]).withColumn(
        "n_missing", expr("n_missing - 1")
    )
    return summary.select(
        typed_literal(names, "array<string>")[col("place")].alias("column_name"), "*"
    ).drop("place")


def group_median(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the exact ``median_value`` of each group."""
    return summarize(df, by, value_col, MEDIAN).select(*map(column, by), "median_value")


def value_range(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Compute the min and max of each column in a single pass. Both are None for an empty column."""
    bounds = df.agg(
        *[
            struct(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        ]
    ).first()
    return {name: tuple(min_max) for name, min_max in zip(columns, bounds, strict=True)}


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    quantiles: Mapping[str, float] = QUARTILES,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate quantiles and exact ``n_values``, ``min_value`` and ``max_value`` per group.

    This is a single-pass alternative to `summarize`. Each estimate is an actual value from the group, with a
    rank error of at most `relative_error` times ``n_values``.
    """
    value = column(value_col)
    aggregated_df = (
        df.where(is_finite(value))
        .groupBy(*map(column, by))
        .agg(
            count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            percentile_approx(
                value, list(quantiles.values()), round(1 / relative_error)
            ).alias("estimates"),
            F.max(value).alias("max_value"),
        )
    )
    quantile_exprs = [
        f"estimates[{index}] AS {quoted(name)}" for index, name in enumerate(quantiles)
    ]
    return aggregated_df.selectExpr(
        *map(quoted, by), "n_values", "min_value", *quantile_exprs, "max_value"
    )


def estimate_distinct(value: Column | str) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct non-null count in a few kilobytes per group.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = column(value)
    return hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)
    )

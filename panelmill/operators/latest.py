"""Deduplication of redelivered and revised records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.functions.expressions import column, quoted


def sort_key_sql(order_by: Sequence[str]) -> str:
    """Return a SQL expression that combines the `order_by` columns into a single sort key."""
    return (
        quoted(order_by[0])
        if len(order_by) == 1
        else f"struct({', '.join(map(quoted, order_by))})"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, even if it contains nulls. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    if not non_key_columns:
        return df.distinct()
    latest = [
        expr(f"max_by({quoted(name)}, {sort_key_sql(order_by)}) AS {quoted(name)}")
        for name in non_key_columns
    ]
    return df.groupBy(*map(column, keys)).agg(*latest)

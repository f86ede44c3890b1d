"""Reshaping between long format (one row per cell) and wide format (one column per indicator or year)."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, when

from panelmill.functions.expressions import column, typed_literal, quoted
from panelmill.functions.numbers import is_finite
from panelmill.operators.filters import filter_not_null

# Up to this many columns, one conditional sum per column is cheaper than the second shuffle of a pivot.
_MAX_NARROW_PIVOT_COLUMNS = 32


def index_in(names: list[str], name: str) -> Column:
    """Return the zero-based index of a column's value in `names`. Intended for catalog tables, not fact tables."""
    return (
        array_position(typed_literal(names, "array<string>"), column(name)) - 1
    ).cast("int")


def pivot_unique_cells(
    cells: DataFrame,
    index: Sequence[str],
    key: str,
    value: str,
    columns: Mapping[Any, str],
) -> DataFrame:
    """Pivot cells that are unique by `index` and `key`. `columns` maps each key value to its output column name.

    The cells are repartitioned while still in long format; otherwise ``pivot`` would shuffle a mostly null
    wide row for every cell. Each output row has at most one cell per column, so groups stay small.
    """
    index_columns = [column(name) for name in index]
    if not columns:
        return cells.select(*index_columns).distinct()
    wide_df = (
        cells.repartition(*index_columns)
        .groupBy(*index_columns)
        .pivot(quoted(key), list(columns))
        .agg(F.max(column(value)))
    )
    return wide_df.toDF(*index, *columns.values())


def pivot_sum(
    df: DataFrame,
    index: Sequence[str],
    key: str,
    value: str,
    columns: Mapping[Any, str] | None = None,
) -> DataFrame:
    """Pivot long to wide, summing duplicate cells. Missing cells are null; rows with a null key or value are dropped.

    `columns` maps the values of `key` to include to their output column names. By default, each distinct value
    becomes a column of the same name, in sorted order.
    """
    long_df = df.select(
        *map(column, [*index, key]), column(value).try_cast("double").alias(value)
    )
    long_df = filter_not_null(long_df, *index, key, value)
    if columns is None:
        distinct_keys = long_df.select(column(key)).distinct().collect()
        columns = {
            label: str(label) for label in sorted(row[0] for row in distinct_keys)
        }
    long_df = long_df.where(column(key).isin(list(columns)))
    if 0 < len(columns) <= _MAX_NARROW_PIVOT_COLUMNS:
        sums = [
            F.sum(when(column(key) == label, column(value))).alias(name)
            for label, name in columns.items()
        ]
        return long_df.groupBy(*map(column, index)).agg(*sums)
    cells = long_df.groupBy(*map(column, [*index, key])).agg(
        F.sum(column(value)).alias(value)
    )
    return pivot_unique_cells(cells, index, key, value, columns)


def unpivot_values(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str] | None = None,
    name: str = "indicator",
) -> DataFrame:
    """Unpivot to one row per finite cell, with `id_columns`, the original column name and ``value``."""
    value_columns = (
        None if columns is None else [column(col_name) for col_name in columns]
    )
    return df.unpivot(
        [column(col_name) for col_name in id_columns], value_columns, name, "value"
    ).where(is_finite("value"))

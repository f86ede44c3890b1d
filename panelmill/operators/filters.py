"""Filter out rows and columns that are unusable for analysis."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType

from panelmill.functions.expressions import column, quoted
from panelmill.functions.text import matches_any
from panelmill.operators.columns import project_columns, with_expensive_column

_INFINITY = "double('inf')"


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)


def _cells_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL array in which every non-missing value maps to a finite number.

    Iterating over an array keeps the expression small regardless of table width.
    """
    elements = [
        quoted(name) if _is_float(df, name) else f"nvl2({quoted(name)}, 0D, NULL)"
        for name in columns
    ]
    return f"cast(array({', '.join(elements)}) AS array<double>)"


def count_present(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count each row's values in `columns` that are not null, NaN or infinite. Empty strings count as present."""
    return expr(
        f"size(filter({_cells_sql(df, columns)}, cell -> abs(cell) < {_INFINITY}))"
    )


def filter_non_empty(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where the column is neither null nor empty. Whitespace-only strings are kept, as nothing is trimmed."""
    return df.where(column(name) != "")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where none of the given columns is null, NaN or infinite."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"abs({quoted(name)}) < {_INFINITY}" for name in columns if _is_float(df, name)
    ]
    return df.where(" AND ".join(conditions) or "true")


def filter_not_equal(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Drop rows where the column equals `value`. Unlike ``!=``, the null-safe comparison keeps null rows."""
    return df.where(~column(name).eqNullSafe(value))


def filter_period(df: DataFrame, name: str, year: int) -> DataFrame:
    """Keep rows for one year. The column isn't cast, so the predicate is pushed down and ``2017Q1`` doesn't match."""
    is_string = isinstance(df.schema[name].dataType, StringType)
    return df.where(column(name) == (f"{year:04d}" if is_string else year))


def search_any(df: DataFrame, name: str, patterns: Sequence[str]) -> DataFrame:
    """Keep rows where the column contains a case-insensitive match for any of the regular expressions."""
    return df.where(matches_any(name, patterns))


def drop_sparse_rows(
    df: DataFrame, min_present: int, among: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows with at least `min_present` non-missing values in the `among` columns (default: all)."""
    # Filtering on the columns directly makes the optimizer propagate a constraint for every combination of columns
    # that another step aliases or casts, which effectively hangs planning on a wide panel.
    counted_df = with_expensive_column(
        df, "_present", count_present(df, df.columns if among is None else among)
    )
    return counted_df.where(f"_present >= {min_present}").drop("_present")


def count_present_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the non-missing values in each given column in a single pass."""
    cells_df = df.selectExpr(f"posexplode({_cells_sql(df, columns)}) AS (place, cell)")
    counts = dict(
        cells_df.where(f"abs(cell) < {_INFINITY}").groupBy("place").count().collect()
    )
    return {name: counts.get(index, 0) for index, name in enumerate(columns)}


def drop_empty_columns(
    df: DataFrame, min_present: int = 1, among: Sequence[str] | None = None
) -> DataFrame:
    """Drop the columns in `among` (default: all) that have fewer than `min_present` non-missing values."""
    counts = count_present_by_column(df, df.columns if among is None else among)
    return project_columns(
        df, drop=[name for name, count in counts.items() if count < min_present]
    )

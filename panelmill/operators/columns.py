"""Select, rename and flatten columns."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import DataType

from panelmill.functions.expressions import column, quoted


def _resolve_column_names(
    df: DataFrame, names_or_positions: Sequence[str | int]
) -> list[str]:
    return [
        df.columns[item] if isinstance(item, int) else item
        for item in names_or_positions
    ]


def project_columns(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
) -> DataFrame:
    """Keep or drop columns by name or position. Negative positions count from the end."""
    keep_columns = df.columns if keep is None else _resolve_column_names(df, keep)
    drop_columns = set(_resolve_column_names(df, drop))
    return df.selectExpr(
        *[quoted(name) for name in keep_columns if name not in drop_columns]
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str | int, str] | Callable[[str], str]
) -> DataFrame:
    """Rename columns simultaneously by name, by position, or with a function such as ``str.lower``."""
    if callable(mapping):
        return df.toDF(*map(mapping, df.columns))
    new_names = dict(
        zip(_resolve_column_names(df, list(mapping)), mapping.values(), strict=True)
    )
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def flatten_struct(df: DataFrame, name: str, prefix: str = "") -> DataFrame:
    """Replace a struct column with its fields, preserving column order. Use `prefix` to avoid name collisions."""
    index = df.columns.index(name)
    fields = [
        column(name)[field].alias(prefix + field)
        for field in df.schema[name].dataType.names
    ]
    return df.select(
        *map(column, df.columns[:index]), *fields, *map(column, df.columns[index + 1 :])
    )


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. A generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of `data_type` or any of its subtypes, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_by_pattern(
    df: DataFrame,
    pattern: str,
    keep: Sequence[str] = (),
    data_type: type[DataType] = DataType,
) -> DataFrame:
    """Select the `keep` columns, followed by those whose name contains a case-sensitive match for the regex."""
    matches = [
        name
        for name in columns_of_type(df, data_type)
        if re.search(pattern, name) and name not in keep
    ]
    return project_columns(df, [*keep, *matches])

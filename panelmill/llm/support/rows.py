"""Helpers for joining computed results back to a DataFrame with an arbitrary schema."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from panelmill.functions.expressions import column
from panelmill.operators.lookup import Lookup
from panelmill.operators.ranking import number_rows


def sanitize_text(text_column: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(text_column).cast("string")), lit(""))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append the named struct fields as top-level columns, dropping any existing columns with the same names."""
    temp_col = temp_column_name()
    fields = [col(temp_col)[name].alias(name) for name in field_names]
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", *fields)
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


class KeyedTable:
    """A table with a unique ``key`` per row, so results can be computed on a narrow projection and joined back.

    Keys sort in id order, with null ids last. If a scan of the id column shows unique integers, they are used as
    the keys. Otherwise the table gets surrogate keys and is checkpointed, with id ties broken by row content.

    Attributes:
        n_rows: The number of rows.
    """

    def __init__(self, df: DataFrame, id_column: str):
        self._id = column(id_column)
        self._key = temp_column_name()
        self.n_rows, n_ids = df.agg(count("*"), count_distinct(self._id)).first()
        self._ids_are_keys = n_ids == self.n_rows and isinstance(
            df.select(self._id).schema[0].dataType, IntegralType
        )
        if self._ids_are_keys:
            self._rows = df.withColumn(self._key, self._id.cast("long"))
        else:
            hashed = df.withColumn(self._key, xxhash64(F.struct("*").cast("string")))
            self._rows, _ = number_rows(
                hashed, [self._id.asc_nulls_last(), self._key], self._key
            )

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given expressions over the table's columns."""
        return self._rows.select(
            col(self._key).alias("key"),
            *[value.alias(name) for name, value in columns.items()],
        )

    def attach(self, results: DataFrame, **extra_columns: Column) -> DataFrame:
        """Left-join `results`, which must have at most one row per ``key``. Unmatched rows get nulls.

        `extra_columns` are computed from the table's own columns before the join.
        """
        df = self._rows.withColumns(extra_columns).drop(
            *[name for name in results.columns if name != "key"]
        )
        return df.join(
            results.withColumnRenamed("key", self._key), self._key, "left"
        ).drop(self._key)

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in `keys`."""
        return filter_by_keys(self._rows, keys, self._key, listed=False).drop(self._key)

    def keys_to_ids(self, results: DataFrame, column_name: str) -> DataFrame:
        """Replace the keys in the given column of `results` with the corresponding row ids."""
        if self._ids_are_keys:
            return results
        id_lookup = Lookup(
            self._rows.select(
                col(self._key).alias(column_name), self._id.alias(self._key)
            )
        )
        joined = id_lookup.join(
            results, [column_name], "left", row_key="key"
        ).withColumn(column_name, col(self._key))
        return joined.select(*results.columns)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key_column: str = "key", listed: bool = True
) -> DataFrame:
    """Keep the rows whose key is in the ``key`` column of `keys`, or exclude them if `listed` is false.

    The keys are packed into one bitmask per 64 consecutive values. This lets much larger key sets be broadcast,
    which avoids shuffling the texts.
    """
    block_col = temp_column_name()
    mask_col = temp_column_name()
    masks = keys.groupBy(expr(f"key >> 6 AS {block_col}")).agg(
        expr(f"bit_or(1L << int(key & 63)) AS {mask_col}")
    )
    joined = df.join(
        Lookup(masks).hinted, shiftright(key_column, 6) == col(block_col), "left"
    )
    is_listed = expr(f"bit_get({mask_col}, int({key_column} & 63)) <=> 1")
    return joined.where(is_listed if listed else ~is_listed).drop(block_col, mask_col)

"""Joins that conform tables to shared keys. Keys match exactly, and null keys never match.

``skewed=True`` indicates that one key may account for a large fraction of either table, as in a raw feed. A panel
has at most one row per year and catalog entry for each key, so it uses a regular join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelmill.functions.expressions import column, quoted
from panelmill.operators.columns import project_columns
from panelmill.operators.lookup import Lookup


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _check_column_collisions(
    left: Sequence[str], right: Sequence[str], on: Sequence[str]
) -> None:
    collisions = sorted(set(left).intersection(right).difference(on))
    if collisions:
        raise ValueError(
            f"Both sides of the join have the columns {collisions}; rename them first"
        )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    skewed: bool = False,
    row_key: str | None = None,
) -> DataFrame:
    _check_column_collisions(left.columns, right.columns, on)
    return (
        Lookup(right).join(left, on, how, row_key)
        if skewed
        else left.join(right, on, how)
    )


def enrich(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str],
    skewed: bool = False,
) -> DataFrame:
    """Left join the given dimension columns onto `df`. Unmatched rows get nulls."""
    return _join(
        df,
        project_columns(dimension, [*_keys(on), *columns]),
        _keys(on),
        "left",
        skewed,
    )


def label_codes(facts: DataFrame, codelist: DataFrame) -> DataFrame:
    """Add the ``description`` for each row's ``code``, or null if the code is not in the codelist."""
    return enrich(facts, codelist, "code", ["description"], skewed=True)


def filter_by_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    skewed: bool = False,
    listed_once: bool = False,
) -> DataFrame:
    """Keep rows whose key exists in the dimension. Set `listed_once` to skip deduplication if its keys are unique.

    Uses an inner join because Spark pushes a semi join below an aggregation, which would shuffle the raw
    rows of a hot key instead of their sum.
    """
    keys = project_columns(dimension, _keys(on))
    return project_columns(
        _join(df, keys if listed_once else keys.distinct(), _keys(on), "inner", skewed),
        df.columns,
    )


def translate_key(
    df: DataFrame,
    dimension: DataFrame | Lookup,
    from_key: str,
    to_key: str,
    listed_as: str | None = None,
) -> DataFrame:
    """Replace `from_key` with `to_key` using a dimension, for example to map codes to names.

    `listed_as` is the dimension's column name for `from_key`, if it differs. Unmatched rows are dropped, and a
    key with multiple mappings produces one row per mapping. The mapping's size is measured unless it is already a
    `Lookup`, and it is broadcast only if it fits the threshold. Handles hot keys on either side.
    """
    _check_column_collisions(df.columns, [to_key], on=[])
    return (
        _build_key_mapping(dimension, from_key, to_key, listed_as)
        .join(df, [from_key])
        .drop(from_key)
    )


def audit_translation(
    df: DataFrame,
    dimension: DataFrame | Lookup,
    from_key: str,
    to_key: str,
    listed_as: str | None = None,
) -> DataFrame:
    """Report the effect of `translate_key` per key of `df`: ``n_rows``, ``n_translations`` and ``n_translated_rows``.

    ``outcome`` is ``lost``, ``kept`` or ``multiplied``, and `to_key` is the smallest mapped value. Both sides are
    aggregated before the join, so one-to-many mappings cause no row fan-out.
    """
    grouped_mapping = _build_key_mapping(
        dimension, from_key, to_key, listed_as
    ).frame.groupBy(column(from_key))
    mapping_counts = Lookup(
        grouped_mapping.agg(
            count("*").alias("n_translations"), F.min(column(to_key)).alias(to_key)
        )
    )
    row_counts = df.groupBy(column(from_key)).agg(count("*").alias("n_rows"))
    return (
        row_counts.join(mapping_counts.hinted, [from_key], "left")
        .fillna({"n_translations": 0})
        .selectExpr(
            quoted(from_key),
            quoted(to_key),
            "CASE n_translations WHEN 0 THEN 'lost' WHEN 1 THEN 'kept' ELSE 'multiplied' END AS outcome",
            "n_rows",
            "n_translations",
            "n_rows * n_translations AS n_translated_rows",
        )
    )


def _build_key_mapping(
    dimension: DataFrame | Lookup, from_key: str, to_key: str, listed_as: str | None
) -> Lookup:
    mapping = dimension.select(
        column(listed_as or from_key).alias(from_key), column(to_key)
    )
    return mapping if isinstance(mapping, Lookup) else Lookup(mapping)


def merge_sources(frames: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Inner join the DataFrames on the given keys."""
    return reduce(lambda left, right: _join(left, right, _keys(on), "inner"), frames)


def align_columns(frames: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Full outer join the DataFrames on the given keys."""
    return reduce(lambda left, right: _join(left, right, _keys(on), "full"), frames)


def attach_geometry(
    shapes: DataFrame, df: DataFrame, on: str, shape_id: str | None = None
) -> DataFrame:
    """Left join `df` onto the map shapes, leaving the geometry unchanged.

    Unassigned shapes share one placeholder code, so the join is treated as skewed. Passing a unique `shape_id`
    column allows that key to be salted without first materializing the geometry.
    """
    return _join(shapes, df, [on], "left", skewed=True, row_key=shape_id)


def append_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), frames)

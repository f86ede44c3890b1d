"""Joins between a large table and a smaller one of unknown size, with possible key skew on either side."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from panelmill.functions.expressions import column, quoted
from panelmill.operators.columns import project_columns
from panelmill.runtime.frames import get_shuffle_partitions
from panelmill.runtime.scratch import pin, checkpoint_and_measure
from panelmill.runtime.sizes import broadcast_limit

ROWS_PER_TASK_SETTING = "spark.panelmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_TASK = 2000
_MIN_SAMPLE_COUNT = 3
_SPLITS_PER_TASK = 16
_BYTES_PER_FIELD = 16
_BLOOM_FILTER_WORDS = 1 << 20
_SPLIT_COUNT_COLUMNS = ("_salts", "_parts")
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process before the group is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


class Lookup:
    """The smaller side of a join, checkpointed and measured to choose a join strategy.

    Spark's size estimates are unreliable for decoded JSON and aggregates, and adaptive query execution only gets
    accurate statistics after shuffling the large side. Measuring the size fixes the strategy up front: the table
    is broadcast if and only if it fits the threshold, regardless of Spark's estimate.

    Attributes:
        frame: The checkpointed DataFrame.
        is_small: Whether it fits the session's broadcast threshold.
        measures: ``n_rows``, ``n_bytes`` and any additional aggregates passed by the caller.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self.frame, self.measures = checkpoint_and_measure(
            df, n_rows=count("*"), **aggregates
        )
        self.is_small = self.measures["n_bytes"] <= broadcast_limit(df.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, otherwise a sort-merge hint. For joins without skew."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def select(self, *columns: Column | str) -> "Lookup":
        """Project to fewer or narrower columns. The measured size remains an upper bound."""
        return self._derived(self.frame.select(*columns))

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the rows. The measured size remains an upper bound."""
        return self._derived(self.frame.where(condition))

    def _derived(self, frame: DataFrame) -> "Lookup":
        derived = copy.copy(self)
        derived.frame = frame
        return derived

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        row_key: str | None = None,
    ) -> DataFrame:
        """Join `facts` (the left side) to this lookup, by broadcast if it is small, otherwise with `salted_join`."""
        if self.is_small:
            return facts.join(self.hinted, list(on), how)
        return salted_join(facts, self.frame, on, how, row_key)


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], keep_matches: bool = True
) -> DataFrame:
    """Keep rows that may match `keys`, using a fixed-size Bloom filter to avoid shuffling `df`.

    False positives are possible. With ``keep_matches=False``, return the rows that the filter rejects instead.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word = expr(f"pmod({hash_sql} >> 6, {_BLOOM_FILTER_WORDS}) AS _word")
    bit = f"int({hash_sql} & 63)"
    bloom_filter = keys.groupBy(word).agg(expr(f"bit_or(1L << {bit}) AS _mask"))
    with_mask = df.select("*", word).join(broadcast(bloom_filter), "_word", "left")
    return project_columns(
        with_mask.where(f"coalesce(bit_get(_mask, {bit}), 0) = {int(keep_matches)}"),
        df.columns,
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_key: str | None = None,
) -> DataFrame:
    """Run an equi-join that salts each hot key to distribute its rows across as many tasks as needed.

    A hot key is split on the side where it is skewed, and its rows on the other side are replicated to
    each split. Without hot keys this is a regular join. Neither side is ever broadcast.

    Salts must be deterministic across task retries. `row_key` names a column that is mostly unique among a key's
    fact rows and is hashed to derive the salt. Without it, the facts are checkpointed to keep the salts stable.
    """
    if how not in _SALTABLE_JOINS:
        raise ValueError(f"A salted join must be one of {_SALTABLE_JOINS}, not {how!r}")
    on = list(on)
    if how in ("left_semi", "left_anti"):
        dimension = dimension.select(*map(column, on)).distinct()
    hot_keys = _find_hot_keys(facts, dimension, on)
    if hot_keys is None:
        return facts.join(dimension.hint("merge"), on, how)

    hashed_facts = facts.withColumn(
        "_draw", xxhash64(column(row_key) if row_key else monotonically_increasing_id())
    )
    # Null keys never match, so these rows can go to any partition.
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in on)
    left = (
        (hashed_facts if row_key else pin(hashed_facts))
        .join(broadcast(hot_keys), on, "left")
        .selectExpr(
            *map(quoted, facts.columns),
            f"if({has_null_key}, _draw, pmod(_draw, coalesce(_salts, 1))) AS _salt",
            "explode(sequence(0L, coalesce(_parts, 1) - 1)) AS _part",
            "coalesce(_parts > 1, false) AS _is_copy",
        )
    )
    dimension_columns = [quoted(name) for name in dimension.columns]
    right = dimension.join(broadcast(hot_keys), on, "left").selectExpr(
        *dimension_columns,
        "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        f"if(_parts > 1, pmod(xxhash64(string(struct({', '.join(dimension_columns)}))), _parts), 0) AS _part",
        "true AS _is_match",
    )
    joined = left.join(right.hint("merge"), [*on, "_salt", "_part"], how)
    if how == "left":
        # Drop unmatched replicas: a replicated fact row matches in at least one split, but not necessarily in all.
        joined = joined.where("_is_match OR NOT _is_copy")
    return joined.drop("_salt", "_part", "_is_copy", "_is_match")


def _find_hot_keys(
    facts: DataFrame, dimension: DataFrame, on: list[str]
) -> DataFrame | None:
    """Return up to `MAX_HOT_KEYS` hot keys with their split counts, or None if there are none.

    ``_salts`` is the split count for the facts and ``_parts`` for the dimension. Both are estimated from a sample
    of the key columns and affect only partitioning, never the join result.
    """
    spark = facts.sparkSession
    sample_fraction = min(_SAMPLES_PER_TASK / rows_per_task(spark), 1.0)
    keys = [column(name) for name in on]
    all_keys = facts.select(*keys, lit(True).alias("_is_fact")).union(
        dimension.select(*keys, lit(False))
    )
    counts, sample_stats = checkpoint_and_measure(
        all_keys.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(
            expr("count_if(_is_fact) AS _salts"),
            expr("count_if(NOT _is_fact) AS _parts"),
        ),
        n_rows=expr("coalesce(sum(_salts + _parts), 0)"),
        largest=expr("coalesce(max(greatest(_salts, _parts)), 0)"),
    )
    # Splits are hash partitioned, so they must be much smaller than an average partition to balance the load.
    balanced_size = max(
        sample_stats["n_rows"] // (_SPLITS_PER_TASK * get_shuffle_partitions(spark)),
        _MIN_SAMPLE_COUNT,
    )
    split_size = min(balanced_size, sample_fraction * rows_per_task(spark))
    if sample_stats["largest"] <= split_size:
        return None
    split_counts = counts.withColumns(
        {
            name: greatest(ceil(col(name) / split_size), lit(1))
            for name in _SPLIT_COUNT_COLUMNS
        }
    )
    n_splits = greatest(*_SPLIT_COUNT_COLUMNS)
    return pin(
        split_counts.where(n_splits > 1).orderBy(n_splits.desc()).limit(MAX_HOT_KEYS)
    )

"""Repartitioning that keeps shuffle partition sizes stable as a table grows.

When keys are mostly unique, Spark's partial aggregation saves nothing but still holds a whole input split in
memory, and the final aggregation uses the session's fixed number of shuffle partitions. Both spill on a large table.
Repartitioning by key first, with a partition count based on the row count, lets aggregations and joins run without
another shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from panelmill.functions.expressions import column, quoted
from panelmill.operators.lookup import MAX_HOT_KEYS, rows_per_task
from panelmill.runtime.frames import get_shuffle_partitions
from panelmill.runtime.sizes import source_bytes

_MIN_PARTITION_ROWS = 20_000
_SAMPLES_PER_TASK = 200
# Sources of at most `rows_per_task` times this many bytes are too small to be worth sampling.
_SOURCE_BYTES_PER_ROW = 40


def choose_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for `n_rows`, or None to defer to Spark if one partition is enough."""
    n_partitions = -(-n_rows // max(2 * rows_per_task(spark), _MIN_PARTITION_ROWS))
    return (
        max(n_partitions, get_shuffle_partitions(spark)) if n_partitions > 1 else None
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys` if `choose_partition_count` returns a count for `n_rows`. For tables without hot keys."""
    n_partitions = choose_partition_count(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *map(column, keys)) if n_partitions else df


class KeyStatistics:
    """Key statistics estimated from a sample. They affect only partitioning, never results.

    Attributes:
        n_rows: The estimated row count, or 0 if the table is small enough to skip sampling.
        hot_keys: The hashes of the keys whose estimated row count exceeds the per-task limit.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.n_rows = 0
        self.hot_keys = []
        self._hashed = f"xxhash64({', '.join(map(quoted, keys))})"
        limit = rows_per_task(df.sparkSession)
        if source_bytes(df) <= _SOURCE_BYTES_PER_ROW * limit:
            return
        sample_fraction = min(_SAMPLES_PER_TASK / limit, 1.0)
        counts = (
            df.sample(sample_fraction, seed=0)
            .groupBy(expr(f"{self._hashed} AS key"))
            .agg(expr("count(*) AS n"))
        )
        hot_key_counts = sort_array(
            collect_list(when(col("n") > sample_fraction * limit, struct("n", "key"))),
            asc=False,
        )
        n_sampled, self.hot_keys = counts.agg(
            zeroifnull(F.sum("n")), F.slice(hot_key_counts["key"], 1, MAX_HOT_KEYS)
        ).first()
        self.n_rows = round(n_sampled / sample_fraction)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key hash is in `hot_keys`. The result is the same for all rows with the same key."""
        hash_literals = ", ".join(f"{key}L" for key in self.hot_keys)
        return expr(
            f"{self._hashed} IN ({hash_literals})" if hash_literals else "false"
        )

    def gather(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``aggregate(df)``, colocating each key's rows in one partition of bounded size.

        `aggregate` must group by the keys, or a superset of them, and accept its own output as input. It is applied
        twice to hot keys so that their rows are pre-aggregated before the shuffle.
        """
        if choose_partition_count(df.sparkSession, self.n_rows) and self.hot_keys:
            df = df.where(~self.is_hot).unionByName(aggregate(df.where(self.is_hot)))
        return aggregate(repartition_by_keys(df, self.keys, self.n_rows))

"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from panelmill.operators.lookup import rows_per_task
from panelmill.runtime.frames import get_shuffle_partitions

_RANGES_PER_TASK = 4


def with_offsets(
    df: DataFrame, by: Sequence[str], weight: Column, n_rows: int, seed: int
) -> DataFrame:
    """Add ``offset``, the total weight of the preceding rows in each group, in a deterministic pseudorandom order.

    Rows are ordered by a hash of the unique ``key`` column. The hash's leading bits split even the largest group
    into task-sized ranges, so only the per-range totals pass through a group-wide window. `n_rows` is an upper
    bound used to size the ranges and doesn't affect the result. `by` columns must be non-null. `df` is read twice.
    """
    spark = df.sparkSession
    n_ranges = max(
        n_rows // rows_per_task(spark), _RANGES_PER_TASK * get_shuffle_partitions(spark)
    )
    key_hash = xxhash64("key", lit(seed))
    bucketed = df.withColumns(
        {"_range": shiftright(key_hash, 64 - n_ranges.bit_length()), "_weight": weight}
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_weight")

    totals = bucketed.groupBy(*by, "_range").agg(F.sum("_weight").alias("_weight"))
    starts = totals.select(
        *by,
        "_range",
        sum_preceding(Window.partitionBy(*by).orderBy("_range")).alias("_start")
    )
    local_offset = sum_preceding(
        Window.partitionBy(*by, "_range").orderBy(key_hash, "key")
    )
    return bucketed.join(starts, [*by, "_range"]).select(
        *df.columns, (col("_start") + local_offset).alias("offset")
    )

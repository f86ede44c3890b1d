"""Deterministic splits, folds and samples that depend only on the keys, not on row order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, lit, md5, row_number, xxhash64

from panelmill.functions.expressions import column
from panelmill.operators.ranking import number_rows, tile_index


def holdout_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = 10
) -> DataFrame:
    """Add ``is_test``, true for exactly the `test_size` fraction of rows, rounded up. `key` must be unique.

    Rows are ordered by the MD5 digest of ``seed:key``, so the split can be reproduced outside Spark.
    """
    if not 0 <= test_size <= 1:
        raise ValueError(f"The test size is a share of the rows, not {test_size}")
    digest = md5(concat(lit(f"{seed}:"), column(key).cast("string")))
    numbered_df, n_rows = number_rows(df, [digest, key], "_place")
    # Use Fraction so that floating-point error cannot make ceil add an extra row.
    n_test = math.ceil(n_rows * Fraction(str(test_size)))
    return numbered_df.withColumn("is_test", col("_place") <= n_test).drop("_place")


def kfold_assign(
    df: DataFrame, order_by: Sequence[Column | str], n_folds: int = 5
) -> DataFrame:
    """Add a 1-based ``row_no`` and a 0-based ``fold``. Folds are contiguous in sort order, larger folds first."""
    numbered_df, n_rows = number_rows(df, order_by)
    return numbered_df.withColumn("fold", tile_index("row_no", n_rows, n_folds))


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per group, keeping all rows of smaller groups. `key` must be unique within a group.

    Selects the rows with the lowest hashes. For limits up to 1,000, Spark applies the rank filter both before
    and after the shuffle, so each task shuffles at most `size` rows per group, even for skewed groups.
    """
    row_hash = xxhash64(lit(seed), *map(column, [*by, key]))
    rank = row_number().over(
        Window.partitionBy(*map(column, by)).orderBy("_draw", column(key))
    )
    sampled_df = (
        df.withColumn("_draw", row_hash)
        .withColumn("_place", rank)
        .where(f"_place <= {size}")
    )
    return sampled_df.drop("_draw", "_place")

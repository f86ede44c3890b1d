"""Helpers for creating small DataFrames and repartitioning small inputs to increase parallelism."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame, *unique_key: str) -> DataFrame:
    """Ensure at least one partition per core before a step with a high per-row cost.

    A DataFrame that already has enough partitions, as any large one does, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *unique_key)
    )


def repartition_evenly(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows evenly before a step that multiplies the row count.

    Adaptive query execution sizes tasks by input bytes, so it would coalesce a small input into very few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *unique_key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Helpers for measuring DataFrame sizes and hiding inaccurate size estimates from the optimizer."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from panelmill.functions.expressions import quoted

# Each column takes eight bytes per row, plus roughly the same again in a broadcast table's index.
_BYTES_PER_COLUMN = 16
_BYTES_PER_ELEMENT = 8


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes, negative if broadcasts are off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's sources without scanning them. The result is huge if any is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def size_in_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the total in-memory size of rows with this schema.

    Columns with duplicate names can't be referenced, so only their fixed-width slots are counted.
    """
    name_counts = Counter(map(str.lower, schema.names))
    size_exprs = [
        _variable_size_sql(quoted(f.name), f.dataType)
        for f in schema
        if name_counts[f.name.lower()] == 1
    ]
    row_size_sql = " + ".join(
        [f"{_BYTES_PER_COLUMN * len(schema)}L", *filter(None, size_exprs)]
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Return SQL for the byte size of a value's variable-length data, or None for a fixed-width type."""
    match data_type:
        case StringType() | BinaryType():
            terms = [f"octet_length({expr})"]
        case StructType():
            field_sizes = [
                _variable_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            ]
            terms = [f"{_BYTES_PER_ELEMENT * (len(data_type) + 1)}L", *field_sizes]
        case ArrayType():
            element_size = _variable_size_sql("element", data_type.elementType)
            total_element_size = (
                element_size
                and f"aggregate({expr}, 0L, (total, element) -> total + {element_size})"
            )
            terms = [
                f"{_BYTES_PER_ELEMENT}L * (array_size({expr}) + 2)",
                total_element_size,
            ]
        case MapType():
            accessors = {
                "map_keys": data_type.keyType,
                "map_values": data_type.valueType,
            }
            terms = [
                _variable_size_sql(f"{func}({expr})", ArrayType(dtype))
                for func, dtype in accessors.items()
            ]
        case _:
            return None
    return f"coalesce({' + '.join(filter(None, terms))}, 0L)"


def hide_from_optimizer(df: DataFrame) -> DataFrame:
    """Return the same rows and partitions, with their size statistics and logical plan hidden from the optimizer.

    The result is never broadcast based on an estimate, and its source files get the same splits on every read.
    Nothing is computed or persisted, and lost partitions are recomputed as usual.
    """
    spark, jdf = df.sparkSession, df._jdf
    opaque_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(opaque_jdf, spark)

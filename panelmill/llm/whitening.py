"""PCA whitening of embeddings using MLlib block matrices.

Mean-centred rows are packed into a distributed block matrix X. The scatter matrix X^T X is eigendecomposed on the
driver, and a second block multiplication projects the rows.

MLlib computes each output block of a product in a single task, and partitions the product as if it were square.
A plain tall-and-skinny matrix would therefore use few tasks, and its scatter matrix only one. To avoid this, row
blocks are staggered across several block columns (*lanes*), giving each product about one output block per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from panelmill.functions.expressions import column
from panelmill.functions.numbers import is_finite
from panelmill.llm.support.rows import KeyedTable
from panelmill.operators.lookup import Lookup, rows_per_task
from panelmill.operators.ranking import number_rows
from panelmill.runtime.frames import get_shuffle_partitions
from panelmill.runtime.scratch import pin
from panelmill.runtime.workers import ship_package

BLOCK_ROWS = 4096

# Eigenvalues below this fraction of the largest are treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-11
_VALUES_PER_TASK = 1 << 22
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A whitening transform fitted on `n_rows` vectors.

    Attributes:
        sums: Per-dimension sums, exact for integer vectors.
        variances: Positive eigenvalues of the population covariance matrix (divisor `n_rows`), in descending order.
        components: Matching unit eigenvectors as columns. The first largest-magnitude entry of each is positive.
        total_variance: Trace of the covariance matrix.
    """

    n_rows: int
    sums: tuple[int | float, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def matrix(self, n_components: int | None = None) -> np.ndarray:
        """Return the whitening matrix for centred rows, using the top `n_components` components (default: all)."""
        return (self.components / np.sqrt(self.variances))[:, :n_components]


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and all its elements are finite. The result is never null."""
    vector = column(vector)
    return (
        (array_size(vector) > 0) & forall(vector, lambda x: is_finite(x.cast("double")))
    ).eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame, vector_column: str = "embedding", block_rows: int = BLOCK_ROWS
) -> WhiteningModel:
    """Fit a whitening model on the rows that pass `is_valid_vector`.

    Duplicate rows are all counted, so deduplicate first if needed. If vector lengths differ, only the most common
    length is used, with ties going to the longest. Zero-variance directions are dropped, so fewer than two distinct
    rows yield no components. The choice of components is arbitrary for repeated eigenvalues. Only the sums and the
    scatter matrix are collected to the driver.
    """
    n_rows, sums, cov = _compute_moments(vectors, vector_column, block_rows)
    variances, components = np.linalg.eigh(cov)
    selected = np.flatnonzero(
        variances > _ZERO_VARIANCE_TOLERANCE * variances.max(initial=0)
    )[::-1]
    signs = [
        np.sign(component[np.argmax(abs(component).round(12))])
        for component in components.T[selected]
    ]
    return WhiteningModel(
        n_rows,
        sums,
        variances[selected],
        components[:, selected] * signs,
        float(np.trace(cov)),
    )


def covariance(
    vectors: DataFrame, vector_column: str = "embedding", block_rows: int = BLOCK_ROWS
) -> np.ndarray:
    """Return the population covariance matrix (divisor n) of the rows that `fit_whitening` would use."""
    return _compute_moments(vectors, vector_column, block_rows)[2]


def whiten(
    vectors: DataFrame,
    model: WhiteningModel,
    n_components: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto the components and scaled to unit variance.

    The value is null if the vector is invalid or doesn't match the model's width, or if the model has no components.
    Rows with null or duplicate ids are projected normally. An existing ``whitened`` column is replaced.
    """
    matrix = model.matrix(n_components)
    if not matrix.size:
        return vectors.drop("whitened").withColumn(
            "whitened", lit(None).cast("array<double>")
        )
    keyed_table = KeyedTable(vectors, id_column)
    keyed_df = keyed_table.select(vector=column(vector_column))
    return keyed_table.attach(
        _RowBlocks(keyed_df, model.n_rows, model.sums, block_rows).times(matrix)
    )


def _compute_moments(
    vectors: DataFrame, vector_column: str, block_rows: int
) -> tuple[int, tuple, np.ndarray]:
    df = vectors.select(column(vector_column).alias("vector"))
    is_integral = isinstance(df.schema[0].dataType.elementType, IntegralType)
    exploded_df = df.where(is_valid_vector("vector")).selectExpr(
        "array_size(vector) AS width", "posexplode(vector)"
    )
    sum_expr = F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double"))
    sums_df = exploded_df.groupBy("width", "pos").agg(
        count("*").alias("n_rows"), sum_expr.alias("total")
    )
    by_width_df = sums_df.groupBy("n_rows", "width").agg(
        expr("sort_array(collect_list(struct(pos, total))).total")
    )
    most_common = by_width_df.orderBy(desc("n_rows"), desc("width")).first()
    if most_common is None:
        return 0, (), np.zeros((0, 0))
    n_rows = most_common[0]
    sums = tuple(int(x) if isinstance(x, Decimal) else x for x in most_common[2])
    blocks = _RowBlocks(
        df.withColumn("key", lit(0).cast("long")), n_rows, sums, block_rows
    )
    return n_rows, sums, blocks.scatter() / n_rows


class _RowBlocks:
    """Valid (``key``, ``vector``) rows, centred on the mean ``sums / n_rows`` and packed into indexed blocks.

    The blocks are checkpointed so that retried tasks see the same data.
    """

    def __init__(self, df: DataFrame, n_rows: int, sums: tuple, block_rows: int):
        self._spark = df.sparkSession
        self._width = len(sums)
        self._block_rows = block_rows
        ship_package(self._spark)
        # For integer vectors, subtract the integer part of the mean first to avoid losing precision.
        is_integral = isinstance(sums[0], int)
        mean_int = np.array([total // n_rows if is_integral else 0 for total in sums])
        mean_remainder = np.array(
            [(total % n_rows if is_integral else total) / n_rows for total in sums]
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(start, block_rows)
                    for start in range(0, len(batch), block_rows)
                ):
                    centred = (
                        chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
                        - mean_int
                        - mean_remainder
                    )
                    yield pa.record_batch(
                        {
                            "keys": [chunk["key"].to_numpy()],
                            "matrix": _to_arrow_matrix(centred),
                        }
                    )

        valid_df = df.where(
            is_valid_vector("vector") & (array_size("vector") == self._width)
        )
        packed_df = valid_df.mapInArrow(
            pack_blocks, _schema_with_matrix("keys array<long>")
        )
        packed_df = pin(packed_df.withColumn("place", monotonically_increasing_id()))
        index_df, self._n_blocks = number_rows(packed_df.select("place"), ["place"])
        n_tasks = _choose_task_count(
            self._spark, self._n_blocks, block_rows, self._width
        )
        self._n_lanes = math.isqrt(n_tasks - 1) + 1
        self._blocks = packed_df.join(
            Lookup(index_df.selectExpr("place", "row_no - 1 AS block")).hinted, "place"
        )
        # A matrix product inherits its partition count from its operands.
        if packed_df.rdd.getNumPartitions() < n_tasks / 2:
            self._blocks = self._blocks.repartition(n_tasks, "block")

    def partial_scatters(self) -> DataFrame:
        """Compute X^T X in parts. Each lane pair yields the scatter matrix of its own blocks as ``values``."""
        return _extract_blocks(
            self._staggered("block")
            .transpose()
            .multiply(self._staggered(f"block div {self._n_lanes}"))
        )

    def scatter(self) -> np.ndarray:
        sums_df = (
            self.partial_scatters()
            .select(posexplode("values"))
            .groupBy("pos")
            .agg(F.sum("col").alias("sum"))
        )
        return (
            sums_df.toArrow()
            .sort_by("pos")["sum"]
            .to_numpy()
            .reshape(self._width, self._width)
        )

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply the rows by a small matrix, replicated per lane, and return ``key`` and ``whitened``."""
        if not self._n_blocks:
            return self._blocks.selectExpr("block AS key", "array(0D) AS whitened")
        n_lanes = self._n_lanes
        n_columns = matrix.shape[1]

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    pa.record_batch(
                        {"lane": [lane], "matrix": _to_arrow_matrix(matrix)}
                    )
                    for lane in batch["id"]
                )

        replicas_df = self._spark.range(n_lanes, numPartitions=n_lanes).mapInArrow(
            replicate, _schema_with_matrix("lane long")
        )
        block_diag = _build_block_matrix(
            replicas_df.withColumn("block", col("lane")),
            matrix.shape,
            (n_lanes, n_lanes),
        )
        product_df = _extract_blocks(self._staggered("block").multiply(block_diag))
        row_sql = (
            f"transform(sequence(0, {n_columns - 1}), j -> values[j * size(keys) + i])"
        )
        keyed_df = product_df.join(self._blocks.drop("matrix").hint("merge"), "block")
        return pin(
            keyed_df.selectExpr(
                f"inline(transform(keys, (key, i) -> struct(key, {row_sql} AS whitened)))"
            )
        )

    def _staggered(self, lane_sql: str) -> BlockMatrix:
        """Build a block matrix with blocks assigned to lanes by `lane_sql`. Short blocks are implicitly zero-padded."""
        blocks_df = self._blocks.withColumn(
            "lane", expr(f"{lane_sql} % {self._n_lanes}")
        )
        return _build_block_matrix(
            blocks_df, (self._block_rows, self._width), (self._n_blocks, self._n_lanes)
        )


# Pass blocks to and from MLlib as DataFrames. Its Python wrappers go through an RDD, which would box every element.


def _schema_with_matrix(columns_ddl: str) -> StructType:
    return StructType.fromDDL(columns_ddl).add("matrix", MatrixUDT())


def _to_arrow_matrix(matrix: np.ndarray) -> pa.Array:
    fields = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": len(matrix),
        "numCols": matrix.shape[1],
        "isTransposed": True,
    }
    return pa.array([fields | {"values": matrix.ravel()}], to_arrow_type(MatrixUDT()))


def _build_block_matrix(
    blocks_df: DataFrame, block_shape: tuple[int, int], grid_shape: tuple[int, int]
) -> BlockMatrix:
    indexed_df = blocks_df.select(struct("block", "lane"), "matrix")
    shape = block_shape[0] * grid_shape[0], block_shape[1] * grid_shape[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *block_shape, *shape),
        *block_shape,
    )


def _extract_blocks(product: BlockMatrix) -> DataFrame:
    """Return each block's row index (``block``) and its ``values`` in column-major order."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", product._java_matrix_wrapper._java_model
    ).toDF("place", "matrix")
    return blocks_df.select(
        expr("bigint(place._1) AS block"),
        unwrap_udt("matrix")["values"].alias("values"),
    )


def _choose_task_count(
    spark: SparkSession, n_blocks: int, block_rows: int, width: int
) -> int:
    """Return a task count that fully utilises the cluster and bounds the number of values per task."""
    blocks_per_task = max(
        min(_VALUES_PER_TASK // width, rows_per_task(spark)) // block_rows, 1
    )
    return max(
        -(-n_blocks // blocks_per_task), min(n_blocks, get_shuffle_partitions(spark)), 1
    )

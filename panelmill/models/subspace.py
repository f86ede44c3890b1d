"""Matrix-free solver for the leading eigenvectors of a covariance matrix that is too large to materialise.

Each iteration multiplies the matrix by a narrow block of vectors in one pass over the rows. The leading Ritz vectors
of the current subspace are retained, and their residuals form the next block. Tasks, shuffles and the driver hold only
a few arrays of shape (width, block size), never (width, width).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from panelmill.functions.numbers import finite_or_null
from panelmill.models.moments import CONSTANT_TOLERANCE
from panelmill.runtime.scratch import pin
from panelmill.runtime.workers import ship_package

TOLERANCE = 1e-9
MAX_PASSES = 200

# Oversampling adds little cost per pass and speeds up convergence when eigenvalues are clustered.
_OVERSAMPLING_VECTORS = 14
_RETAINED_BLOCKS = 3
_VALUES_PER_BATCH = 1 << 19


class CentredRows:
    """Mean-centred vectors of equal length, materialised as small matrices. Missing values are imputed with the mean.

    Attributes:
        n_rows: The number of vectors.
        mean: The mean of each feature.
        scale: The divisor of each feature: its sample standard deviation with `standardise`, otherwise 1.
        total_variance: The trace of the sample covariance matrix after scaling.
    """

    def __init__(
        self, df: DataFrame, vector: Column, width: int, standardise: bool = False
    ):
        ship_package(df.sparkSession)
        vectors_df = df.select(vector.cast("array<double>").alias("vector"))
        exploded_df = vectors_df.select(posexplode("vector")).select(
            "pos", finite_or_null("col").alias("x")
        )
        is_constant_sql = f"max(x) - min(x) <= {CONSTANT_TOLERANCE} * max(abs(x))"
        stats_df = exploded_df.groupBy("pos").agg(
            expr("count(*) AS n_rows"),
            expr("coalesce(avg(x), 0) AS mean"),
            expr(
                f"if(NOT ({is_constant_sql}), var_pop(x) * count(x) / (count(*) - 1), 0) AS variance"
            ),
        )
        stats = stats_df.toArrow().sort_by("pos")
        self.n_rows = stats["n_rows"][0].as_py() if len(stats) else 0
        self.width = width
        self.mean = stats["mean"].to_numpy()
        variances = stats["variance"].to_numpy()
        self.scale = np.sqrt(np.where(standardise & (variances > 0), variances, 1))
        self.total_variance = float((variances / self.scale**2).sum())
        mean = self.mean
        scale_factor = (variances > 0) / self.scale
        chunk_size = _VALUES_PER_BATCH // max(width, 1) + 1

        def centre_and_serialise(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch["vector"][start : start + chunk_size]
                    centred = (
                        chunk.flatten()
                        .to_numpy(zero_copy_only=False)
                        .reshape(len(chunk), -1)
                        - mean
                    ) * scale_factor
                    yield pa.record_batch(
                        {
                            "matrix": [
                                np.where(np.isfinite(centred), centred, 0).tobytes()
                            ]
                        }
                    )

        self._matrices = (
            pin(vectors_df.mapInArrow(centre_and_serialise, "matrix binary"))
            if self.n_rows
            else None
        )

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """Multiply the sample covariance matrix by a block of column vectors, summing per-partition products."""
        width = self.width

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = np.zeros(block.shape)
            for batch in batches:
                for serialised in batch["matrix"]:
                    matrix = np.frombuffer(serialised.as_buffer()).reshape(-1, width)
                    product += matrix.T @ (matrix @ block)
            yield pa.record_batch(
                {"cell": np.arange(product.size), "value": product.ravel()}
            )

        sums_df = (
            self._matrices.mapInArrow(multiply_partition, "cell long, value double")
            .groupBy("cell")
            .agg(F.sum("value"))
        )
        return sums_df.toArrow().sort_by("cell")[1].to_numpy().reshape(
            block.shape
        ) / max(self.n_rows - 1, 1)


def leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray],
    width: int,
    n_components: int,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a positive semidefinite matrix and their unit eigenvectors as columns.

    `matmul` multiplies the matrix by a block. Iteration stops once every residual is within `tolerance` relative to
    its eigenvalue, or is down to rounding error. If it doesn't converge within `MAX_PASSES`, ArithmeticError is raised
    rather than returning an inaccurate result.
    """
    block_size = min(n_components + _OVERSAMPLING_VECTORS, width)
    basis, products = np.zeros((width, 0)), np.zeros((width, 0))
    next_block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(width, block_size))
    ).Q
    for _ in range(MAX_PASSES):
        basis, products = np.hstack([basis, next_block]), np.hstack(
            [products, matmul(next_block)]
        )
        eigenvalues, rotation = (
            part[..., ::-1][..., : _RETAINED_BLOCKS * block_size]
            for part in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ rotation, products @ rotation
        residuals = (products - basis * eigenvalues)[:, :block_size]
        is_unconverged = (
            np.linalg.norm(residuals, axis=0)
            > tolerance * abs(eigenvalues[:block_size]) + 1e-14 * eigenvalues[0]
        )
        next_block = _orthonormalize_against(basis, residuals[:, is_unconverged])
        if not is_unconverged[:n_components].any() or not next_block.size:
            return eigenvalues[:n_components], basis[:, :n_components]
    raise ArithmeticError(f"The components have not settled after {MAX_PASSES} passes")


def _orthonormalize_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormalise `vectors` against an orthonormal basis, dropping linearly dependent directions.

    The second pass reorthogonalises to remove rounding error.
    """
    for _ in range(2):
        vectors = vectors / np.linalg.norm(vectors, axis=0)
        directions, singular_values, _ = np.linalg.svd(
            vectors - basis @ (basis.T @ vectors), full_matrices=False
        )
        vectors = directions[:, singular_values > 1e-8]
    return vectors

"""Correlations between the columns of a wide table with missing values."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from panelmill.functions.expressions import column, quoted
from panelmill.runtime.workers import ship_package

BLOCK_COLUMNS = 256

# The moments of a pair of columns are its count, two means, two sums of squares and the sum of products.
_N_MOMENTS = 6
_ROWS_PER_BATCH = 2048
# A sum of squares that mean correction reduces below this fraction has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def correlation(x: str, y: str) -> Column:
    """Return a Pearson ``correlation`` aggregate for two columns without missing values, null if either is constant."""
    x, y = quoted(x), quoted(y)
    pearson_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), {pearson_sql}, NULL) AS correlation"
    )


def pairwise_correlations(
    df: DataFrame, cells: Column | str, min_rows: int = 3, block: int = BLOCK_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of positions in a column of equal-length arrays.

    Each pair uses only the rows where both values are finite. Returns the indices ``a`` < ``b``, ``n_pairs`` and
    ``correlation``, which is null if either side is constant over those rows. Each task processes one pair of column
    blocks at a time, so its memory use depends only on `block`. Only partial moments are shuffled.
    """
    ship_package(df.sparkSession)
    vectors_df = df.select(
        explode(array(column(cells).cast("array<double>"))).alias("cells")
    ).where("size(cells) > 1")
    left_blocks_df = vectors_df.selectExpr(
        "cells", f"explode(sequence(0, size(cells) - 1, {block})) AS a"
    )
    non_empty_df = left_blocks_df.withColumn(
        "x", expr(f"slice(cells, a + 1, {block})")
    ).where("array_max(x) IS NOT NULL")
    block_pairs_df = non_empty_df.selectExpr(
        "*", f"explode(sequence(a, size(cells) - 1, {block})) AS b"
    ).selectExpr("a", "b", "x", f"slice(cells, b + 1, {block}) AS y")
    sorted_df = block_pairs_df.where("array_max(y) IS NOT NULL").sortWithinPartitions(
        "a", "b"
    )
    partials_df = sorted_df.mapInArrow(
        _compute_partial_moments, "a int, b int, moments binary"
    )
    repartitioned_df = partials_df.repartition("a", "b").sortWithinPartitions("a", "b")
    pearson_sql = "if(saa > 0 AND sbb > 0, greatest(-1D, least(1D, sab / sqrt(saa) / sqrt(sbb))), NULL)"
    return (
        repartitioned_df.mapInArrow(
            _merge_partial_moments,
            "a int, b int, n double, saa double, sbb double, sab double",
        )
        .where(f"a < b AND n >= {max(min_rows, 1)}")
        .selectExpr("a", "b", "bigint(n) AS n_pairs", f"{pearson_sql} AS correlation")
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of partial moments per column index ``a`` and block starting at index ``b``."""

    def iter_chunk_moments() -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for batch in batches:
            a = batch["a"].to_numpy()
            b = batch["b"].to_numpy()
            key_boundaries = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
            starts = np.union1d(
                key_boundaries, np.arange(0, len(a), _ROWS_PER_BATCH)
            ).tolist()
            for start, stop in zip(starts, [*starts[1:], len(a)]):
                x, y = (
                    batch[name][start:stop].flatten().to_numpy(zero_copy_only=False)
                    for name in "xy"
                )
                yield (a[start], b[start]), _compute_pairwise_moments(
                    x.reshape(stop - start, -1), y.reshape(stop - start, -1)
                )

    for (a, b), moments in _folded(iter_chunk_moments()):
        indices = a + np.arange(moments.shape[1], dtype=np.int32)
        serialised = [
            column_moments.tobytes() for column_moments in moments.swapaxes(0, 1)
        ]
        yield pa.record_batch(
            {"a": indices, "b": np.full_like(indices, b), "moments": serialised}
        )


def _merge_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial moments into one row per pair of column indices."""
    partials = (
        ((row["a"], row["b"]), np.frombuffer(row["moments"]).reshape(_N_MOMENTS, -1))
        for batch in batches
        for row in batch.to_pylist()
    )
    for (a, b), (n, _, _, saa, sbb, sab) in _folded(partials):
        indices = b + np.arange(len(n), dtype=np.int32)
        yield pa.record_batch(
            {
                "a": np.full_like(indices, a),
                "b": indices,
                "n": n,
                "saa": saa,
                "sbb": sbb,
                "sab": sab,
            }
        )


def _folded(
    partials: Iterator[tuple[tuple, np.ndarray]],
) -> Iterator[tuple[tuple, np.ndarray]]:
    for key, group in groupby(partials, lambda partial: partial[0]):
        yield key, reduce(_combine_moments, (moments for _, moments in group))


def _combine_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the pooled moments of both sets of rows. A constant column's sum of squares stays exactly zero."""
    fraction, (delta_a, delta_b) = (
        other[0] / np.maximum(one[0] + other[0], 1),
        other[1:3] - one[1:3],
    )
    merged = one + other
    merged[1:3] = one[1:3] + np.array([delta_a, delta_b]) * fraction
    merged[3:] += np.array(
        [delta_a * delta_a, delta_b * delta_b, delta_a * delta_b]
    ) * (one[0] * fraction)
    return merged


def _compute_pairwise_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the moments of each column of `x` with each column of `y` using matrix products.

    If a column is nearly constant over the rows it shares with another, the products suffer catastrophic
    cancellation, so that pair is recomputed by direct summation.
    """
    has_x, has_y = np.isfinite(x), np.isfinite(y)
    (centre_x, dx), (centre_y, dy) = _centre_columns(x, has_x), _centre_columns(
        y, has_y
    )
    mask_x = has_x.astype(float)
    mask_y = has_y.astype(float)
    n = mask_x.T @ mask_y
    squares_a = (dx * dx).T @ mask_y
    squares_b = mask_x.T @ (dy * dy)
    offset_a = dx.T @ mask_y / np.maximum(n, 1)
    offset_b = mask_x.T @ dy / np.maximum(n, 1)
    saa = squares_a - n * offset_a * offset_a
    sbb = squares_b - n * offset_b * offset_b
    sab = dx.T @ dy - n * offset_a * offset_b
    moments = np.array(
        [n, centre_x[:, None] + offset_a, centre_y + offset_b, saa, sbb, sab]
    ) * (n > 0)
    is_unstable = (n > 0) & (
        (saa <= _CANCELLATION_THRESHOLD * squares_a)
        | (sbb <= _CANCELLATION_THRESHOLD * squares_b)
    )
    for a in np.flatnonzero(is_unstable.any(axis=1)):
        subset = np.ix_(has_x[:, a], is_unstable[a])
        (mean_a, u), (mean_b, v) = _centre_columns(
            x[has_x[:, a], a, None], has_y[subset]
        ), _centre_columns(y[subset], has_y[subset])
        moments[1:, a, is_unstable[a]] = (
            mean_a,
            mean_b,
            (u * u).sum(axis=0),
            (v * v).sum(axis=0),
            (u * v).sum(axis=0),
        )
    return moments


def _centre_columns(
    values: np.ndarray, is_present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the deviations from them, with zero deviations for missing values.

    Each column is first shifted by one of its own values, which keeps constant columns exact.
    """
    values = np.where(is_present, values, 0)
    origin = np.take_along_axis(values, is_present.argmax(axis=0)[None], axis=0)[0]
    offsets = (values - origin) * is_present
    mean_offset = offsets.sum(axis=0) / np.maximum(is_present.sum(axis=0), 1)
    return origin + mean_offset, (offsets - mean_offset) * is_present

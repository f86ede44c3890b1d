"""Tests for block-matrix whitening against a NumPy reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from panelmill.llm import jobs
from panelmill.llm.tables import SCHEMAS
from panelmill.llm.whitening import _RowBlocks, covariance, fit_whitening, whiten
from tests.llm.conftest import EXTRA_COLUMNS
from tests.support import INF, NAN, assert_rows, settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_correlated_vectors(n_rows: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))


def reference_whitened_embeddings(embeddings: list[tuple]) -> list[tuple]:
    """Compute the expected rows of `jobs.whitened_embeddings` with NumPy, excluding the last column."""
    valid_rows = [
        (key, vec)
        for key, vec in embeddings
        if vec and None not in vec and np.isfinite(vec).all()
    ]
    if not valid_rows:
        return []
    quantized = np.floor(
        256 * np.array([vec for _, vec in valid_rows], np.float32).astype(float)
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    _, singular_values, axes = np.linalg.svd(distinct - sums / n, full_matrices=False)
    variances = singular_values**2 / n
    return [
        (
            key,
            i,
            n,
            int(((n * x - sums) ** 2).sum()),
            float((x - sums / n) @ axis / np.sqrt(var)),
            var / variances.sum(),
        )
        for i, (var, raw_axis) in enumerate(zip(variances[:4], axes), 1)
        if var > 1e-9
        for axis in [raw_axis * np.sign(raw_axis[np.argmax(abs(raw_axis).round(12))])]
        for (key, _), x in zip(valid_rows, quantized)
    ]


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_whitened_vectors_match_numpy_and_have_identity_covariance(frame, block_rows):
    rows = make_correlated_vectors(300, 6) + 1e6
    df = frame(enumerate(rows.tolist()), VECTOR_SCHEMA)
    model = fit_whitening(df, block_rows=block_rows)
    variances, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, variances[::-1], rtol=1e-8)
    whitened = whiten(df, model, block_rows=block_rows)
    actual = np.array([row.whitened for row in sorted(whitened.collect())])
    expected = ((rows - rows.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1]
    assert np.allclose(actual, expected * np.sign(actual[0] * expected[0]), atol=1e-6)
    assert np.allclose(covariance(whitened, "whitened"), np.eye(6), atol=1e-8)


def test_block_products_are_distributed_across_tasks(spark, frame):
    df = frame(
        enumerate(make_correlated_vectors(640, 3).tolist()),
        "key bigint, vector array<double>",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        blocks = _RowBlocks(df, 1, (0.0,) * 3, block_rows=10)
    assert_rows(
        blocks.partial_scatters().select(spark_partition_id()),
        [(partition,) for partition in range(16)],
    )


def test_whiten_returns_null_for_invalid_vectors_and_preserves_rows_and_columns(
    frame, any_scale
):
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [-1.0, 0.0]), (None, [-1.0, 0.0])]
    invalid = [
        (2, None),
        (3, []),
        (4, [1.0, None]),
        (5, [NAN, 1.0]),
        (6, [1.0, -INF]),
        (7, [1.0, 2.0, 3.0]),
        (None, None),
    ]
    extra_columns = {
        name: lit("extra") for name in (*EXTRA_COLUMNS, "vector", "whitened")
    }
    df = frame(valid + invalid, VECTOR_SCHEMA).withColumns(extra_columns)
    result = whiten(df, fit_whitening(df))
    assert (
        result.columns == df.columns
        and result.where("key = 'extra' AND vector = 'extra'").count() == 11
    )
    expected = [(key, vector[:1]) for key, vector in valid] + [
        (key, None) for key, _ in invalid
    ]
    assert_rows(result.select("vec_id", "whitened"), expected)


@pytest.mark.parametrize(("kind", "large"), [("bigint", 2**63 - 1), ("tinyint", 127)])
def test_integer_sums_are_exact_and_do_not_overflow(frame, kind, large):
    vectors = [[large - offset, offset - large] for offset in range(5)] * 9 + [
        [1, None],
        [1],
        None,
    ]
    model = fit_whitening(
        frame([(vector,) for vector in vectors], f"embedding array<{kind}>").coalesce(2)
    )
    assert model.sums == (45 * (large - 2), 45 * (2 - large)) and np.allclose(
        model.variances, [4]
    )


def test_whiten_handles_input_without_valid_vectors(frame):
    model = fit_whitening(frame([(1, [1.0]), (2, [2.0])], VECTOR_SCHEMA))
    assert whiten(frame([], VECTOR_SCHEMA), model).collect() == []
    assert_rows(whiten(frame([(1, None)], VECTOR_SCHEMA), model), [(1, None, None)])


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [[0.5, 1.0]] * 3,
        [
            [0.5, 1.0, 0.0],
            [0.501, 1.0, -0.0],
            [-3.0, 1.0, 0.25],
            None,
            [NAN, 0.0, 0.0],
            [None, 0.0, 0.0],
        ],
        [[1.0] * 6] * 200 + make_correlated_vectors(50, 6).tolist(),
    ],
    ids=["empty", "all_equal", "two_distinct", "one_very_common"],
)
def test_job_matches_reference_on_edge_cases(spark, frame, tmp_path, vectors):
    rows = list(enumerate(vectors))
    frame([(*row, None) for row in rows], SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_rows(
        jobs.whitened_embeddings(spark, tmp_path),
        [(*row, 0.0) for row in reference_whitened_embeddings(rows)],
    )

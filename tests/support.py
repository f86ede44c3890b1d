"""Shared test helpers for configuring Spark, comparing results and collecting job metrics."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelmill.operators.lookup import ROWS_PER_TASK_SETTING
from panelmill.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

# Force the large-data code paths on tiny tables: disable broadcast joins and treat groups of a few rows as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "3",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each landed table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _sorted(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float fields first, so that rounding errors don't determine the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    normalized = [
        tuple(bytes(value) if isinstance(value, bytearray) else value for value in row)
        for row in rows
    ]
    return sorted(normalized, key=sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = _sorted(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected_rows = _sorted(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:8]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            ), (row, expected_row)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the columns, types and rows match those of a DuckDB query over the landed tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types, strict=True)), (
            result.dtypes,
            expected.columns,
            types,
        )
        ntz_casts = {
            name: result[name].cast("timestamp_ntz")
            for name, dtype in result.dtypes
            if dtype == "timestamp"
        }
        assert_rows(result.withColumns(ntz_casts), expected.fetchall(), tolerance=1e-7)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect ``rows_read`` (from files), ``rows_shuffled`` and ``bytes_shuffled`` for the jobs run in the block.

    ``rows_per_task`` is the maximum, across stages, of the mean number of shuffle records read per task.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages immediately. Those did no work, but all completed stages must remain.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    n_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert n_completed >= sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    for stage in stages:
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
        metrics.update(bytes_shuffled=stage.shuffleWriteBytes())
        metrics["rows_per_task"] = max(
            metrics["rows_per_task"],
            stage.shuffleReadRecords() / max(stage.numTasks(), 1),
        )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_density(values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the bandwidth, grid and density of a Gaussian KDE, evaluating every kernel at every grid point."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2) / math.sqrt(
        2 * math.pi
    )
    return bandwidth, x, kernels.mean(axis=1) / bandwidth


def reference_bootstrap_band(
    actual: np.ndarray, prediction: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Return the bounds of the 95% confidence band from 20,000 bootstrap resamples of exactly the original size."""
    indices = np.random.default_rng(0).integers(len(actual), size=(20_000, len(actual)))
    mean_x = actual[indices].mean(axis=1, keepdims=True)
    mean_y = prediction[indices].mean(axis=1, keepdims=True)
    dx = actual[indices] - mean_x
    slope = (dx * prediction[indices]).sum(axis=1, keepdims=True) / (dx * dx).sum(
        axis=1, keepdims=True
    )
    return np.quantile(mean_y + slope * (x - mean_x), [0.025, 0.975], axis=0)

import numpy as np
import pytest

from panelmill.operators.quantiles import summarize
from tests.growth.conftest import MAX_ROWS_PER_TASK, N_CELLS, N_COUNTRIES, N_INDICATORS
from tests.support import assert_rows, settings, work_done


def assert_quartiles(
    spark, n_groups: int, value_expr: str, expected_values: np.ndarray
):
    """Check each group's quartiles of `value_expr`, evaluated per ``country`` index, and return the Spark metrics."""
    cells = spark.range(n_groups * N_COUNTRIES).selectExpr(
        f"id % {n_groups} AS key", f"id div {n_groups} AS country"
    )
    quartiles = np.quantile(expected_values, [0.25, 0.5, 0.75]).tolist()
    with work_done(spark) as metrics:
        summary = summarize(
            cells.selectExpr("key", f"double({value_expr}) AS value"), ["key"]
        )
        actual = summary.select("key", "n_values", "q1", "median_value", "q3")
        assert_rows(actual, [(key, N_COUNTRIES, *quartiles) for key in range(n_groups)])
    return metrics


@pytest.mark.parametrize("n_groups", [N_INDICATORS, 2 * N_INDICATORS])
def test_clustered_values_are_shuffled_once_with_bounded_task_size(spark, n_groups):
    metrics = assert_quartiles(
        spark, n_groups, "1e6 + country", 1e6 + np.arange(N_COUNTRIES)
    )
    assert (
        metrics["rows_per_task"] < MAX_ROWS_PER_TASK
        and metrics["rows_shuffled"] < 1.05 * n_groups * N_COUNTRIES
    )


def test_duplicate_values_are_not_shuffled(spark):
    metrics = assert_quartiles(
        spark, N_INDICATORS, "country % 2", np.arange(N_COUNTRIES) % 2
    )
    assert metrics["rows_shuffled"] < 0.01 * N_CELLS


def test_values_far_from_quartiles_are_not_shuffled_with_auto_broadcast_disabled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = assert_quartiles(
            spark, N_INDICATORS, "country", np.arange(N_COUNTRIES)
        )
    assert metrics["rows_shuffled"] < 0.25 * N_CELLS

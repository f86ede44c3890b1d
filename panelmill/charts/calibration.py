"""Regression lines of predicted against actual values, with 95% confidence bands.

The input has ``model``, ``actual`` and ``prediction`` columns. Models with fewer than three rows or with
constant actual values are excluded.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from panelmill.charts.grid import with_grid
from panelmill.functions.expressions import quoted
from panelmill.operators.lookup import Lookup
from panelmill.runtime.frames import repartition_evenly

# Z-score and percentile bounds for a 95% confidence interval.
_Z_95 = "1.96D"
_CI_95_PERCENTILES = "array(0.025D, 0.975D)"

# The probability that a Poisson(1) count exceeds this cap is below 1e-10.
_MAX_POISSON_COUNT = 12


def _fit_regression_lines(predictions: DataFrame) -> DataFrame:
    lines = predictions.groupBy("model").agg(
        expr("count(*) AS n"),
        expr("min(actual) AS first_x"),
        expr("max(actual) AS last_x"),
        expr("avg(actual) AS mean_x"),
        expr("regr_sxx(prediction, actual) AS sxx"),
        expr("regr_syy(prediction, actual) AS syy"),
        expr("regr_slope(prediction, actual) AS slope"),
        expr("regr_intercept(prediction, actual) AS intercept"),
    )
    return lines.where("n >= 3 AND first_x < last_x")


def _evaluate_lines_on_grid(lines: DataFrame, n_points: int) -> DataFrame:
    return with_grid(lines, "first_x", "last_x", n_points).withColumn(
        "fitted", expr("intercept + slope * x")
    )


def compute_calibration_line(predictions: DataFrame, n_points: int = 100) -> DataFrame:
    """Evaluate each model's least-squares line on a grid, with a confidence band of 1.96 standard errors."""
    residual_variance = "greatest(syy - slope * slope * sxx, 0D) / (n - 2)"
    margin = (
        f"{_Z_95} * sqrt({residual_variance} * (1D / n + pow(x - mean_x, 2) / sxx))"
    )
    return _evaluate_lines_on_grid(
        _fit_regression_lines(predictions), n_points
    ).selectExpr(
        "model",
        "grid_no",
        "x",
        "slope",
        "intercept",
        "fitted",
        f"fitted - {margin} AS band_low",
        f"fitted + {margin} AS band_high",
    )


def _poisson_count_sql(random_long: str) -> str:
    """Build a SQL expression that maps a uniform 64-bit integer to a Poisson(1) count."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cases = [
        f"WHEN {random_long} < {int((prob - 0.5) * 2**64)}L THEN {count}D"
        for count, prob in enumerate(cdf)
    ]
    return f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_COUNT}D END"


def compute_bootstrap_band(
    predictions: DataFrame,
    key: str,
    n_resamples: int = 1000,
    n_points: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return the lines from `compute_calibration_line` with a bootstrap band. `key` must be unique within a model.

    Uses the Poisson bootstrap, deriving each row's weight in each resample from a hash. Resamples are aggregated
    without being materialized, so one pass covers them all and the weights are deterministic. The aggregates
    measure each resample's deviation from the full-sample fit, which keeps the computation numerically stable.
    """
    lines = Lookup(
        _fit_regression_lines(predictions).withColumn(
            "line_no", monotonically_increasing_id()
        )
    )
    residuals = lines.join(predictions, ["model"]).selectExpr(
        "line_no",
        f"xxhash64({seed}, {quoted(key)}) AS row_hash",
        "actual - mean_x AS u",
        "prediction - intercept - slope * actual AS residual",
    )
    weighted_rows = (
        repartition_evenly(residuals, "row_hash")
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample_no")
        .withColumn("random", xxhash64("row_hash", "resample_no"))
        .withColumn("draws", expr(_poisson_count_sql("random")))
    )
    moments = {
        "mean_u": "u",
        "mean_r": "residual",
        "mean_uu": "u * u",
        "mean_ur": "u * residual",
    }
    resamples = weighted_rows.groupBy("line_no", "resample_no").agg(
        *[
            expr(f"try_divide(sum(draws * {term}), sum(draws)) AS {name}")
            for name, term in moments.items()
        ],
        expr("min(if(draws > 0, u, NULL)) < max(if(draws > 0, u, NULL)) AS has_line"),
    )
    slope_delta = "try_divide(mean_ur - mean_u * mean_r, mean_uu - mean_u * mean_u)"
    refits = resamples.where("has_line").selectExpr(
        "line_no", f"{slope_delta} AS tilt", f"mean_r - {slope_delta} * mean_u AS lift"
    )
    # Each percentile group holds one value per resample, regardless of the input row count.
    return (
        _evaluate_lines_on_grid(refits.join(lines.hinted, "line_no"), n_points)
        .groupBy("model", "grid_no", "x", "fitted")
        .agg(
            expr(
                f"percentile(fitted + lift + tilt * (x - mean_x), {_CI_95_PERCENTILES}) AS band"
            )
        )
        .selectExpr(
            "model",
            "grid_no",
            "x",
            "fitted",
            "band[0] AS band_low",
            "band[1] AS band_high",
        )
    )

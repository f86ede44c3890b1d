"""Gaussian kernel density estimation (KDE).

Evaluating every value's kernel at every grid point would multiply the row count by the grid size. Instead,
each value is processed once, as in the fast Gauss transform (Greengard and Strain, 1991). In bandwidth units,
let ``d`` be a value's offset from its bin centre and ``t`` a grid point's offset from that centre. Then::

    exp(-(t - d)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k * exp(-d^2 / 2) * d^k / k!

The factors in ``d`` are pre-aggregated per bin, and only the bins are evaluated on the grid.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.charts.grid import with_grid
from panelmill.functions.expressions import column, double_sql, quoted
from panelmill.operators.filters import filter_not_null
from panelmill.operators.lookup import Lookup
from panelmill.runtime.frames import repartition_evenly

# Enough terms to keep truncation error below rounding error wherever a kernel exceeds 1e-20 of its peak.
EXACT_SERIES_TERMS = 13
# Enough terms to keep each kernel's error below 0.04% of its peak.
APPROX_SERIES_TERMS = 2

_BINS_PER_BANDWIDTH = 16
# Beyond this many bandwidths the kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
# Grid padding on each side of the data range, in bandwidths.
_GRID_MARGIN = 3


def estimate_group_density(
    df: DataFrame,
    by: Sequence[str],
    value: str = "value",
    n_points: int = 200,
    n_terms: int = EXACT_SERIES_TERMS,
) -> DataFrame:
    """Estimate a unit-area density curve for each group, using Scott's rule for the bandwidth.

    The output columns are `by`, ``grid_no``, ``n_values``, ``bandwidth``, ``x`` and ``density``. Groups with a
    null key or fewer than two distinct values are excluded. `df` is scanned twice.
    """
    values = filter_not_null(
        df.select(*map(column, by), column(value).alias("value")), *by, "value"
    )
    group_stats = values.groupBy(*map(column, by)).agg(
        expr("count(*) AS n_values"),
        expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    curves = Lookup(
        group_stats.where("low < high").selectExpr(
            *map(quoted, by),
            "monotonically_increasing_id() AS curve_no",
            "n_values",
            "bandwidth",
            f"low - {_GRID_MARGIN} * bandwidth AS first_x",
            f"high + {_GRID_MARGIN} * bandwidth AS last_x",
        )
    )
    kernel_sums = _compute_kernel_sums(
        _aggregate_bins(curves.join(values, by), n_points, n_terms), n_points, n_terms
    )
    density = f"coalesce(kernel_sum, 0D) / (n_values * bandwidth * {double_sql(math.sqrt(2 * math.pi))})"
    return (
        with_grid(curves.frame, "first_x", "last_x", n_points)
        .join(kernel_sums, ["curve_no", "grid_no"], "left")
        .selectExpr(
            *map(quoted, by),
            "grid_no",
            "n_values",
            "bandwidth",
            "x",
            f"{density} AS density",
        )
    )


def _aggregate_bins(values: DataFrame, n_points: int, n_terms: int) -> DataFrame:
    """Return one row per bin with its series coefficients, plus its ``centre`` and the grid ``step`` in bandwidths."""
    scaled = values.selectExpr(
        "curve_no",
        f"(last_x - first_x) / {n_points - 1} / bandwidth AS step",
        "(value - first_x) / bandwidth AS z",
    ).withColumn(
        "centre", expr(f"rint(z * {_BINS_PER_BANDWIDTH}) / {_BINS_PER_BANDWIDTH}")
    )
    offsets = scaled.selectExpr("*", "z - centre AS d").selectExpr(
        "*", "exp(-d * d / 2) AS weight", "d * d * d * d AS d4"
    )
    coefficients = [
        expr(
            f"sum(weight{' * d4' * (k // 4)}{' * d' * (k % 4)}) / {math.factorial(k)}D AS c{k}"
        )
        for k in range(n_terms)
    ]
    return offsets.groupBy("curve_no", "step", "centre").agg(*coefficients)


def _compute_kernel_sums(bins: DataFrame, n_points: int, n_terms: int) -> DataFrame:
    """Sum the unnormalized kernels at each grid point within the cutoff distance of any bin."""
    first_index = f"int(greatest(floor((centre - {_KERNEL_CUTOFF}) / step), 0))"
    last_index = f"int(least(ceil((centre + {_KERNEL_CUTOFF}) / step), {n_points - 1}))"
    series = f"c{n_terms - 1}"
    for k in reversed(range(n_terms - 1)):
        series = f"(c{k} + t * {series})"
    return (
        repartition_evenly(bins, "curve_no", "centre")
        .selectExpr("*", f"explode(sequence({first_index}, {last_index})) AS grid_no")
        .withColumn("t", expr("grid_no * step - centre"))
        .groupBy("curve_no", "grid_no")
        .agg(expr(f"sum(exp(-t * t / 2) * greatest({series}, 0D)) AS kernel_sum"))
    )

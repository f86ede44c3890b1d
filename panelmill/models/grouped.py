"""Per-group linear regression that scales to any number of groups of any size."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
)

from panelmill.functions.expressions import column, double_sql, typed_literal, quoted
from panelmill.models.linear import INTERCEPT, ROOT_TOLERANCE
from panelmill.models.moments import CONSTANT_TOLERANCE, Moments, moment_table
from panelmill.models.tall_qr import CONDITION_LIMIT, solve_groups
from panelmill.operators.lookup import Lookup
from panelmill.runtime.scratch import checkpoint_and_measure

# A feature is treated as collinear if the preceding features leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11
_FIT_SCHEMA = (
    "n_rows bigint, intercept double, weights array<double>, mse double, r2 double"
)


def _is_non_constant_sql(index: int | str) -> str:
    low, high = f"low[{index}]", f"high[{index}]"
    return f"{high} - {low} > {double_sql(CONSTANT_TOLERANCE)} * greatest(abs({low}), abs({high}))"


def regress_by_group(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Fit least squares per group, returning `by`, ``n_rows``, ``intercept``, a ``weights`` array, ``mse`` and ``r2``.

    Each group is aggregated to a covariance matrix before the shuffle and solved on the executors. Only
    ill-conditioned groups are refitted from their QR factors in a second pass. Features that are constant or
    collinear with preceding features get a weight of zero.
    """
    fits_df, metrics = checkpoint_and_measure(
        _fit_from_covariances(df, features, label, by), n_shaky=count_if("_is_shaky")
    )
    well_conditioned_df = fits_df.where("NOT _is_shaky").drop("_is_shaky")
    if not metrics["n_shaky"]:
        return well_conditioned_df
    # Use a struct as the join key because its fields are compared null-safely.
    join_key = struct(lit(0).alias("_any"), *map(column, by)).alias("key")
    ill_conditioned = Lookup(
        fits_df.where("_is_shaky").select(
            join_key, monotonically_increasing_id().alias("group")
        )
    )
    values = array(*[column(name).cast("double") for name in (*features, label)]).alias(
        "values"
    )
    refitted_df = solve_groups(
        ill_conditioned.join(df.select(join_key, values), ["key"], row_key="values"),
        _solve_from_qr_factor,
        _FIT_SCHEMA,
    )
    keyed_df = refitted_df.join(ill_conditioned.hinted, "group")
    return well_conditioned_df.union(
        keyed_df.select(
            *[col("key")[name] for name in by], *well_conditioned_df.columns[len(by) :]
        )
    )


def _solve_from_qr_factor(moments: Moments) -> tuple:
    """Solve one group from its QR factor and return a `_FIT_SCHEMA` row.

    Features are selected in order, skipping any that are collinear with earlier ones up to rounding error.
    """
    r_factor, selected = moments.root, []
    scale = np.linalg.norm(r_factor, axis=0)
    max_abs = np.maximum(abs(moments.low), abs(moments.high))
    for i in np.flatnonzero(moments.varies[:-1]):
        residual_std = abs(np.linalg.qr(r_factor[:, [*selected, i]], "r")[-1, -1])
        if residual_std > max(
            ROOT_TOLERANCE * scale[i], CONSTANT_TOLERANCE * max_abs[i]
        ):
            selected.append(i)
    weights = np.zeros(len(scale) - 1)
    weights[selected] = (
        np.linalg.lstsq(r_factor[:, selected] / scale[selected], r_factor[:, -1])[0]
        / scale[selected]
    )
    mse = float(((r_factor[:, :-1] @ weights - r_factor[:, -1]) ** 2).sum())
    r2 = 1 - mse / float(scale[-1] ** 2) if moments.varies[-1] else None
    return (
        moments.n,
        float(moments.mean[-1] - weights @ moments.mean[:-1]),
        weights.tolist(),
        mse,
        r2,
    )


def _fit_from_covariances(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Fit each group by Gauss-Jordan elimination on its covariance matrix.

    ``_is_shaky`` flags ill-conditioned groups: those with enough rows but a near-zero pivot. After elimination, the
    label's column holds the weights, its last entry holds the residual variance, and the diagonal holds the pivots.
    """
    n_features = len(features)
    moments_df = moment_table(df, list(map(quoted, [*features, label])), by)
    is_valid_pivot = f"{_is_non_constant_sql('k')} AND matrix[k][k] > {double_sql(_COLLINEARITY_TOLERANCE)} * covariance[k][k]"
    elimination_sql = f"""aggregate(sequence(0, {n_features - 1}), covariance, (matrix, k) ->
        transform(matrix, (line, i) -> transform(line, (entry, j) -> CASE
            WHEN i = j AND j <= k THEN entry
            WHEN NOT ({is_valid_pivot}) THEN if(i = k, 0D, entry)
            WHEN i = k THEN entry / matrix[k][k]
            ELSE entry - line[k] * matrix[k][j] / matrix[k][k]
        END)))"""
    reduced_df = moments_df.withColumn("reduced", expr(elimination_sql))
    solved_df = reduced_df.withColumn(
        "solution", expr(f"transform(reduced, line -> line[{n_features}])")
    )
    is_small_pivot = f"{_is_non_constant_sql('k')} AND reduced[k][k] * {double_sql(CONDITION_LIMIT**2)} < covariance[k][k]"
    dot_product_sql = " + ".join(
        f"solution[{i}] * mean[{i}]" for i in range(n_features)
    )
    mse_sql = f"greatest(solution[{n_features}], 0D)"
    return solved_df.selectExpr(
        *map(quoted, by),
        "n AS n_rows",
        f"mean[{n_features}] - ({dot_product_sql}) AS intercept",
        f"slice(solution, 1, {n_features}) AS weights",
        f"{mse_sql} AS mse",
        f"if({_is_non_constant_sql(n_features)}, 1 - {mse_sql} / covariance[{n_features}][{n_features}], NULL) AS r2",
        f"n > {n_features} AND exists(sequence(0, {n_features - 1}), k -> {is_small_pivot}) AS _is_shaky",
    )


def unpivot_coefficients(
    fits_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the output of `regress_by_group` to one row per group and ``term`` (a feature or the intercept)."""
    coef_map = map_from_arrays(
        typed_literal([*features, INTERCEPT], "array<string>"),
        expr("array_append(weights, intercept)"),
    )
    return fits_df.select(
        *map(column, by),
        explode(coef_map).alias("term", "coefficient"),
        "n_rows",
        "mse",
        "r2",
    )

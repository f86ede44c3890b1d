"""Iterative ridge regression using the conjugate gradient method.

Each pass over the data aggregates one gradient, so its cost is linear in the number of features, whereas
`LeastSquares` is quadratic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from panelmill.functions.expressions import double_sql, quoted
from panelmill.models.linear import INTERCEPT
from panelmill.operators.features import standardize
from panelmill.runtime.scratch import checkpoint_and_measure


@dataclass(frozen=True)
class GradientDescentResult:
    """The result of `gradient_descent`. The coefficients apply to standardised features."""

    coefficients: dict[str, float]
    objective: float
    n_rows: int
    n_passes: int


def gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    max_passes: int = 1000,
    tolerance: float = 1e-4,
) -> GradientDescentResult | None:
    """Minimise the ridge objective ``(MSE + alpha * sum(weights ** 2)) / 2``, starting from zero weights.

    Uses conjugate gradient steps, which need no learning rate and about one pass per feature. The penalty gives
    the objective a curvature of at least `alpha`, so the gradient bounds the optimality gap. Iteration stops once
    that bound is below `tolerance` times the objective. Returns None if the input is empty.
    """
    scaled_df, metrics = checkpoint_and_measure(
        standardize(df, features).selectExpr(*map(quoted, [*features, label])),
        n_rows=count("*"),
    )
    if not metrics["n_rows"]:
        return None
    terms = [*map(quoted, features), "1D"]
    penalty = np.array([alpha] * len(features) + [0.0])
    n_passes = 0

    def compute_objective_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        nonlocal n_passes
        n_passes += 1
        prediction_sql = " + ".join(
            f"{double_sql(weight)} * {term}"
            for weight, term in zip(coefs, terms, strict=True)
        )
        errors_df = scaled_df.selectExpr(
            "*", f"{prediction_sql} - {quoted(label)} AS _error"
        )
        mse, *loss_gradient = errors_df.selectExpr(
            *[f"avg(_error * {term})" for term in ["_error", *terms]]
        ).first()
        return (mse + penalty @ coefs**2) / 2, np.array(loss_gradient) + penalty * coefs

    weights = np.zeros(len(terms))
    objective, gradient = compute_objective_and_gradient(weights)
    rounding_floor = 1e-26 * (gradient @ gradient)
    direction = -gradient
    while n_passes < max_passes - 1:
        gradient_norm_sq = gradient @ gradient
        if gradient_norm_sq <= max(
            2 * min(alpha, 1) * tolerance * objective, rounding_floor
        ):
            break
        # Exact line search: the objective is quadratic, so one trial step gives the gradient along the whole line.
        unit_direction = direction / np.linalg.norm(direction)
        gradient_delta = (
            compute_objective_and_gradient(weights + unit_direction)[1] - gradient
        )
        step_size = -(gradient @ unit_direction) / (gradient_delta @ unit_direction)
        objective += step_size * (gradient @ unit_direction) / 2
        weights, gradient = (
            weights + step_size * unit_direction,
            gradient + step_size * gradient_delta,
        )
        direction = -gradient + (gradient @ gradient) / gradient_norm_sq * direction

    objective, _ = compute_objective_and_gradient(weights)
    coefficients = dict(zip([*features, INTERCEPT], weights.tolist(), strict=True))
    return GradientDescentResult(
        coefficients, float(objective), metrics["n_rows"], n_passes
    )

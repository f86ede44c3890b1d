"""A linear support vector machine for training sets that fit on a single machine."""

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 100
_TOLERANCE = 1e-4


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights, with the bias last, that minimise ``|w|^2 / 2 + sum(cost * max(0, 1 - margin)^2)``.

    Rows with zero cost are ignored. Uses Newton's method on the primal, solving each step with conjugate gradients
    (Keerthi and DeCoste, 2005).
    """
    signs = np.where(is_positive, 1.0, -1.0)

    def compute_scores(weights: np.ndarray) -> np.ndarray:
        return features @ weights[:-1].astype(features.dtype) + weights[-1]

    def multiply_transpose(row_values: np.ndarray) -> np.ndarray:
        return np.append(row_values.astype(features.dtype) @ features, row_values.sum())

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * compute_scores(weights), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ compute_slack(weights) ** 2

    weights = np.zeros(features.shape[1] + 1)
    for _ in range(_NEWTON_STEPS):
        slack = compute_slack(weights)
        previous_loss = compute_loss(weights)
        curvature = 2 * costs * (slack > 0)
        residual = multiply_transpose(2 * costs * signs * slack) - weights
        step = np.zeros_like(weights)
        direction = residual
        sq_norm = residual @ residual
        cg_tolerance = sq_norm * _TOLERANCE
        for _ in range(_CONJUGATE_STEPS):
            if sq_norm <= cg_tolerance:
                break
            hessian_product = direction + multiply_transpose(
                curvature * compute_scores(direction)
            )
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / sq_norm * direction
            sq_norm = residual @ residual
        while compute_loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - compute_loss(weights) <= _TOLERANCE * previous_loss:
            break
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(np.asarray(values, np.float64) / 2)) / 2

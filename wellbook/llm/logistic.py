"""Lasso logistic regression for the small models that are fitted on a bounded sample."""

import numpy as np

# A lower bound on the curvature limits the Newton step size when predictions are near 0 or 1.
_MIN_CURVATURE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 30
) -> tuple[float, np.ndarray]:
    """Minimise the summed log loss plus ``penalty`` times the L1 norm of the weights.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    Returns the intercept and the weights. All weights are 0 unless both classes are present.
    """
    intercept = prior_log_odds(labels)
    weights = np.zeros(features.shape[1])
    if not 0 < labels.sum() < len(labels):
        return intercept, weights
    for _ in range(max_iter):
        probabilities = sigmoid(intercept + features @ weights)
        residuals = labels - probabilities
        curvature = np.maximum(probabilities * (1 - probabilities), _MIN_CURVATURE)
        means = curvature @ features / curvature.sum()
        scaled = features - means
        gradient = residuals @ scaled
        scaled *= np.sqrt(curvature)[:, None]
        step = (
            _coordinate_descent(scaled.T @ scaled, gradient, weights, penalty) - weights
        )
        intercept += residuals.sum() / curvature.sum() - means @ step
        weights = weights + step
        if np.abs(step).max(initial=0) < 1e-3:
            break
    return float(intercept), weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    nonconstant_idx = np.flatnonzero(np.diag(hessian) > 1e-9)
    for _ in range(20):
        max_change = 0.0
        for j in nonconstant_idx[
            (weights[nonconstant_idx] != 0)
            | (np.abs(gradient[nonconstant_idx]) > penalty)
        ]:
            rho = gradient[j] + hessian[j, j] * weights[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalty, 0.0) / hessian[j, j]
            gradient = gradient - hessian[j] * (new_weight - weights[j])
            max_change, weights[j] = (
                max(max_change, abs(new_weight - weights[j])),
                new_weight,
            )
        if max_change < 1e-4:
            break
    return weights

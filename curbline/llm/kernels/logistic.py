"""Logistic regression on a few features, used to calibrate scores into probabilities."""

import numpy as np

_NEWTON_STEPS = 50
_MAX_STEP_SIZE = 2.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Convert the log odds ``x`` to probabilities."""
    return np.exp(-np.logaddexp(0, -x))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit with Newton's method and return the intercept followed by one weight per feature.

    The ``ridge`` penalty keeps the coefficients finite on linearly separable data.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        p = sigmoid(design @ weights)
        hessian = (design.T * (p * (1 - p))) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, design.T @ (labels - p) - ridge * weights)
        weights += step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
    return weights

"""A small logistic regression for models with a handful of features."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Intercept and weights by Newton's method with a small ridge penalty."""
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    w = np.zeros(z.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(steps):
        p = sigmoid(z @ w)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    slopes = w[1:] / spread
    return np.concatenate([[w[0] - slopes @ centre], slopes])

"""Small linear models, fitted with numpy on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def with_bias(x: np.ndarray) -> np.ndarray:
    """``x`` with a column of ones, so that a model's last weight is its bias."""
    return np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])


def descend(slope: Callable[[np.ndarray], np.ndarray], size: int, step: float, rounds: int) -> np.ndarray:
    """Weights after ``rounds`` of accelerated gradient descent from zero."""
    weights = ahead = np.zeros(size, dtype=np.float32)
    for k in range(rounds):
        new = ahead - step * slope(ahead)
        ahead = new + np.float32(k / (k + 3)) * (new - weights)
        weights = new
    return weights


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; both classes weigh the same.

    ``x`` has rows of length one.  Returns the weights, the bias last.
    """
    x = with_bias(x)
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)

    def slope(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - y * (x @ w))
        return np.float32(penalty) * w - 2 * (share * y * short) @ x

    return descend(slope, x.shape[1], np.float32(1 / (4 + penalty)), rounds)

"""Logistic regression on a few features, to turn a raw measure into a probability."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights for the columns of ``x``, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = probability(x, w)
        slope = x.T @ (y - p) - ridge * w
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
    return w


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))

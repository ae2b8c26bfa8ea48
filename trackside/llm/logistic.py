"""Logistic regression for small design matrices."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights with the constant first, by Newton's method with a ridge penalty on standardised features."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    spread[spread == 0] = 1
    design = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    penalty = np.diag([1e-6, *[ridge] * features.shape[1]])
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (likely - labels) + penalty @ weights
        curve = (design * (likely * (1 - likely))[:, None]).T @ design + penalty
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    scaled = weights[1:] / spread
    return np.concatenate(([weights[0] - scaled @ mean], scaled))

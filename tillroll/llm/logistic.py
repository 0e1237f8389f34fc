"""Logistic regression over hashed features and probability calibration, for bounded samples."""

from __future__ import annotations

import ctypes
import gc
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def release_memory() -> None:
    """Give what a fit has freed back to the system, as the session's process lives on."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class SparseRows:
    """Feature numbers and values of many rows, concatenated; ``bounds`` has where each row starts."""

    def __init__(self, features: np.ndarray, values: np.ndarray, bounds: np.ndarray):
        self.features, self.values, self.bounds = features, values, bounds
        self.row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.features], len(self.bounds) - 1)


def fit_logistic(
    rows: SparseRows, labels: np.ndarray, size: int, rounds: int = 50, rate: float = 0.3, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias by full-batch Adam; both classes weigh the same."""
    weights, bias = np.zeros(size), 0.0
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        error = (sigmoid(rows.scores(weights) + bias) - labels) * importance
        slope = np.bincount(rows.features, rows.values * error[rows.row], size) + decay * weights / size
        slope = np.append(slope, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, bias


def fit_calibration(scores: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt's method, by Newton steps)."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    positives, negatives = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    scale = max(scores.std(), 1e-9)
    middle = scores.mean()
    x = np.stack([(scores - middle) / scale, np.ones(len(scores))])
    beta = np.zeros(2)
    for _ in range(rounds):
        p = sigmoid(beta @ x)
        curve = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(curve, x @ (p - target) + 1e-3 * beta)
    slope = max(beta[0], 1e-3) / scale
    return float(slope), float(beta[1] - slope * middle)

"""Sampling, optimization and activation utilities shared by the two trained models."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]

_OVERSAMPLING_FACTOR = 4


def draw_sample(df: DataFrame, sample_size: int) -> list[Row]:
    """Collect up to ``sample_size`` distinct rows with the smallest hashes.

    The sample is independent of partitioning. A hash threshold estimated from the row count
    filters out most other rows before the shuffle.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1) / 2.0**63
    fraction = _OVERSAMPLING_FACTOR * sample_size / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .distinct()
        .orderBy(normalized_hash)
        .take(sample_size)
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-7)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

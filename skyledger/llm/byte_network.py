"""A small convolutional network over the UTF-8 bytes of whole documents.

A document is split into overlapping chunks. Each chunk is convolved with learned filters and
max-pooled. Max and mean pooling across chunks then capture whether a pattern occurs anywhere and
whether it occurs throughout; a hidden layer combines them with the length into one probability.

A filter's input is five bytes and a repeat flag, set when the text at that position recurs shortly
after. Without this flag, the network would have to learn repetition separately for every word.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import lengths_to_bounds, sliding_uint64, concat_ranges
from skyledger.llm.learning import Adam, Weights, sigmoid

FILTERS = 16
FILTER_BYTES = 5
CHUNK_BYTES = 256
OVERLAP_BYTES = 8
REPEAT_WINDOW_BYTES = 20
HIDDEN_UNITS = 24

_PADDING = 0xFF  # This byte never occurs in UTF-8.
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_IN_CACHE = 16
_BATCH_SIZE = 32
_MIN_STEPS = 300
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class Chunks(NamedTuple):
    """One row of bytes per chunk; ``bounds[i:i + 2]`` delimits the one or more rows of text i."""

    rows: np.ndarray
    bounds: np.ndarray
    text_bytes: np.ndarray

    def of_texts(self, text_ids: np.ndarray) -> "Chunks":
        counts = np.diff(self.bounds)[text_ids]
        rows = self.rows[concat_ranges(self.bounds[text_ids], counts)]
        return Chunks(rows, lengths_to_bounds(counts), self.text_bytes[text_ids])


def split_into_chunks(data: np.ndarray, bounds: np.ndarray) -> Chunks:
    """Split each text into overlapping chunks, the last aligned to its end. Pad short texts."""
    lengths = np.diff(bounds)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + -(-last_start // stride)
    starts = np.minimum(
        concat_ranges(0 * counts, counts) * stride, np.repeat(last_start, counts)
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    rows = sliding_window_view(padded, CHUNK_BYTES)[
        starts + np.repeat(bounds[:-1], counts)
    ]
    rows[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    return Chunks(rows, lengths_to_bounds(counts), lengths)


def predict(weights: Weights, chunks: Chunks) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    pooled = np.concatenate(
        [batch.max(axis=0) for batch in _convolve(weights, chunks.rows)]
    )
    return _forward_dense_layers(weights, pooled, chunks)[-1]


def fit(
    texts: Sequence[bytes], labels: Sequence[int], epochs: int, seed: int = 0
) -> Weights:
    """Train on labelled texts. With fewer than two classes, the model predicts a smoothed prior."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    targets = np.array(labels, np.float32)
    weights["output_bias"] += np.log(
        (targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)
    )
    if len(set(labels)) < 2:
        weights["output"][:] = 0
        return weights

    data = np.frombuffer(b"".join(texts), np.uint8)
    chunks = split_into_chunks(
        data, lengths_to_bounds(np.array([len(text) for text in texts]))
    )
    steps = max(epochs * len(texts) // _BATCH_SIZE, _MIN_STEPS)
    optimizer = Adam(weights)
    for step in range(steps):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        gradients = compute_gradients(weights, chunks.of_texts(batch), targets[batch])
        gradients["filters"] += _WEIGHT_DECAY * weights["filters"]
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return weights


def initialize_weights(rng: np.random.Generator) -> Weights:
    shapes_and_scales = {
        "filters": ((FILTER_BYTES + 1, 256, FILTERS), 0.05),
        "hidden": ((2 * FILTERS + 1, HIDDEN_UNITS), 0.2),
        "hidden_bias": ((HIDDEN_UNITS,), 0),
        "output": ((HIDDEN_UNITS,), 0.2),
        "output_bias": ((1,), 0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in shapes_and_scales.items()
    }


def compute_gradients(weights: Weights, chunks: Chunks, targets: np.ndarray) -> Weights:
    """Backpropagate the mean cross-entropy. Filters get gradients only at argmax positions."""
    activations = np.concatenate(list(_convolve(weights, chunks.rows)), axis=1)
    argmax = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    features, hidden, probability = _forward_dense_layers(weights, pooled, chunks)

    grad_output = (probability - targets) / len(targets)
    grad_hidden = np.outer(grad_output, weights["output"]) * (1 - hidden**2)
    grad_features = grad_hidden @ weights["hidden"].T
    counts = np.diff(chunks.bounds)
    is_max = pooled == np.repeat(features[:, :FILTERS], counts, axis=0)
    tie_counts = np.add.reduceat(is_max, chunks.bounds[:-1], dtype=np.int64)
    grad_pooled = is_max * np.repeat(
        grad_features[:, :FILTERS] / tie_counts, counts, axis=0
    )
    grad_pooled += np.repeat(
        grad_features[:, FILTERS:-1] / counts[:, None], counts, axis=0
    )

    grad_filters = np.zeros_like(weights["filters"])
    for channel, inputs in enumerate(_build_input_channels(chunks.rows)):
        indices = (
            np.take_along_axis(inputs.T, argmax, axis=1) * FILTERS + np.arange(FILTERS)
        ).ravel()
        grad_filters[channel] = np.bincount(
            indices, grad_pooled.ravel(), 256 * FILTERS
        ).reshape(256, -1)
    return {
        "filters": grad_filters,
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_output,
        "output_bias": grad_output.sum(keepdims=True),
    }


def _build_input_channels(rows: np.ndarray) -> list[np.ndarray]:
    """Build (position, chunk) input channels: one per filter byte, then the repeat flag."""
    columns = rows.T.astype(np.intp, order="C")
    byte_ngrams = (
        sliding_uint64(rows.ravel())[:-1]
        .reshape(rows.shape)
        .T[: CHUNK_BYTES - 7]
        .copy()
    )
    is_repeat = np.zeros((_POSITIONS, len(rows)), bool)
    for distance in range(1, REPEAT_WINDOW_BYTES + 1):
        is_repeat[: len(byte_ngrams) - distance] |= (
            byte_ngrams[:-distance] == byte_ngrams[distance:]
        )
    shifted = [columns[offset : offset + _POSITIONS] for offset in range(FILTER_BYTES)]
    return [*shifted, is_repeat.astype(np.intp)]


def _convolve(weights: Weights, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (position, chunk, filter) activations. Convolving one-hot input is a table lookup."""
    for start in range(0, len(rows), _CHUNKS_IN_CACHE):
        channels = zip(
            weights["filters"],
            _build_input_channels(rows[start : start + _CHUNKS_IN_CACHE]),
        )
        yield reduce(iadd, (table.take(inputs, axis=0) for table, inputs in channels))


def _forward_dense_layers(
    weights: Weights, pooled: np.ndarray, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = chunks.bounds[:-1]
    counts = np.diff(chunks.bounds)
    max_pooled = np.maximum.reduceat(pooled, starts)
    mean_pooled = np.add.reduceat(pooled, starts, dtype=np.float64) / counts[:, None]
    log_length = np.clip(np.log2((chunks.text_bytes + 1) / CHUNK_BYTES), -4, 6)
    features = np.column_stack([max_pooled, mean_pooled, log_length])
    hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
    return (
        features,
        hidden,
        sigmoid(hidden @ weights["output"] + weights["output_bias"]),
    )

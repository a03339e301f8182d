"""A small convolutional network that classifies fixed-length windows of bytes, in NumPy.

The architecture is a byte embedding, convolutions of several widths, max-over-time pooling,
ReLU, and a softmax output layer (Kim, EMNLP 2014).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shutterhouse.llm import arrays

FILTER_WIDTHS = (2, 3, 5)
WINDOW_BYTES = 128
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for the widest filter to cover every byte n-gram.
STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1

_EMBEDDING_SIZE = 8
_PADDING = ord(" ")
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class Weights(NamedTuple):
    """Model parameters. Filters share one matrix; taps beyond a filter's width stay zero."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one window per start offset, padded with spaces past the corresponding end offset."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.uint8(_PADDING)
    )


def predict_proba(
    weights: Weights, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Average the class probabilities over each text's windows, weighted by byte count."""
    sizes = np.diff(offsets)
    counts = -(-sizes // STRIDE)
    text_ids = arrays.counts_to_run_ids(counts)
    starts = offsets[text_ids] + arrays.ranges(0, counts) * STRIDE
    ends = offsets[text_ids + 1]
    probs = np.empty((len(text_ids), len(weights.output_bias)))
    for batch_start in range(0, len(text_ids), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        _, feature_maps = _convolve(
            weights, extract_windows(data, starts[batch], ends[batch])
        )
        _, probs[batch] = _classify(weights, feature_maps.max(axis=0))
    scores = np.zeros((len(sizes), probs.shape[1]))
    np.add.at(
        scores,
        text_ids,
        probs * (np.minimum(ends - starts, STRIDE) / sizes[text_ids])[:, None],
    )
    return scores


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> Weights:
    """Fit the network with Adam on random windows of non-empty texts, with one label per text."""
    rng = np.random.default_rng(seed)
    weights = init_weights(labels.max() + 1, filters_per_width, rng)
    means, variances = ([np.zeros_like(param) for param in weights] for _ in range(2))
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=_BATCH_SIZE)
        text_starts = offsets[text_ids]
        ends = offsets[text_ids + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, ends - WINDOW_BYTES) + 1
        )
        # Randomly truncate some windows to mimic short texts and the last window of a text.
        ends = np.minimum(ends, starts + rng.integers(8, 2 * WINDOW_BYTES, _BATCH_SIZE))
        grads = compute_gradients(
            weights, extract_windows(data, starts, ends), labels[text_ids]
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, mean, variance in zip(weights, grads, means, variances):
            mean += 0.1 * (grad - mean)
            variance += 0.01 * (grad**2 - variance)
            param -= lr * mean / (np.sqrt(variance) + 1e-8)
    return weights


def init_weights(
    n_classes: int, filters_per_width: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize the model weights."""
    mask = _tap_mask(filters_per_width)
    weights = Weights(
        embedding=rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
        filters=rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        filter_bias=np.zeros(mask.shape[1]),
        output=rng.normal(0, 0.1, (mask.shape[1], n_classes)),
        output_bias=np.zeros(n_classes),
    )
    return Weights(*(param.astype(np.float32) for param in weights))


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the mean cross-entropy gradients, which flow only through each filter's argmax."""
    patches, feature_maps = _convolve(weights, windows)
    max_idx = feature_maps.argmax(axis=0)
    window_idx = np.arange(len(windows))[:, None]
    features, d_logits = _classify(weights, feature_maps.max(axis=0))
    d_logits[window_idx[:, 0], labels] -= 1
    d_logits /= len(windows)
    d_pooled = d_logits @ weights.output.T * (features > 0)

    d_filters = np.einsum("wfi,wf->if", patches[max_idx, window_idx], d_pooled)
    d_filters *= _tap_mask(d_filters.shape[1] // len(FILTER_WIDTHS))
    byte_ids = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        window_idx, max_idx
    ].ravel()
    d_inputs = (d_pooled[:, :, None] * weights.filters.T).reshape(-1, _EMBEDDING_SIZE)
    d_embedding = np.column_stack(
        [np.bincount(byte_ids, column, 256) for column in d_inputs.T]
    )
    return Weights(
        d_embedding,
        d_filters,
        d_pooled.sum(axis=0),
        features.T @ d_logits,
        d_logits.sum(axis=0),
    )


def _tap_mask(filters_per_width: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and feature maps, both indexed by position and then window."""
    embedded = weights.embedding.take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, ::_EMBEDDING_SIZE
    ]
    patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
    feature_maps = patches.reshape(-1, len(weights.filters)) @ weights.filters
    return patches, feature_maps.reshape(STRIDE, len(windows), -1)


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights.filter_bias, 0).astype(np.float64)
    logits = features @ weights.output + weights.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

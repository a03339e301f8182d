"""Per-partition LDA inference, run on the executors with NumPy.

Arrays have one row per topic. Inference is vectorized over thousands of documents at a time, since
most have so few terms that per-document overhead would dominate the computation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Indices of the two corpus-level totals stored after the per-term statistics.
LOG_MIXTURE, LIKELIHOOD = -2, -1

# A document has converged once the mean absolute change in its weights is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
_SLOTS_PER_BATCH = 1 << 14
_EPSILON = 1e-100


def count_themes(
    batches: Iterable[pa.RecordBatch],
    models: Broadcast,
    columns: list[str],
    judge: bool,
) -> Iterator[pa.RecordBatch]:
    """Sum the expected counts of each term id (`slot`), in one of `columns` per model and topic.

    If `judge` is set, also sum the documents' contribution to the evidence lower bound (ELBO).
    """
    model_stats = [
        np.zeros((len(prior), topic_terms.shape[1] + 2))
        for topic_terms, prior in models.value
    ]
    for _, term_ids, mask in (
        padded for batch in batches for padded in _iter_padded_batches(batch["slots"])
    ):
        for (topic_terms, prior), stats in zip(models.value, model_stats):
            term_weights = topic_terms.take(term_ids, axis=1) * mask
            weights = _infer_topic_weights(term_weights, prior)
            log_mixture = dirichlet_expectation(weights, axis=0)
            joint_weights = term_weights * np.exp(log_mixture)[:, None]
            normalizer = joint_weights.sum(axis=0) + _EPSILON
            for topic_stats, responsibilities in zip(stats, joint_weights / normalizer):
                np.add.at(topic_stats, term_ids.ravel(), responsibilities.ravel())
            stats[:, LOG_MIXTURE] += log_mixture.sum(axis=1)
            if judge:
                log_likelihood = np.log(normalizer[mask]).sum()
                stats[0, LIKELIHOOD] += log_likelihood - dirichlet_kl_divergence(
                    weights, prior[:, None], axis=0
                )
    stacked_stats = np.concatenate(model_stats)
    nonzero_indices = np.flatnonzero(stacked_stats.any(axis=0))
    yield pa.record_batch(
        [nonzero_indices, *stacked_stats.take(nonzero_indices, axis=1)],
        names=["slot", *columns],
    )


def mix_themes(
    batches: Iterable[pa.RecordBatch], models: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace each document's `slots` with its topic `mixture`. Expects exactly one model."""
    ((topic_terms, prior),) = models.value
    for batch in batches:
        mixtures = np.empty((batch.num_rows, len(prior)))
        for row_indices, term_ids, mask in _iter_padded_batches(batch["slots"]):
            weights = _infer_topic_weights(
                topic_terms.take(term_ids, axis=1) * mask, prior
            )
            mixtures[row_indices] = (weights / weights.sum(axis=0)).T
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(prior)
        mixture_column = pa.ListArray.from_arrays(offsets, mixtures.ravel())
        keys = [name for name in batch.schema.names if name != "slots"]
        yield pa.record_batch(
            [*batch.select(keys).columns, mixture_column], names=[*keys, "mixture"]
        )


def dirichlet_expectation(weights: np.ndarray, axis: int) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(`weights`) along `axis`."""
    return digamma(weights) - digamma(weights.sum(axis=axis, keepdims=True))


def dirichlet_kl_divergence(weights: np.ndarray, prior: np.ndarray, axis: int) -> float:
    """Sum the Kullback-Leibler divergences of Dirichlet distributions from their prior."""
    normalizer_terms = _log_gamma(weights.sum(axis=axis)) - _log_gamma(
        prior.sum(axis=axis)
    )
    expectation_terms = (weights - prior) * dirichlet_expectation(weights, axis)
    return (
        normalizer_terms.sum()
        + (expectation_terms - _log_gamma(weights) + _log_gamma(prior)).sum()
    )


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function.

    Evaluates the asymptotic series at `x + 4`, where it is accurate to five decimal places, then
    applies the recurrence relation to recover the value at `x`.
    """
    z, endpoint_product = x + 3.5, x * (x + 3)
    correction = (2 * x + 3) * (1 / endpoint_product + 1 / (endpoint_product + 2))
    return np.log(z + (1 / 24 - 37 / 5760 / (z * z)) / z) - correction


def trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of `digamma` with an asymptotic series and recurrence."""
    z = x + 4
    return (
        1 / z
        + 1 / (2 * z**2)
        + 1 / (6 * z**3)
        + sum((x + step) ** -2 for step in range(4))
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z, endpoint_product = x + 4, x * (x + 3)
    series = (
        (z - 0.5) * np.log(z)
        - z
        + np.log(2 * np.pi) / 2
        + (1 / 12 - 1 / (360 * z * z)) / z
    )
    return series - np.log(endpoint_product * (endpoint_product + 2))


def _iter_padded_batches(
    documents: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket documents by length; yield bounded batches of (row indices, padded term ids, mask)."""
    offsets = documents.offsets.to_numpy()
    values = documents.values.to_numpy()
    doc_lengths = np.diff(offsets)
    padded_lengths = 1 << np.ceil(np.log2(doc_lengths)).astype(int)
    for length in np.unique(padded_lengths):
        bucket_indices = np.flatnonzero(padded_lengths == length)
        positions = np.arange(length)[:, None]
        batch_size = max(1, _SLOTS_PER_BATCH // length)
        for row_indices in np.split(
            bucket_indices, range(batch_size, len(bucket_indices), batch_size)
        ):
            mask = positions < doc_lengths[row_indices]
            yield row_indices, values[offsets[row_indices] + positions * mask], mask


def _infer_topic_weights(term_weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Update each document's topic weights until convergence.

    `term_weights` has shape (topics, term positions, documents).
    """
    weights = np.ones((len(prior), term_weights.shape[2]))
    converged_weights, active_indices = np.empty_like(weights), np.arange(
        term_weights.shape[2]
    )
    while len(active_indices):
        mixture = np.exp(digamma(weights))
        previous_weights = weights
        normalizer = np.einsum("tpb,tb->pb", term_weights, mixture) + _EPSILON
        weights = prior[:, None] + mixture * np.einsum(
            "tpb,pb->tb", term_weights, 1 / normalizer
        )
        unconverged = np.abs(weights - previous_weights).sum(
            axis=0
        ) > _CONVERGENCE_TOLERANCE * len(prior)
        # Dropping converged documents copies the rest, so wait until a quarter have converged.
        if np.count_nonzero(unconverged) <= 0.75 * len(active_indices):
            converged_weights[:, active_indices[~unconverged]] = weights[
                :, ~unconverged
            ]
            active_indices, weights, term_weights = (
                a.compress(unconverged, axis=-1)
                for a in (active_indices, weights, term_weights)
            )
    return converged_weights

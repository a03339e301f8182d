"""Latent Dirichlet allocation using variational Bayes, for large corpora of short documents.

Each pass scans the documents once for all initializations, and Spark aggregates the per-partition
sufficient statistics. Only model-sized arrays (topics x terms) are collected and broadcast,
regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.plans.models import topic_tasks
from shutterhouse.plans.models.topic_tasks import (
    LIKELIHOOD,
    LOG_MIXTURE,
    dirichlet_kl_divergence,
    dirichlet_expectation,
    trigamma,
)
from shutterhouse.workspace import materialize

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(topic_tasks)

# The usual prior of 1 / num_topics, applied to every term, would outweigh a small topic's counts.
_TOPIC_TERM_PRIOR = 0.01
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51


@dataclass(frozen=True)
class TopicModel:
    """Topic-term Dirichlet parameters (`weights`) and the document-topic `prior`."""

    weights: np.ndarray
    prior: np.ndarray


def fit(
    documents_df: DataFrame,
    num_topics: int,
    width: int,
    passes: int,
    seeds: Sequence[int],
) -> TopicModel:
    """Train one model per seed and return the one with the highest log-likelihood bound.

    A document's `slots` must hold one or more distinct term ids below `width`. `documents_df` is
    scanned on every pass, so it should be materialized.
    """
    num_documents = documents_df.count()
    models = [_init_model(num_topics, width, seed) for seed in seeds]
    for iteration in range(1, passes + 1):
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        models_with_stats = zip(models, _compute_sufficient_stats(documents_df, models))
        models = [
            _update_model(model, stats, num_documents, learning_rate)
            for model, stats in models_with_stats
        ]
    return models[np.argmax(compute_log_likelihoods(documents_df, models))]


def compute_log_likelihoods(
    documents_df: DataFrame, models: Sequence[TopicModel]
) -> list[float]:
    """Return each model's lower bound (ELBO) on the log likelihood of the documents."""
    prior = np.full((1, models[0].weights.shape[1]), _TOPIC_TERM_PRIOR)
    return [
        stats[0, LIKELIHOOD] - dirichlet_kl_divergence(model.weights, prior, axis=1)
        for model, stats in zip(
            models, _compute_sufficient_stats(documents_df, models, judge=True)
        )
    ]


def mixtures(documents_df: DataFrame, model: TopicModel) -> DataFrame:
    """Return the documents with `slots` replaced by `mixture`, their topic distribution."""
    output_schema = (
        f"{documents_df.drop('slots').schema.toDDL()}, mixture array<double>"
    )
    with _broadcast_models(documents_df.sparkSession, [model]) as broadcast:
        mixtures_df = documents_df.mapInArrow(
            partial(topic_tasks.mix_themes, models=broadcast), output_schema
        )
        return materialize(mixtures_df, "mixtures")


def _init_model(num_topics: int, width: int, seed: int) -> TopicModel:
    weights = np.random.default_rng(seed % (1 << 64)).gamma(
        100, 1 / 100, (num_topics, width)
    )
    return TopicModel(weights, np.full(num_topics, 1 / num_topics))


def _update_model(
    model: TopicModel, stats: np.ndarray, num_documents: int, learning_rate: float
) -> TopicModel:
    """Blend a pass's expected counts into the weights and update the prior with a Newton step.

    The prior is left unchanged unless every component stays positive.
    """
    weights = (1 - learning_rate) * model.weights + learning_rate * (
        stats[:, :LOG_MIXTURE] + _TOPIC_TERM_PRIOR
    )
    gradient = stats[:, LOG_MIXTURE] / num_documents - dirichlet_expectation(
        model.prior, axis=0
    )
    hessian_diag = trigamma(model.prior)
    hessian_const = trigamma(model.prior.sum())
    correction = (gradient / hessian_diag).sum() / (
        (1 / hessian_diag).sum() - 1 / hessian_const
    )
    prior = model.prior + learning_rate * (gradient - correction) / hessian_diag
    return TopicModel(weights, prior if (prior > 0).all() else model.prior)


def _compute_sufficient_stats(
    documents_df: DataFrame, models: Sequence[TopicModel], judge: bool = False
) -> list[np.ndarray]:
    """Return each model's sufficient statistics over all documents, indexed by topic and term."""
    num_topics, width = models[0].weights.shape
    columns = [f"uses_{i}" for i in range(len(models) * num_topics)]
    output_schema = ", ".join(["slot bigint", *(f"{name} double" for name in columns)])
    totals = F.expr(f"array({', '.join(f'sum({name})' for name in columns)}) AS totals")
    with _broadcast_models(documents_df.sparkSession, models) as broadcast:
        compute_stats = partial(
            topic_tasks.count_themes, models=broadcast, columns=columns, judge=judge
        )
        stats_table = (
            documents_df.select("slots")
            .mapInArrow(compute_stats, output_schema)
            .groupBy("slot")
            .agg(totals)
            .toArrow()
        )
    stats = np.zeros((width + 2, len(columns)))
    values = stats_table["totals"].combine_chunks().flatten().to_numpy()
    stats[stats_table["slot"].to_numpy()] = values.reshape(-1, len(columns))
    return np.split(stats.T, len(models))


@contextmanager
def _broadcast_models(
    spark: SparkSession, models: Sequence[TopicModel]
) -> Iterator[Broadcast]:
    """Broadcast each model's topic-term matrix and prior, destroying the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(
        [
            (
                np.exp(dirichlet_expectation(model.weights, axis=1), order="C"),
                model.prior,
            )
            for model in models
        ]
    )
    try:
        yield broadcast
    finally:
        broadcast.destroy()

"""Segment users by library usage with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import run_concurrently
from shutterhouse.workspace import materialize

USER_FEATURE_COLUMNS = ("log_files", "favorite_share", "trashed_share", "tagged_share")

# k-means only finds a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)

# A standard deviation below this is floating-point noise on a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def build_user_features(mediafiles_df: DataFrame, tag_links_df: DataFrame) -> DataFrame:
    """Compute each owner's log file count and share of favorited, trashed and tagged files."""
    tagged_df = tag_links_df.selectExpr(
        "mediafile_id AS id", "true AS tagged"
    ).distinct()
    file_count = F.count("*")
    return (
        mediafiles_df.join(tagged_df, "id", "left")
        .groupBy("user_id")
        .agg(
            F.ln(file_count).alias("log_files"),
            (F.count_if("is_favorite") / file_count).alias("favorite_share"),
            (F.count("trashed_datetime") / file_count).alias("trashed_share"),
            (F.count("tagged") / file_count).alias("tagged_share"),
        )
    )


def segment(features_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each user's `segment` by clustering features standardized to mean 0 and variance 1."""
    features_df = materialize(features_df, "habits")
    feature_stats = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in USER_FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(USER_FEATURE_COLUMNS, feature_stats)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    ]
    if not scaled_features:
        return features_df.withColumn("segment", F.lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=40, tol=5e-3, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, vectors_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")

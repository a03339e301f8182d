"""Predict which files will be trashed or deleted, using logistic regression on past outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.times import utc_day
from shutterhouse.operators.calendar import with_adjacent_dates
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.plans.models.linear import LinearModel, fit
from shutterhouse.sources.extracts import EXTRACT_DATE

# A score is the probability that a file is discarded within this many days.
HORIZON_DAYS = 30

# File extensions are hashed into this many one-hot features, regardless of their cardinality.
_FORMAT_BUCKETS = 32

# Per-file features. Log values are binned in steps of 0.25 to bound the distinct training rows.
_BASE_FEATURES = {
    "is_favorite": "is_favorite",
    "log_age": "floor(4 * ln(1 + greatest(age_days, 0))) / 4",
    "owner_log_files": "floor(4 * ln(files)) / 4",
    "owner_log_odds": "floor(4 * ln((trashed + 0.5D) / (files - trashed + 4.5D))) / 4",
    "format_bucket": f"pmod(xxhash64(extension), {_FORMAT_BUCKETS})",
}

_FEATURES = (
    "is_favorite",
    "log_age",
    "exp(-exp(log_age) / 21)",
    "owner_log_files",
    "owner_log_odds",
    "ln(horizon_days)",
    *(f"format_bucket = {bucket}" for bucket in range(_FORMAT_BUCKETS)),
)


def build_live_file_features(history_df: DataFrame) -> DataFrame:
    """Build features for each extract's untrashed files, using only data from that extract."""
    owner_stats_df = history_df.groupBy(EXTRACT_DATE, "user_id").agg(
        F.count("*").alias("files"), F.count("trashed_datetime").alias("trashed")
    )
    return (
        history_df.filter("trashed_datetime IS NULL")
        .withColumn("age_days", F.datediff(EXTRACT_DATE, utc_day("uploaded_datetime")))
        .withColumn("extension", F.substring_index("object_storage_url", ".", -1))
        .join(
            prepare_skew_join_lookup(owner_stats_df, "user_id"),
            [EXTRACT_DATE, "user_id"],
        )
        .selectExpr(
            EXTRACT_DATE,
            "id",
            *(f"{expr} AS {name}" for name, expr in _BASE_FEATURES.items()),
        )
    )


def with_label(
    files_df: DataFrame, history_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add `was_discarded`, true if the file is trashed or missing on the next of `dates`.

    Rows from the last date have no label yet and are dropped.
    """
    retained_df = history_df.filter(
        F.col("trashed_datetime").isNull() & F.col(EXTRACT_DATE).isin(dates[1:])
    )
    retained_df = retained_df.selectExpr(
        "id", f"{EXTRACT_DATE} AS next_date", "true AS kept"
    )
    return (
        with_adjacent_dates(files_df, EXTRACT_DATE, dates)
        .dropna(subset=["next_date"])
        .join(retained_df, ["id", "next_date"], "left")
        .withColumn("was_discarded", F.col("kept").isNull())
    )


def train(
    features_df: DataFrame, history_df: DataFrame, dates: Sequence[date]
) -> LinearModel:
    """Train on whether untrashed files were discarded between consecutive `dates`."""
    training_df = with_label(features_df, history_df, dates).select(
        *_BASE_FEATURES,
        F.datediff("next_date", EXTRACT_DATE).alias("horizon_days"),
        "was_discarded",
    )
    return fit(
        LogisticRegression(regParam=1e-3, maxIter=30),
        training_df,
        _FEATURES,
        "was_discarded",
    )


def score(model: LinearModel, features_df: DataFrame) -> DataFrame:
    """Add `score`, the probability that each file is discarded within `HORIZON_DAYS`."""
    with_horizon_df = features_df.withColumn("horizon_days", F.lit(HORIZON_DAYS))
    return with_horizon_df.withColumn("score", model.probability())


def compute_roc_auc(scored_df: DataFrame) -> float:
    """Return the area under the ROC curve of `score` against the `was_discarded` label."""
    predictions_df = scored_df.selectExpr(
        "score AS rawPrediction", "CAST(was_discarded AS double) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(predictions_df)

"""Model jobs that run on a data directory. Jobs with a holdout set log evaluation metrics."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import create_empty_df
from shutterhouse.plans.models import forecast, segments, suggestions, themes, trashing
from shutterhouse.plans.reports.uploads import daily_uploads
from shutterhouse.schemas.operational import MEDIAFILES, TAG_LINKS, TAGS
from shutterhouse.sources.extracts import (
    EXTRACT_DATE,
    ExtractArchive,
    read_latest_extract,
)
from shutterhouse.workspace import materialize

log = logging.getLogger(__name__)


def predict_trashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the second-latest extract's untrashed files and label them from the latest extract.

    The latest extract is held out from training. Returns no rows with fewer than three extracts.
    """
    archive = ExtractArchive.open(spark, data_dir, MEDIAFILES)
    dates = archive.dates
    history_df = archive.histories[MEDIAFILES]
    if len(dates) < 3:
        return create_empty_df(
            spark, "mediafile_id bigint, score double, was_discarded boolean"
        )
    training_history_df = history_df.filter(F.col(EXTRACT_DATE) < dates[-1])
    features_df = trashing.build_live_file_features(training_history_df)
    model = trashing.train(
        features_df.filter(F.col(EXTRACT_DATE) < dates[-2]),
        training_history_df,
        dates[:-1],
    )
    scored_df = trashing.score(
        model, features_df.filter(F.col(EXTRACT_DATE) == dates[-2])
    )
    labeled_df = trashing.with_label(scored_df, history_df, dates[-2:])
    labeled_df = materialize(
        labeled_df.selectExpr("id AS mediafile_id", "score", "was_discarded"), "scores"
    )
    log.info(
        "Area under the ROC curve on the latest extract: %.3f",
        trashing.compute_roc_auc(labeled_df),
    )
    return labeled_df


def forecast_user_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last two weeks, returning each user's forecast and actual uploads."""
    latest = read_latest_extract(spark, data_dir, MEDIAFILES)
    daily_df = materialize(daily_uploads(latest[MEDIAFILES]), "daily-uploads")
    start_date = latest.date - timedelta(days=forecast.PERIOD_DAYS - 1)
    forecasts_df = materialize(
        forecast.predict(forecast.train(daily_df, start_date), daily_df, start_date),
        "forecast",
    )
    log.info(
        "Mean squared log error: %s, repeating the last period: %s",
        *forecast.compute_forecast_errors(forecasts_df),
    )
    return forecasts_df


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster file owners into four segments by upload, favorite, trash and tag activity."""
    latest = read_latest_extract(spark, data_dir, MEDIAFILES, TAG_LINKS)
    return segments.segment(
        segments.build_user_features(latest[MEDIAFILES], latest[TAG_LINKS])
    )


def recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tag names per user from the earliest extract and flag those later adopted."""
    archive = ExtractArchive.open(spark, data_dir, TAGS)
    latest = archive.latest()
    recommendations = suggestions.suggest_tags(next(iter(archive), latest)[TAGS])
    personalized_df = materialize(
        suggestions.with_adoption(recommendations.learned, latest[TAGS]), "suggestions"
    )
    baseline_df = suggestions.with_adoption(recommendations.popular, latest[TAGS])
    adoption_counts = (
        df.filter("adopted").count() for df in (personalized_df, baseline_df)
    )
    log.info("Suggestions adopted: %d, of the most popular names: %d", *adoption_counts)
    return personalized_df


def discover_tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current tag name to a topic, for reporting across user-specific vocabularies."""
    latest = read_latest_extract(spark, data_dir, TAGS, TAG_LINKS)
    return themes.assign_tag_topics(latest[TAGS], latest[TAG_LINKS])

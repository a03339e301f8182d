"""Reports on upload timing and volume.

Files are always aggregated by user and time bucket before any window function is applied. This
limits skew: each window partition is bounded by the user's history length, not their file count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.functions.times import is_by_end_of_day, utc_day
from shutterhouse.operators.calendar import DaySpan
from shutterhouse.operators.snapshots import build_daily_series, explode_deltas

SESSION_GAP = timedelta(minutes=30)
ROLLING_WINDOW_DAYS = (1, 7, 28)


def daily_uploads(mediafiles: DataFrame) -> DataFrame:
    """Count `uploads` per user and UTC day (`full_date`), omitting days with no uploads."""
    by_day = mediafiles.groupBy(
        "user_id", utc_day("uploaded_datetime").alias("full_date")
    )
    return by_day.agg(F.count("*").alias("uploads"))


def sessionize_uploads(
    mediafiles: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's uploads into sessions separated by inactivity longer than `gap`.

    The cover is the session's first favourite, or else its first file. Uploads in one time bucket
    of width `gap` always share a session, so only gaps between buckets are checked.
    """
    gap_micros = gap // timedelta(microseconds=1)
    micros = F.unix_micros("uploaded_datetime")
    buckets = mediafiles.groupBy(
        "user_id", micros - F.pmod(micros, F.lit(gap_micros))
    ).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count("*").alias("files"),
        F.count_if("is_favorite").alias("favorites"),
        F.min(F.struct(~F.col("is_favorite"), "uploaded_datetime", "id")).alias(
            "cover"
        ),
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_new_session = F.col("first") - F.lag("last").over(user_window) > gap_micros
    return (
        buckets.withColumn("follows_pause", is_new_session)
        .withColumn("session", F.count_if("follows_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.timestamp_micros(F.min("first")).alias("session_start"),
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("files").alias("file_count"),
            F.sum("favorites").alias("favorite_count"),
            F.min("cover")["id"].alias("cover_mediafile_id"),
        )
        .drop("session")
    )


def detect_spikes(
    mediafiles: DataFrame, min_uploads: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Return user-days that reach `min_uploads` and exceed the prior `lookback_days` total."""
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("full_date"))
    lookback_window = user_window.rangeBetween(-lookback_days, -1)
    daily_stats = daily_uploads(mediafiles).withColumns(
        {
            "prior_uploads": F.coalesce(
                F.sum("uploads").over(lookback_window), F.lit(0)
            ),
            "prior_active_days": F.count("*").over(lookback_window),
        }
    )
    uploads = F.col("uploads")
    return daily_stats.filter(
        (uploads >= min_uploads) & (uploads > F.col("prior_uploads"))
    )


def compute_cohort_retention(mediafiles: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first upload."""
    user_months = mediafiles.select(
        "user_id", F.trunc(utc_day("uploaded_datetime"), "month").alias("month")
    ).distinct()
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_users"))
        # Every user is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_rolling_active_users(mediafiles: DataFrame, date_range: DaySpan) -> DataFrame:
    """Return exact distinct uploader counts for the 1-, 7- and 28-day windows ending on each day.

    Each upload day opens an active interval that ends at window expiry or the user's next upload
    day. A user's intervals never overlap, so a running sum replaces the distinct count.
    """
    is_expired = is_by_end_of_day(
        date_range.first - timedelta(days=max(ROLLING_WINDOW_DAYS)),
        F.col("uploaded_datetime"),
    )
    next_day = F.lead("full_date").over(
        Window.partitionBy("user_id").orderBy("full_date")
    )
    active_days = daily_uploads(mediafiles.filter(~is_expired)).withColumn(
        "next_day", next_day
    )
    window_sizes = {
        f"users_{window_days}d": window_days for window_days in ROLLING_WINDOW_DAYS
    }
    expiry_deltas = [
        (F.least(F.date_add("full_date", window_days), "next_day"), {name: -1})
        for name, window_days in window_sizes.items()
    ]
    deltas = active_days.select(
        explode_deltas(
            (F.col("full_date"), dict.fromkeys(window_sizes, 1)), *expiry_deltas
        )
    )
    series = build_daily_series(deltas, date_range, running=list(window_sizes))
    return series.withColumn("stickiness", F.try_divide("users_1d", "users_28d"))

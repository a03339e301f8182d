"""Report jobs that run against a data directory. Warehouse reports first build their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.operators.calendar import ONE_DAY, DaySpan
from shutterhouse.operators.merge import latest_per_key
from shutterhouse.plans.reports import libraries, mart, uploads, warehouse
from shutterhouse.plans.warehouse.run import open_sources, rebuild
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    ALBUMS,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    PREFERENCES,
    TAG_LINKS,
    TAGS,
    USERS,
)
from shutterhouse.schemas.warehouse import (
    DIM_USER_PREFERENCES,
    EPOCH,
    FACT_ALBUM_STATS,
    FACT_DUPLICATES,
    FACT_MEDIAFILE_ACTIVITY,
    TAG_BRIDGE,
    WAREHOUSE_TABLES,
)
from shutterhouse.sources.extracts import (
    EXTRACT_DATE,
    ExtractArchive,
    read_latest_extract,
)


def activity_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads, active users and period-end library sizes per day, week, month and year."""
    archive = open_sources(spark, data_dir, FACT_MEDIAFILE_ACTIVITY)
    return warehouse.roll_up_activity(rebuild(archive, FACT_MEDIAFILE_ACTIVITY))


def monthly_user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return per-user monthly uploads, library, tagging, duplicates and preferences."""
    store = rebuild(open_sources(spark, data_dir, *WAREHOUSE_TABLES), *WAREHOUSE_TABLES)
    store[mart.MONTHLY_USERS].replace(
        mart.monthly_users(store).hint("rebalance", "month_start")
    )
    return store.read(mart.MONTHLY_USERS)


def preferences_at_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current file with its owner's preferences as of the upload date."""
    archive = ExtractArchive.open(spark, data_dir, USERS, PREFERENCES, MEDIAFILES)
    store = rebuild(archive, DIM_USER_PREFERENCES)
    return warehouse.get_preferences_at_upload(store, archive.latest()[MEDIAFILES])


def preference_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dark theme and AI adoption from the first extract date to the last."""
    archive = open_sources(spark, data_dir, DIM_USER_PREFERENCES)
    date_range = DaySpan.covering(archive.dates)
    return warehouse.compute_preference_adoption(
        rebuild(archive, DIM_USER_PREFERENCES), date_range
    )


def tag_usage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most used tag names on each run date."""
    archive = open_sources(spark, data_dir, TAG_BRIDGE)
    return warehouse.rank_tag_usage(rebuild(archive, TAG_BRIDGE), archive.dates)


def tag_removal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tag removal as untagged, file trashed, file deleted or tag deleted."""
    archive = open_sources(spark, data_dir, TAG_BRIDGE)
    return warehouse.classify_tag_removals(
        rebuild(archive, TAG_BRIDGE), archive.histories
    )


def duplicate_pair_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's open, new and resolved duplicate pair counts on each run date."""
    archive = open_sources(spark, data_dir, FACT_DUPLICATES)
    return warehouse.compute_duplicate_pair_trend(
        rebuild(archive, FACT_DUPLICATES), archive.dates
    )


def top_albums_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three largest albums on the latest run date."""
    archive = open_sources(spark, data_dir, FACT_ALBUM_STATS)
    return warehouse.get_top_albums(
        rebuild(archive, FACT_ALBUM_STATS), archive.latest().date
    )


def user_library_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current user with library size and organisation metrics."""
    tables = (table for table in OPERATIONAL_TABLES if table is not PREFERENCES)
    latest = read_latest_extract(spark, data_dir, *tables)
    return libraries.build_library_profile(latest.tables, latest.date)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag names that co-occur on three or more live files, with confidence and lift."""
    latest = read_latest_extract(spark, data_dir, TAG_LINKS, TAGS, MEDIAFILES)
    return libraries.compute_tag_cooccurrence(
        latest[TAG_LINKS], latest[TAGS], latest[MEDIAFILES], latest.date
    )


def album_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return album pairs with at least two shared files and a Jaccard similarity of 0.5 or more."""
    latest = read_latest_extract(spark, data_dir, ALBUM_LINKS, ALBUMS)
    return libraries.compute_album_overlap(latest[ALBUM_LINKS], latest[ALBUMS])


def upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's upload sessions, which are candidates for new albums."""
    return uploads.sessionize_uploads(
        read_latest_extract(spark, data_dir, MEDIAFILES)[MEDIAFILES]
    )


def upload_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a user's upload count is at least 10 and above their prior 28-day total."""
    return uploads.detect_spikes(
        read_latest_extract(spark, data_dir, MEDIAFILES)[MEDIAFILES]
    )


def upload_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention by first-upload cohort, counting every file ever extracted."""
    history = ExtractArchive.open(spark, data_dir, MEDIAFILES).histories[MEDIAFILES]
    file_snapshots = history.select("id", "user_id", "uploaded_datetime", EXTRACT_DATE)
    return uploads.compute_cohort_retention(
        latest_per_key(file_snapshots, ["id"], EXTRACT_DATE)
    )


def rolling_active_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active uploader counts for every reporting day."""
    latest = read_latest_extract(spark, data_dir, MEDIAFILES)
    return uploads.count_rolling_active_users(
        latest[MEDIAFILES], DaySpan(EPOCH + ONE_DAY, latest.date)
    )

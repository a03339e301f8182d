"""Data quality jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.frames import union_all
from shutterhouse.operators import integrity
from shutterhouse.operators.merge import latest_per_key
from shutterhouse.plans.ingest.merges import URL
from shutterhouse.plans.ingest.validation import valid_mediafile_rows
from shutterhouse.plans.quality import extracts, feeds
from shutterhouse.plans.quality.audit import audit_tables
from shutterhouse.schemas.feeds import LIST_FEED, MEDIAFILE_FEED, PAIR_FEED, TEXT_FEEDS
from shutterhouse.schemas.logs import MISSING_VALUES
from shutterhouse.schemas.operational import MEDIAFILES, OPERATIONAL_TABLES, USERS
from shutterhouse.sources.extracts import (
    EXTRACT_DATE,
    ExtractArchive,
    read_latest_extract,
    read_feed,
)
from shutterhouse.sources.store import Store


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per required feed column and delivery, and store the incomplete rows."""
    feed_inputs = [(read_feed(spark, data_dir, feed), feed) for feed in TEXT_FEEDS]
    incomplete_rows = union_all(
        feeds.find_incomplete_rows(df, feed) for df, feed in feed_inputs
    )
    Store.fresh(spark, "checks")[MISSING_VALUES].append(incomplete_rows)
    return union_all(
        feeds.count_missing_per_delivery(df, feed) for df, feed in feed_inputs
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming values that would violate a unique key, with their occurrence counts."""
    users = ExtractArchive.open(spark, data_dir, USERS).histories[USERS]
    return feeds.find_key_collisions(
        read_feed(spark, data_dir, MEDIAFILE_FEED),
        read_feed(spark, data_dir, PAIR_FEED),
        latest_per_key(users.drop("display_name"), ["id"], EXTRACT_DATE),
    )


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self-referencing feed pairs, files trashed before upload and future-dated uploads."""
    history = ExtractArchive.open(spark, data_dir, MEDIAFILES).histories[MEDIAFILES]
    files = extracts.find_implausible_files(history).selectExpr(
        "rule_name", f"{EXTRACT_DATE} AS batch_date", URL, "id AS mediafile_id"
    )
    self_pairs = integrity.check_rules(
        read_feed(spark, data_dir, PAIR_FEED), PAIR_FEED.rules
    )
    pairs = self_pairs.selectExpr(
        "rule_name", "delivery_date AS batch_date", f"{URL}_1 AS {URL}"
    )
    return union_all([files, pairs])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the operational tables that have no parent row in the same extract."""
    archive = ExtractArchive.open(spark, data_dir, *OPERATIONAL_TABLES)
    return extracts.find_foreign_key_violations(archive.histories)


def unmatched_feed_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that ingestion would drop as unknown, and flag near matches."""
    return feeds.find_unmatched_urls(
        read_feed(spark, data_dir, LIST_FEED),
        read_feed(spark, data_dir, PAIR_FEED),
        valid_mediafile_rows(read_feed(spark, data_dir, MEDIAFILE_FEED)),
        read_latest_extract(spark, data_dir, MEDIAFILES)[MEDIAFILES],
    )


def ignored_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed updates to stored files that insert-only ingestion would ignore."""
    latest = read_latest_extract(spark, data_dir, USERS, MEDIAFILES)
    valid_rows = valid_mediafile_rows(read_feed(spark, data_dir, MEDIAFILE_FEED))
    return feeds.find_ignored_updates(valid_rows, latest[MEDIAFILES], latest[USERS])


def audit_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest extract and count failures per table and constraint type."""
    latest = read_latest_extract(spark, data_dir, *OPERATIONAL_TABLES)
    return audit_tables(Store.fresh(spark, "checks"), latest.tables)

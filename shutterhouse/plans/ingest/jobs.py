"""Ingestion jobs that run against a data directory.

Each job merges one feed into the directory's latest extract, writes the changed tables and the
quarantined rows to a new store, and builds its result from the written data. With `strict`, the
job fails on the first invalid row.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.errors import LoadStopped
from shutterhouse.frames import run_concurrently, union_all
from shutterhouse.plans.ingest import merges, validation
from shutterhouse.plans.ingest.run import run_deliveries
from shutterhouse.schemas.collections import ALBUM, TAG, Collection
from shutterhouse.schemas.feeds import (
    FEEDS,
    LIST_FEED,
    MEDIAFILE_FEED,
    PAIR_FEED,
    PREFERENCE_FEED,
    PREFERENCE_FIELDS,
    TEXT_FEEDS,
    VALID_MEDIAFILE_ROWS,
    get_text_fields,
)
from shutterhouse.schemas.operational import (
    DUPLICATES,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    PREFERENCES,
    USERS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.sources.csv_feeds import (
    feed_path,
    read_text_feed,
    drop_headers,
    write_text_feed,
)
from shutterhouse.sources.extracts import distinct_dates, read_latest_extract, read_feed
from shutterhouse.sources.quarantine import ValidationResult, quarantine_rows
from shutterhouse.sources.store import Store
from shutterhouse.workspace import materialize

# Default creation timestamp for new albums and tags.
DEFAULT_LOAD_TIME = datetime(2020, 3, 4, tzinfo=timezone.utc)

DEFAULT_RETRY_DAYS = 7


def read_text_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three string-only feeds to CSV and return the records read back.

    Returns one row per record, with `feed` and `field_1` to `field_6`. CSV quoting is lossless.
    """
    store = Store.fresh(spark, "csv-feeds")
    max_fields = max(len(get_text_fields(feed)) for feed in TEXT_FEEDS)

    def round_trip(feed: Table) -> ValidationResult:
        path = feed_path(store.root, feed)
        write_text_feed(read_feed(spark, data_dir, feed), path, feed)
        return read_text_feed(spark, path, feed)

    def align_fields(feed: Table, df: DataFrame) -> DataFrame:
        columns = [F.col(name) for name in get_text_fields(feed)]
        columns += [F.lit(None).cast("string")] * (max_fields - len(columns))
        fields = (
            column.alias(f"field_{i}") for i, column in enumerate(columns, start=1)
        )
        return df.select(F.lit(feed.name).alias("feed"), *fields)

    results = run_concurrently(
        spark, [partial(round_trip, feed) for feed in TEXT_FEEDS]
    )
    quarantine_rows(store, [res.rejected for res in results])
    return union_all(
        align_fields(feed, res.accepted) for feed, res in zip(TEXT_FEEDS, results)
    )


def read_preference_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-header preference line and report its validation result in `status`."""
    parsed = validation.parse_preference_lines(_read_preference_lines(spark, data_dir))
    quarantine_rows(
        Store.fresh(spark, "import"), [validation.split_by_status(parsed).rejected]
    )
    return parsed.select("line_no", *PREFERENCE_FIELDS, "status")


def validate_mediafile_feed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the mediafile feed, stage the valid rows and report validation errors in `problem`."""
    store = Store.fresh(spark, "import")
    feed = read_feed(spark, data_dir, MEDIAFILE_FEED)
    converted = materialize(validation.convert_mediafile_feed(feed), "converted")
    result = validation.split_by_validation_error(converted)
    quarantine_rows(store, [result.rejected], strict)
    store[VALID_MEDIAFILE_ROWS].replace(result.accepted)
    return converted.select(
        "line_no", "is_favorite", "trashed_datetime", "uploaded_datetime", "problem"
    )


def parse_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the album and tag lists into (URL, `kind`, `name`) rows, keeping duplicates."""
    result = validation.screen_list_feed(read_feed(spark, data_dir, LIST_FEED))
    quarantine_rows(Store.fresh(spark, "import"), [result.rejected])
    return merges.parse_lists(result.accepted).select(merges.URL, "kind", "name")


def ingest_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Insert new users from the mediafile feed and return all users, flagging name conflicts."""
    target = _IngestTarget(spark, data_dir, USERS)
    valid, conflicts = _validate_owners(
        target, read_feed(spark, data_dir, MEDIAFILE_FEED), strict
    )
    users = target.merge(USERS, merges.ingest_users, valid)
    return users.join(conflicts, "email", "left").select(
        *users.columns, F.col("occurrences").isNotNull().alias("name_conflict")
    )


def ingest_mediafiles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Insert the feed's new users and files, and return all files with their owner's email."""
    target = _IngestTarget(spark, data_dir, USERS, MEDIAFILES)
    valid, _ = _validate_owners(
        target, read_feed(spark, data_dir, MEDIAFILE_FEED), strict
    )
    users = target.merge(USERS, merges.ingest_users, valid)
    files = target.merge(MEDIAFILES, merges.ingest_mediafiles, valid, users)
    owners = users.selectExpr("id AS user_id", "email AS owner_email")
    return files.join(owners, "user_id", "left").select(
        "id",
        merges.URL,
        "owner_email",
        "is_favorite",
        "trashed_datetime",
        "uploaded_datetime",
        "is_new",
    )


def ingest_albums(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Insert each file owner's missing albums from the list feed and return all albums."""
    return _ingest_collections(spark, data_dir, ALBUM, load_time)


def ingest_tags(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Insert each file owner's missing tags from the list feed and return all tags."""
    return _ingest_collections(spark, data_dir, TAG, load_time)


def ingest_album_links(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Insert and return new album links; `stored_album_id` is null for a new album."""
    return _ingest_links(spark, data_dir, ALBUM, load_time)


def ingest_tag_links(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Insert and return new tag links; `stored_tag_id` is null for a new tag."""
    return _ingest_links(spark, data_dir, TAG, load_time)


def ingest_duplicate_pairs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Insert reported duplicate pairs whose files both exist and return all pairs."""
    target = _IngestTarget(spark, data_dir, MEDIAFILES, DUPLICATES)
    result = validation.screen_pair_feed(read_feed(spark, data_dir, PAIR_FEED))
    quarantine_rows(target.store, [result.rejected], strict)
    files = target.extract[MEDIAFILES]
    return target.merge(
        DUPLICATES, merges.ingest_duplicate_pairs, result.accepted, files
    )


def ingest_user_preferences(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Insert preferences for existing users who have none and return all preferences."""
    target = _IngestTarget(spark, data_dir, USERS, PREFERENCES)
    result = validation.screen_preference_feed(_read_preference_lines(spark, data_dir))
    quarantine_rows(target.store, [result.rejected], strict)
    users = target.extract[USERS]
    return target.merge(
        PREFERENCES, merges.ingest_user_preferences, result.accepted, users
    )


def ingest_deliveries_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily deliveries, simulate a failure during the last one, then restart.

    The restarted run recovers from persisted state only. Returns the delivery log.
    """
    store = _store_latest_extract(spark, data_dir)
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    if delivery_dates := distinct_dates(feeds.values(), "delivery_date"):
        with suppress(LoadStopped):
            run_deliveries(store, feeds, stop_at=(delivery_dates[-1], MEDIAFILES))
    return run_deliveries(Store(spark, store.root), feeds)


def ingest_deliveries_with_retry(
    spark: SparkSession, data_dir: str, retry_days: int = DEFAULT_RETRY_DAYS
) -> DataFrame:
    """Ingest daily deliveries, retrying rows whose file or user arrives late; return the log."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    return run_deliveries(
        _store_latest_extract(spark, data_dir), feeds, retry_days=retry_days
    )


class _IngestTarget:
    """Holds the latest extract of the given tables and a new store for the merged output."""

    def __init__(self, spark: SparkSession, data_dir: str, *tables: Table) -> None:
        self.extract = read_latest_extract(spark, data_dir, *tables)
        self.store = Store.fresh(spark, "import")
        self._floors = merges.scan_id_watermarks(self.extract.tables)

    def merge(
        self, table: Table, merge_fn: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        """Overwrite `table` with the output of `merge_fn`; read it back with an `is_new` column."""
        watermark = self._floors[table]
        self.store[table].replace(merge_fn(self.extract[table], *inputs, watermark))
        return self.store.read(table).withColumn("is_new", F.col("id") > watermark)


def _read_preference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_headers(read_feed(spark, data_dir, PREFERENCE_FEED))


def _store_latest_extract(spark: SparkSession, data_dir: str) -> Store:
    store = Store.fresh(spark, "operational")
    store.replace_all(read_latest_extract(spark, data_dir, *OPERATIONAL_TABLES).tables)
    return store


def _validate_owners(
    target: _IngestTarget, feed: DataFrame, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid rows and name conflicts; return the valid rows and the conflicts."""
    result = validation.screen_mediafile_feed(feed)
    conflicts = merges.find_name_conflicts(target.extract[USERS], result.accepted)
    conflicts = materialize(conflicts, "conflicts")
    quarantine_rows(
        target.store,
        [result.rejected, merges.conflicts_to_quarantine_rows(conflicts)],
        strict,
    )
    return result.accepted, conflicts


def _ingest_collections(
    spark: SparkSession, data_dir: str, collection: Collection, load_time: datetime
) -> DataFrame:
    target = _IngestTarget(spark, data_dir, MEDIAFILES, collection.table)
    feed = read_feed(spark, data_dir, LIST_FEED)
    entries = merges.resolve_list_names(feed, target.extract[MEDIAFILES], [collection])
    merge_fn = partial(merges.ingest_collections, collection)
    return target.merge(collection.table, merge_fn, entries, load_time)


def _ingest_links(
    spark: SparkSession, data_dir: str, collection: Collection, load_time: datetime
) -> DataFrame:
    target = _IngestTarget(
        spark, data_dir, MEDIAFILES, collection.table, collection.links
    )
    feed = read_feed(spark, data_dir, LIST_FEED).drop("delivery_date")
    entries = merges.resolve_list_names(feed, target.extract[MEDIAFILES], [collection])
    entries = materialize(entries, "listed")
    merge_fn = partial(merges.ingest_collections, collection)
    collection_df = target.merge(collection.table, merge_fn, entries, load_time)
    links = target.merge(
        collection.links,
        partial(merges.ingest_links, collection),
        entries,
        collection_df,
    )
    collection_lookup = collection_df.select(
        F.col("id").alias(collection.id_column),
        F.col("name").alias(f"{collection.kind}_name"),
        "user_id",
        F.when(~F.col("is_new"), F.col("id")).alias(f"stored_{collection.id_column}"),
    )
    new_links = links.filter("is_new").select("mediafile_id", collection.id_column)
    return new_links.join(collection_lookup, collection.id_column).drop(
        collection.id_column
    )

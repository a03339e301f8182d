"""Maintenance jobs that read the latest extract and write changed tables to a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.functions.text import as_json
from shutterhouse.operators.integrity import check_not_null
from shutterhouse.plans.ingest.validation import parse_preference_lines
from shutterhouse.plans.upkeep import cleanup, export
from shutterhouse.plans.upkeep.preferences import complete_preferences
from shutterhouse.plans.upkeep.tag_variants import merge_variants
from shutterhouse.schemas.feeds import LIST_FEED, PREFERENCE_FEED
from shutterhouse.schemas.logs import MISSING_VALUES
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    ALBUMS,
    DUPLICATES,
    MEDIAFILES,
    PREFERENCE_FLAGS,
    PREFERENCES,
    TAG_LINKS,
    TAGS,
    USERS,
)
from shutterhouse.sources.csv_feeds import feed_path, drop_headers, write_text_feed
from shutterhouse.sources.extracts import read_latest_extract, read_feed
from shutterhouse.sources.store import Store
from shutterhouse.workspace import materialize, new_scratch_path

_LIBRARY_TABLES = (MEDIAFILES, ALBUMS, TAGS, ALBUM_LINKS, TAG_LINKS)


def purge_trash_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete expired trash and orphaned albums and tags, and list the deleted rows."""
    extract = read_latest_extract(spark, data_dir, USERS, *_LIBRARY_TABLES, DUPLICATES)
    result = cleanup.purge_expired_rows(extract.tables, extract.date)
    Store.fresh(spark, "purged").replace_all(result.remaining)
    return cleanup.list_purged_rows(result)


def delete_users_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete dormant accounts that own no files, and return each dormant account's outcome."""
    extract = read_latest_extract(
        spark, data_dir, USERS, MEDIAFILES, PREFERENCES, ALBUMS, TAGS
    )
    result = cleanup.delete_dormant_users(extract.tables, extract.date)
    Store.fresh(spark, "accounts").replace_all(result.remaining)
    return cleanup.get_deletion_outcomes(extract.tables, result)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preferences for every user, and log explicit nulls as not-null violations."""
    extract = read_latest_extract(spark, data_dir, USERS, PREFERENCES)
    lines = parse_preference_lines(
        drop_headers(read_feed(spark, data_dir, PREFERENCE_FEED))
    )
    prefs = materialize(
        complete_preferences(extract[USERS], extract[PREFERENCES], lines), "flags"
    )
    violations = check_not_null(prefs, PREFERENCE_FLAGS).withColumns(
        {"table_name": F.lit(PREFERENCES.name), "record": as_json(*prefs.columns)}
    )
    Store.fresh(spark, "checks")[MISSING_VALUES].append(violations)
    return prefs


def merge_tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's variant spellings of a tag, and return one row per merged group."""
    extract = read_latest_extract(spark, data_dir, TAGS, TAG_LINKS)
    result = merge_variants(extract[TAGS], extract[TAG_LINKS])
    Store.fresh(spark, "merged-tags").replace_all(
        {TAGS: result.tags, TAG_LINKS: result.links}
    )
    return result.groups


def export_name_lists(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Write every file's album and tag lists to `feed_dir` as a CSV feed, and return them."""
    extract = read_latest_extract(spark, data_dir, *_LIBRARY_TABLES)
    lists = materialize(export.name_lists(extract.tables), "name-lists")
    write_text_feed(
        lists,
        feed_path(feed_dir or new_scratch_path(spark, "export"), LIST_FEED),
        LIST_FEED,
    )
    return lists

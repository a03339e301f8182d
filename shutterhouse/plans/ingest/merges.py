"""Ingestion merges. Each merges valid feed rows into an operational table and returns the result.

Merges are insert-only: existing rows are never updated. Emails, URLs and names are matched
exactly, and feed rows that reference an unknown user or file are dropped. New ids start above
`ids_above`, which defaults to the table's maximum id; `compute_id_watermarks` returns values that
also avoid reusing ids referenced by orphaned rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.text import split_names
from shutterhouse.operators.integrity import apply_defaults, check_unique
from shutterhouse.operators.merge import insert_missing
from shutterhouse.schemas.collections import COLLECTIONS, Collection
from shutterhouse.schemas.feeds import MEDIAFILE_FEED
from shutterhouse.schemas.operational import OPERATIONAL_TABLES
from shutterhouse.schemas.table import Table
from shutterhouse.sources.quarantine import to_quarantine_rows
from shutterhouse.sources.store import Store

URL = "object_storage_url"


def compute_id_watermarks(
    max_ids: Mapping[Table, Mapping[str, int]],
) -> dict[Table, int]:
    """Return each table's maximum id, including ids referenced by foreign keys.

    `max_ids` holds the maximum value of each id column per table. Foreign keys are included
    because reusing a deleted row's id would silently attach its orphaned rows to the new row.
    """
    watermarks = {table: columns.get("id", 0) for table, columns in max_ids.items()}
    for table, columns in max_ids.items():
        for fk in table.foreign_keys:
            watermarks[fk.parent] = max(
                watermarks.get(fk.parent, 0), columns.get(fk.column, 0)
            )
    return watermarks


def get_stored_id_watermarks(store: Store) -> dict[Table, int]:
    """Return the id watermarks of the stored operational tables from their commit metadata."""
    return compute_id_watermarks(
        {table: store[table].last_commit().highest for table in OPERATIONAL_TABLES}
    )


def scan_id_watermarks(tables: Mapping[Table, DataFrame]) -> dict[Table, int]:
    """Compute id watermarks for the given operational tables in one scan of their id columns."""

    def get_max_ids(table: Table, df: DataFrame) -> DataFrame:
        entries = ", ".join(
            f"'{name}', CAST(max({name}) AS bigint)" for name in table.id_columns
        )
        max_ids_expr = (
            f"map_filter(map({entries}), (name, value) -> value IS NOT NULL) AS highest"
        )
        return df.selectExpr(f"'{table.name}' AS table_name", max_ids_expr)

    max_ids = dict(
        union_all(get_max_ids(table, df) for table, df in tables.items()).collect()
    )
    return compute_id_watermarks({table: max_ids[table.name] for table in tables})


def join_on_url(
    df: DataFrame, other: DataFrame, url_col: str = URL, how: str = "inner"
) -> DataFrame:
    """Join on the URL column, using its hash as the leading join key.

    Spark's fast sort comparison uses only a key's first eight bytes, and the URLs share a prefix.
    """
    left, right = (
        side.withColumn("_url_hash", F.xxhash64(url_col)) for side in (df, other)
    )
    return left.join(right, ["_url_hash", url_col], how).drop("_url_hash")


def ingest_users(
    users: DataFrame, valid: DataFrame, ids_above: int | None = None
) -> DataFrame:
    """Insert a user for each new email in the mediafile feed, using the name on its first row."""
    incoming = valid.selectExpr(
        "user_email AS email", "user_name AS display_name", "line_no"
    )
    return insert_missing(users, incoming, ["email"], "line_no", ids_above=ids_above)


def find_name_conflicts(users: DataFrame, valid: DataFrame) -> DataFrame:
    """Return each new `email` that has multiple names and therefore violates the unique key."""
    names = valid.selectExpr("user_email AS email", "user_name").distinct()
    return check_unique(names, ["email"]).join(users, "email", "left_anti")


def conflicts_to_quarantine_rows(conflicts: DataFrame) -> DataFrame:
    """Convert name conflicts to quarantine rows. The affected users are still loaded."""
    return to_quarantine_rows(conflicts, MEDIAFILE_FEED, "email_not_unique")


def ingest_mediafiles(
    mediafiles: DataFrame,
    valid: DataFrame,
    users: DataFrame,
    ids_above: int | None = None,
) -> DataFrame:
    """Insert a file for each new URL, using the owner, flag and timestamps of its first row."""
    incoming = _with_user_id(valid, users).select(
        "line_no", *mediafiles.drop("id").columns
    )
    return insert_missing(mediafiles, incoming, [URL], "line_no", ids_above=ids_above)


def parse_lists(
    feed: DataFrame, collections: Sequence[Collection] = COLLECTIONS
) -> DataFrame:
    """Explode the album and tag lists into one row per `kind` and `name`, keeping duplicates."""
    other_cols = feed.drop(
        *(collection.list_column for collection in COLLECTIONS)
    ).columns
    list_cols = [
        F.col(collection.list_column).alias(collection.kind)
        for collection in collections
    ]
    return feed.unpivot(other_cols, list_cols, "kind", "names").select(
        *other_cols, "kind", F.explode(split_names(F.col("names"))).alias("name")
    )


def resolve_list_names(
    feed: DataFrame,
    mediafiles: DataFrame,
    collections: Sequence[Collection] = COLLECTIONS,
) -> DataFrame:
    """Parse the lists of existing files, replacing the URL with `mediafile_id` and `user_id`.

    The join runs before the lists are exploded, so each long URL is shuffled only once.
    """
    files = mediafiles.selectExpr(URL, "id AS mediafile_id", "user_id")
    return parse_lists(join_on_url(feed, files).drop(URL), collections)


def ingest_collections(
    collection: Collection,
    stored: DataFrame,
    listed: DataFrame,
    now: datetime,
    ids_above: int | None = None,
) -> DataFrame:
    """Insert the listed albums or tags that do not yet exist for each file's owner."""
    names = listed.filter(F.col("kind") == collection.kind).select("user_id", "name")
    incoming = apply_defaults(names, collection.table, now)
    return insert_missing(stored, incoming, ["user_id", "name"], ids_above=ids_above)


def resolve_list_links(
    collection: Collection, listed: DataFrame, stored: DataFrame
) -> DataFrame:
    """Look up the album or tag id of each list entry by file owner and name."""
    id_lookup = stored.select(
        "user_id", "name", F.col("id").alias(collection.id_column)
    )
    return listed.filter(F.col("kind") == collection.kind).join(
        id_lookup, ["user_id", "name"]
    )


def ingest_links(
    collection: Collection,
    links: DataFrame,
    listed: DataFrame,
    stored: DataFrame,
    ids_above: int | None = None,
) -> DataFrame:
    """Link each listed file to its owner's matching album or tag. Links are never deleted."""
    key_cols = ["mediafile_id", collection.id_column]
    incoming = resolve_list_links(collection, listed, stored).select(*key_cols)
    return insert_missing(links, incoming, key_cols, ids_above=ids_above)


def ingest_duplicate_pairs(
    duplicates: DataFrame,
    pairs: DataFrame,
    mediafiles: DataFrame,
    ids_above: int | None = None,
) -> DataFrame:
    """Insert new pairs of existing files, deduplicated and with the smaller file id first."""
    for side in (1, 2):
        files = mediafiles.selectExpr(f"{URL} AS {URL}_{side}", f"id AS file_{side}")
        pairs = join_on_url(pairs, files, f"{URL}_{side}")
    ordered_pairs = pairs.select(
        F.least("file_1", "file_2").alias("mediafile_1_id"),
        F.greatest("file_1", "file_2").alias("mediafile_2_id"),
    )
    return insert_missing(
        duplicates, ordered_pairs, ordered_pairs.columns, ids_above=ids_above
    )


def resolve_preferences(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Join parsed preference lines to users and rename the columns to match the target table."""
    return _with_user_id(lines, users).selectExpr(
        "user_id", "dark_theme AS is_dark_theme", "is_ai AS is_ai_allowed", "line_no"
    )


def ingest_user_preferences(
    preferences: DataFrame,
    valid: DataFrame,
    users: DataFrame,
    ids_above: int | None = None,
) -> DataFrame:
    """Insert preferences for users who have none, using each user's first feed line."""
    incoming = resolve_preferences(valid, users)
    return insert_missing(
        preferences, incoming, ["user_id"], "line_no", ids_above=ids_above
    )


def _with_user_id(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(
        users.selectExpr("email AS user_email", "id AS user_id"), "user_email"
    )

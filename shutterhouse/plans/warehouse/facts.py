"""Load the four fact tables.

The two periodic snapshot loads return rows for the requested days only. The duplicates and tagging
loads take the existing rows (only the run date's are needed) and return the updated rows. New rows
get ids above `ids_above`, the fact table's id high-water mark.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.times import is_by_end_of_day, utc_day
from shutterhouse.operators.calendar import DaySpan, with_date_key
from shutterhouse.operators.integrity import apply_defaults, enforce_rules
from shutterhouse.operators.merge import replace_slice, upsert
from shutterhouse.operators.snapshots import explode_deltas, build_periodic_snapshot
from shutterhouse.plans.warehouse.dimensions import get_key_map
from shutterhouse.schemas.operational import DUPLICATES
from shutterhouse.schemas.warehouse import (
    FACT_DUPLICATES,
    FACT_TAGGING_ACTIVITY,
    TAG_ADDED,
    TAG_REMOVED,
)


def build_file_snapshot(
    entities: DataFrame, files: DataFrame, key: str, days: DaySpan
) -> DataFrame:
    """Count each entity's files at the end of each day.

    `uploaded` is the daily upload count and `present` is the cumulative count. Of the files in
    `present`, `favorites` counts those marked favourite, `trashed` those trashed by that day and
    `live` those not yet trashed. A file whose trash date precedes its upload date counts as
    trashed from its upload date.
    """
    upload_day = utc_day("uploaded_datetime")
    trash_day = utc_day("trashed_datetime")
    deltas = files.filter(
        is_by_end_of_day(days.last, F.col("uploaded_datetime"))
    ).select(
        key,
        explode_deltas(
            (
                upload_day,
                {"uploaded": 1, "present": 1, "favorites": F.col("is_favorite")},
            ),
            (
                F.when(trash_day.isNotNull(), F.greatest(upload_day, trash_day)),
                {"trashed": 1},
            ),
        ),
    )
    snapshot = build_periodic_snapshot(
        entities,
        deltas,
        key,
        days,
        daily=["uploaded"],
        running=["present", "favorites", "trashed"],
    )
    return snapshot.withColumn("live", F.col("present") - F.col("trashed"))


def join_links_to_files(links: DataFrame, mediafiles: DataFrame) -> DataFrame:
    """Join album or tag links to their media files, dropping links with no matching file."""
    return links.drop("id").join(
        mediafiles.withColumnRenamed("id", "mediafile_id"), "mediafile_id"
    )


def with_snapshot_ids(
    rows: DataFrame, key: str, max_key: int, last_date_key: int, ids_above: int
) -> DataFrame:
    """Assign row ids, reserving a block of `max_key` ids for each day after `last_date_key`.

    Each id is computed from the row's `date_key` and `key`, which avoids sorting a dense snapshot.
    """
    day_offset = F.col("date_key") - (last_date_key + 1)
    return rows.withColumn("id", day_offset * max_key + F.col(key) + ids_above)


def load_fact_mediafile_activity(
    days: DaySpan, mediafiles: DataFrame, dim_user: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count daily uploads and total live and trashed files per user and day."""
    snapshot = build_file_snapshot(
        get_key_map(dim_user, "user"), mediafiles, "user_id", days
    )
    return with_date_key(snapshot, dim_date, days).select(
        "date_key",
        "user_key",
        F.col("uploaded").alias("num_files_uploaded_today"),
        F.col("live").alias("total_files"),
        F.col("trashed").alias("total_trashed_files"),
    )


def load_fact_album_stats(
    days: DaySpan,
    links: DataFrame,
    mediafiles: DataFrame,
    dim_album: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Count files, favourites and trashed files per non-deleted album and day.

    Current links and favourite flags apply to every day, and the file count includes trashed files.
    """
    albums = get_key_map(dim_album.filter("NOT is_deleted"), "album")
    snapshot = build_file_snapshot(
        albums, join_links_to_files(links, mediafiles), "album_id", days
    )
    return with_date_key(snapshot, dim_date, days).select(
        "album_key",
        "date_key",
        F.col("present").alias("mediafile_count"),
        F.col("favorites").alias("favorites_count"),
        F.col("trashed").alias("trashed_count"),
    )


def load_fact_duplicates(
    fact: DataFrame,
    duplicates: DataFrame,
    mediafiles: DataFrame,
    dim_user: DataFrame,
    dim_mediafile: DataFrame,
    date_key: int,
    ids_above: int | None = None,
) -> DataFrame:
    """Upsert the run date's duplicate pairs, attributing each to the owner of its first file.

    Both files must be in `dim_mediafile`. A same-day rerun keeps existing rows and does not
    increment counts. The load fails if a pair's first file id is not the smaller one. Surrogate
    keys increase with file ids, except for late-arriving files inserted by a repair; a pair with
    out-of-order keys is stored with the smaller key first and flagged with `is_swapped`.
    """
    first_file_owners = mediafiles.selectExpr("id AS mediafile_1_id", "user_id")
    pairs = duplicates.join(first_file_owners, "mediafile_1_id")
    # Consecutive joins use different keys, so Spark can split skewed partitions in each join.
    for side in (2, 1):
        keys = dim_mediafile.selectExpr(
            f"mediafile_id AS mediafile_{side}_id", f"id AS key_{side}"
        )
        pairs = pairs.join(keys, f"mediafile_{side}_id")
    incoming = pairs.join(get_key_map(dim_user, "user"), "user_id").select(
        F.lit(date_key).cast("bigint").alias("date_key"),
        *("user_key", "mediafile_1_id", "mediafile_2_id"),
        F.least("key_1", "key_2").alias("mediafile1_key"),
        F.greatest("key_1", "key_2").alias("mediafile2_key"),
        F.expr("key_1 > key_2 AS is_swapped"),
    )
    rules = {**FACT_DUPLICATES.rules, **DUPLICATES.rules}
    validated = enforce_rules(apply_defaults(incoming, FACT_DUPLICATES), rules)
    existing = fact.withColumn("is_swapped", F.lit(False))
    grain = FACT_DUPLICATES.grain
    return upsert(
        existing, validated, grain, ["duplicate_pair_count"], ids_above=ids_above
    )


def build_tag_added_events(bridge: DataFrame, as_of: date) -> DataFrame:
    """Return an event for each current version of the bridge that started on the run date."""
    return _build_events(
        bridge.filter(F.col("is_current") & (F.col("start_date") == as_of)), TAG_ADDED
    )


def build_tag_removed_events(bridge: DataFrame, as_of: date) -> DataFrame:
    """Return an event for each closed version of the bridge that ended on the run date."""
    return _build_events(
        bridge.filter(~F.col("is_current") & (F.col("end_date") == as_of)), TAG_REMOVED
    )


def load_fact_tagging_activity(
    fact: DataFrame, bridge: DataFrame, as_of: date, date_key: int, ids_above: int
) -> DataFrame:
    """Replace the run date's events with events derived from the latest state of the bridge."""
    events = build_tag_added_events(bridge, as_of).unionByName(
        build_tag_removed_events(bridge, as_of)
    )
    # A version is either current or closed, so it yields at most one event and ids are unique.
    keyed_events = events.withColumns(
        {
            "date_key": F.lit(date_key).cast("bigint"),
            "id": F.col("bridge_tag_key") + ids_above,
        }
    )
    return replace_slice(fact, keyed_events, "date_key", date_key)


def _build_events(versions: DataFrame, event_type: str) -> DataFrame:
    events = versions.selectExpr("id AS bridge_tag_key").withColumn(
        "event_type", F.lit(event_type)
    )
    return apply_defaults(events, FACT_TAGGING_ACTIVITY)

"""Load the dimensions and the tag bridge.

Each loader takes the existing table and returns the updated table, with an `action` on every row.
`as_of` is the run date; the system clock is never used. `max_key` and `watermark` are the table's
highest surrogate key and source id, and are computed from the table if not provided.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.times import is_active_on
from shutterhouse.operators.calendar import ONE_DAY, DaySpan
from shutterhouse.operators.changes import ACTION, FLAGGED, INSERTED, KEPT, with_action
from shutterhouse.operators.integrity import apply_defaults
from shutterhouse.operators.merge import (
    append_above_watermark,
    soft_delete_missing,
    upsert,
)
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.operators.versions import merge_scd2_attributes, merge_scd2_membership
from shutterhouse.schemas.collections import Collection
from shutterhouse.schemas.operational import PREFERENCE_FLAGS
from shutterhouse.schemas.warehouse import EPOCH

CALENDAR_YEARS_AHEAD = 5


def get_key_map(dimension: DataFrame, entity: str, *attributes: str) -> DataFrame:
    """Return a lookup from the natural key `<entity>_id` to the surrogate key `<entity>_key`."""
    return dimension.select(
        f"{entity}_id", F.col("id").alias(f"{entity}_key"), *attributes
    )


def load_dim_user(
    dim_user: DataFrame, users: DataFrame, max_key: int | None = None
) -> DataFrame:
    """Upsert users' email and name (SCD Type 1). Users deleted from the source are retained."""
    source = users.withColumnRenamed("id", "user_id")
    return upsert(
        dim_user, source, ["user_id"], ["email", "display_name"], ids_above=max_key
    )


def load_dim_date(dim_date: DataFrame, as_of: date, epoch: date = EPOCH) -> DataFrame:
    """Extend the date dimension from its last date, or `epoch`, to five years past the run date."""
    max_date, max_key = dim_date.agg(F.max("full_date"), F.max("id")).first()
    date_range = DaySpan(
        max_date + ONE_DAY if max_date else epoch, _get_calendar_end(as_of)
    )
    day = F.col("full_date")
    new_rows = date_range.to_frame(dim_date.sparkSession).select(
        (
            F.datediff(day, F.lit(date_range.first)).cast("bigint") + (max_key or 0) + 1
        ).alias("id"),
        day,
        F.dayofmonth(day).cast("smallint").alias("day"),
        (F.weekday(day) + 1).cast("smallint").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.month(day).cast("smallint").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.year(day).cast("smallint").alias("year"),
        F.lit(as_of).alias("loaded_on"),
    )
    return with_action(dim_date, KEPT).unionByName(with_action(new_rows, INSERTED))


def build_mediafile_members(mediafiles: DataFrame, as_of: date) -> DataFrame:
    """Build dimension rows for all files, including trashed ones."""
    return mediafiles.select(
        F.col("id").alias("mediafile_id"),
        "uploaded_datetime",
        F.lit(as_of).alias("loaded_on"),
    )


def load_dim_mediafile(
    dim_mediafile: DataFrame,
    mediafiles: DataFrame,
    as_of: date,
    max_key: int | None = None,
    watermark: int | None = None,
) -> DataFrame:
    """Append the files above the high-water mark, assigning surrogate keys in file id order."""
    return append_above_watermark(
        dim_mediafile,
        build_mediafile_members(mediafiles, as_of),
        "mediafile_id",
        mark=watermark,
        ids_above=max_key,
        ids_in_key_order=True,
    )


def build_collection_members(
    collection: Collection, source: DataFrame, dim_user: DataFrame, as_of: date
) -> DataFrame:
    """Build dimension rows for the albums or tags whose owner exists in `dim_user`."""
    members = source.join(get_key_map(dim_user, "user"), "user_id").select(
        F.col("id").alias(collection.id_column),
        "user_key",
        "name",
        F.lit(as_of).alias("loaded_on"),
    )
    return apply_defaults(members, collection.dimension)


def load_dim_collection(
    collection: Collection,
    dimension: DataFrame,
    source: DataFrame,
    dim_user: DataFrame,
    as_of: date,
    max_key: int | None = None,
    watermark: int | None = None,
) -> DataFrame:
    """Append the albums or tags above the high-water mark. Later renames are not picked up."""
    members = build_collection_members(collection, source, dim_user, as_of)
    return append_above_watermark(
        dimension, members, collection.id_column, mark=watermark, ids_above=max_key
    )


def flag_deleted(
    collection: Collection, dimension: DataFrame, source: DataFrame, as_of: date
) -> DataFrame:
    """Permanently soft-delete albums or tags missing from the source, recording the run date."""
    source_ids = source.select(F.col("id").alias(collection.id_column))
    flagged = soft_delete_missing(
        dimension, source_ids, [collection.id_column], "is_deleted"
    )
    deleted_on = F.when(F.col(ACTION) == FLAGGED, F.lit(as_of)).otherwise(
        F.col("deleted_on")
    )
    return flagged.withColumn("deleted_on", deleted_on)


def load_dim_user_preferences(
    versions: DataFrame,
    preferences: DataFrame,
    dim_user: DataFrame,
    as_of: date,
    max_key: int | None = None,
) -> DataFrame:
    """Track known users' flags as SCD Type 2. Versions of deleted preferences remain current."""
    source = preferences.join(get_key_map(dim_user, "user"), "user_id").select(
        F.col("id").alias("user_preferences_id"), "user_key", *PREFERENCE_FLAGS
    )
    return merge_scd2_attributes(
        versions, source, ["user_key"], PREFERENCE_FLAGS, as_of, max_key
    )


def load_tag_bridge(
    bridge: DataFrame,
    links: DataFrame,
    mediafiles: DataFrame,
    dim_mediafile: DataFrame,
    dim_tag: DataFrame,
    as_of: date,
    max_key: int | None = None,
) -> DataFrame:
    """Track tag links as SCD Type 2: trashing a file closes versions, restoring opens new ones."""
    active_ids = mediafiles.filter(is_active_on(as_of)).select(
        F.col("id").alias("mediafile_id")
    )
    file_keys = get_key_map(dim_mediafile, "mediafile").join(
        active_ids, "mediafile_id", "left_semi"
    )
    active_links = (
        links.join(prepare_skew_join_lookup(file_keys, "mediafile_id"), "mediafile_id")
        .join(get_key_map(dim_tag, "tag"), "tag_id")
        .select(F.col("id").alias("mediafiles_tags_id"), "mediafile_key", "tag_key")
    )
    return merge_scd2_membership(
        bridge, active_links, ["mediafile_key", "tag_key"], as_of, max_key
    )


def _get_calendar_end(as_of: date) -> date:
    """Return the date dimension's end date, clamping 29 February to the 28th in a non-leap year."""
    year = as_of.year + CALENDAR_YEARS_AHEAD
    return date(year, as_of.month, min(as_of.day, monthrange(year, as_of.month)[1]))

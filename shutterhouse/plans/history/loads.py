"""Incremental history loads. Each applies one extract to a table and returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.times import is_active_on
from shutterhouse.operators.changes import ACTION, UPDATED
from shutterhouse.operators.merge import incoming, insert_missing, stored, upsert
from shutterhouse.operators.versions import merge_scd2_attributes, merge_scd2_membership
from shutterhouse.schemas.history import MILESTONES, STATE_COLUMNS
from shutterhouse.schemas.operational import ALBUM_LINKS, MEDIAFILES, TAG_LINKS
from shutterhouse.sources.extracts import Extract


def load_file_state(state: DataFrame, extract: Extract) -> DataFrame:
    """Upsert files, updating only the favourite flag, trash timestamp and change count.

    A null trash timestamp also overwrites the existing value, so restores are captured.
    """
    source = extract[MEDIAFILES].select(
        F.col("id").alias("mediafile_id"),
        "user_id",
        "uploaded_datetime",
        F.lit(extract.date).alias("first_seen"),
        *STATE_COLUMNS,
        F.lit(0).cast("bigint").alias("times_changed"),
    )
    merged = upsert(state, source, ["mediafile_id"], list(STATE_COLUMNS))
    change_increment = (F.col(ACTION) == UPDATED).cast("bigint")
    return merged.withColumn("times_changed", F.col("times_changed") + change_increment)


def load_file_versions(versions: DataFrame, extract: Extract) -> DataFrame:
    """Insert an SCD2 version for each new file or change of favourite flag or trash timestamp."""
    source = extract[MEDIAFILES].select(
        F.col("id").alias("mediafile_id"), *STATE_COLUMNS
    )
    return merge_scd2_attributes(
        versions, source, ["mediafile_id"], list(STATE_COLUMNS), extract.date
    )


def load_album_membership(versions: DataFrame, extract: Extract) -> DataFrame:
    """Close versions for deleted album links and open versions for new or re-added links."""
    source = extract[ALBUM_LINKS].withColumnRenamed("id", "link_id")
    return merge_scd2_membership(
        versions, source, ["mediafile_id", "album_id"], extract.date
    )


def load_tag_link_keys(key_map: DataFrame, extract: Extract) -> DataFrame:
    """Assign sequential surrogate keys to new (file, tag) pairs, in natural key order."""
    natural_key = ["mediafile_id", "tag_id"]
    source = extract[TAG_LINKS].select(
        *natural_key, F.lit(extract.date).alias("assigned_on")
    )
    return insert_missing(key_map, source, natural_key, ids_in_key_order=True)


def load_file_lifecycle(lifecycle: DataFrame, extract: Extract) -> DataFrame:
    """Record the run date for each milestone that a file reaches for the first time."""
    file_flags = extract[MEDIAFILES].select(
        F.col("id").alias("mediafile_id"),
        F.lit(True).alias("first_seen"),
        F.col("is_favorite").alias("favored_on"),
        (~is_active_on(extract.date)).alias("trashed_on"),
    )
    album_flags = extract[ALBUM_LINKS].selectExpr("mediafile_id", "true AS filed_on")
    tag_flags = extract[TAG_LINKS].selectExpr("mediafile_id", "true AS tagged_on")
    tracked_files = lifecycle.selectExpr("mediafile_id", "true AS removed_on")

    is_in_extract = F.count("first_seen") > 0
    conditions = {name: is_in_extract & F.bool_or(name) for name in MILESTONES}
    conditions["removed_on"] = ~is_in_extract & F.bool_or("removed_on")
    source = (
        union_all([file_flags, album_flags, tag_flags, tracked_files])
        .groupBy("mediafile_id")
        .agg(
            *(
                F.when(cond, F.lit(extract.date)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .dropna(how="all", subset=list(MILESTONES))
    )
    update_exprs = {
        name: F.coalesce(stored(name), incoming(name)) for name in MILESTONES
    }
    return upsert(lifecycle, source, ["mediafile_id"], update_exprs)

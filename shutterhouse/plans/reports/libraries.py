"""Reports on how users organise their files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.times import is_active_on
from shutterhouse.operators.overlap import find_overlapping_sets
from shutterhouse.schemas.collections import COLLECTIONS
from shutterhouse.schemas.operational import DUPLICATES, MEDIAFILES, USERS
from shutterhouse.schemas.table import Table
from shutterhouse.workspace import materialize


def build_library_profile(tables: Mapping[Table, DataFrame], as_of: date) -> DataFrame:
    """Return one row per user with library size and organisation metrics.

    Links and duplicate pairs are pre-aggregated to two flags per file to avoid double counting.
    """
    link_flags = [
        tables[spec.links].selectExpr("mediafile_id AS id", "true AS filed")
        for spec in COLLECTIONS
    ]
    duplicate_flags = tables[DUPLICATES].selectExpr(
        "explode(array(mediafile_1_id, mediafile_2_id)) AS id", "true AS paired"
    )
    file_flags = (
        union_all([*link_flags, duplicate_flags])
        .groupBy("id")
        .agg(F.max("filed").alias("filed"), F.max("paired").alias("paired"))
    )
    is_live = is_active_on(as_of)
    file_counts = (
        tables[MEDIAFILES]
        .join(file_flags, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(is_live).alias("live_files"),
            F.count_if(~is_live).alias("trashed_files"),
            F.count_if(is_live & F.col("is_favorite")).alias("favorite_files"),
            F.count_if(is_live & F.col("filed").isNull()).alias("unfiled_files"),
            F.count_if(is_live & F.col("paired")).alias("duplicate_files"),
            F.max("uploaded_datetime").alias("last_upload"),
        )
    )
    collection_counts = (
        union_all(
            tables[spec.table].selectExpr("user_id", f"1 AS {spec.kind}")
            for spec in COLLECTIONS
        )
        .groupBy("user_id")
        .agg(*(F.count(spec.kind).alias(f"{spec.kind}_count") for spec in COLLECTIONS))
    )
    profile = (
        tables[USERS]
        .selectExpr("id AS user_id")
        .join(file_counts, "user_id", "left")
        .join(collection_counts, "user_id", "left")
        .fillna(0)
    )
    return profile.select(*profile.drop("last_upload").columns, "last_upload")


def compute_tag_cooccurrence(
    links: DataFrame,
    tags: DataFrame,
    mediafiles: DataFrame,
    as_of: date,
    min_files: int = 3,
) -> DataFrame:
    """Return tag name pairs that co-occur on at least `min_files` live files, in both directions.

    `confidence` is the fraction of files with `name_a` that also have `name_b`. `lift` is
    `confidence` divided by the fraction of all tagged live files that have `name_b`.
    """
    live_files = mediafiles.filter(is_active_on(as_of)).selectExpr("id AS mediafile_id")
    files_by_tag_name = (
        links.join(live_files, "mediafile_id", "left_semi")
        .join(tags.selectExpr("id AS tag_id", "name"), "tag_id")
        .selectExpr("name AS set", "mediafile_id AS element")
        .distinct()
    )
    files_by_tag_name = materialize(files_by_tag_name, "files-of-name")
    tagged_file_count = files_by_tag_name.select("element").distinct().count()
    directed_pairs = find_overlapping_sets(files_by_tag_name, min_files).selectExpr(
        "stack(2, set_a, set_b, size_a, size_b, set_b, set_a, size_b, size_a)"
        " AS (name_a, name_b, files_a, files_b)",
        "shared AS files_both",
    )
    confidence = F.col("files_both") / F.col("files_a")
    lift = confidence * tagged_file_count / F.col("files_b")
    return directed_pairs.select(
        "name_a",
        "name_b",
        "files_both",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def compute_album_overlap(
    links: DataFrame, albums: DataFrame, min_files: int = 2, min_jaccard: float = 0.5
) -> DataFrame:
    """Return album pairs that meet the shared file and Jaccard thresholds, regardless of owner."""
    contents = links.selectExpr("album_id AS set", "mediafile_id AS element").join(
        albums.selectExpr("id AS set"), "set", "left_semi"
    )
    pairs = find_overlapping_sets(
        materialize(contents, "album-contents"), min_files, min_jaccard
    )
    for side in "ab":
        owners = albums.selectExpr(f"id AS set_{side}", f"user_id AS owner_{side}")
        pairs = pairs.join(owners, f"set_{side}")
    return pairs.selectExpr(
        "least(set_a, set_b) AS album_1_id",
        "greatest(set_a, set_b) AS album_2_id",
        "shared AS shared_files",
        "jaccard",
        "owner_a = owner_b AS same_owner",
    )

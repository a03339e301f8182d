"""Group duplicate files, select the file to retain, and track group changes over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.logic import first_true_name
from shutterhouse.functions.times import is_active_on
from shutterhouse.operators.calendar import with_adjacent_dates
from shutterhouse.operators.graph import connected_components, hop_counts
from shutterhouse.operators.skew import group_size, with_group_totals
from shutterhouse.sources.extracts import EXTRACT_DATE
from shutterhouse.workspace import materialize

_EDGE_COLUMNS = ("mediafile_1_id AS a", "mediafile_2_id AS b")


def find_duplicate_groups(duplicates: DataFrame) -> DataFrame:
    """Return each paired file's group id (the group's minimum file id), group size and degree."""
    edges = duplicates.selectExpr(*_EDGE_COLUMNS)
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS vertex")
        .groupBy("vertex")
        .agg(F.count("*").alias("direct_copies"))
    )
    return (
        _label_components(connected_components(edges), ["root"])
        .join(degrees, "vertex")
        .selectExpr("vertex AS mediafile_id", "group_id", "group_size", "direct_copies")
    )


def build_cleanup_plan(
    duplicates: DataFrame, mediafiles: DataFrame, tag_links: DataFrame, as_of: date
) -> DataFrame:
    """Return the active duplicates that each user could delete, with the file to retain instead.

    Each group's `keeper_id` is chosen by ranking favourites first, then by earliest upload, then
    by lowest id. `tags_to_move` counts the duplicate's tags missing from the retained file.
    """
    active_files = mediafiles.filter(is_active_on(as_of))
    same_owner_edges = (
        duplicates.selectExpr(*_EDGE_COLUMNS)
        .join(active_files.selectExpr("id AS a", "user_id"), "a")
        .join(
            active_files.selectExpr("id AS b", "user_id"), ["b", "user_id"], "left_semi"
        )
    )
    sort_key = F.struct(~F.col("is_favorite"), "uploaded_datetime", "vertex")
    aggregates = {"keeper": (F.min, sort_key), "group_size": group_size()}
    grouped = with_group_totals(
        _assign_file_groups(same_owner_edges, active_files),
        ["root"],
        "vertex",
        aggregates,
    )
    copies = grouped.selectExpr(
        "vertex AS mediafile_id", "keeper.vertex AS keeper_id", "user_id", "group_size"
    )
    retained_file_tags = tag_links.selectExpr("mediafile_id AS keeper_id", "tag_id")
    copies = materialize(copies.filter("mediafile_id <> keeper_id"), "copies")
    missing_tag_counts = (
        copies.join(tag_links, "mediafile_id")
        .join(retained_file_tags, ["keeper_id", "tag_id"], "left_anti")
        .groupBy("mediafile_id")
        .agg(F.count("*").alias("tags_to_move"))
    )
    return copies.join(missing_tag_counts, "mediafile_id", "left").fillna(
        {"tags_to_move": 0}
    )


def compute_distance_to_original(
    duplicates: DataFrame, mediafiles: DataFrame
) -> DataFrame:
    """Compute the shortest-path hop count from each file to the earliest upload in its group."""
    edges = (
        duplicates.selectExpr(*_EDGE_COLUMNS)
        .join(mediafiles.selectExpr("id AS a"), "a", "left_semi")
        .join(mediafiles.selectExpr("id AS b"), "b", "left_semi")
    )
    edges = materialize(edges, "known-pairs")
    aggregates = {
        "original": (F.min, F.struct("uploaded_datetime", "vertex", "user_id"))
    }
    files = with_group_totals(
        _assign_file_groups(edges, mediafiles), ["root"], "vertex", aggregates
    )
    files = files.selectExpr(
        "vertex",
        "original.vertex AS origin",
        "original.user_id = user_id AS same_owner",
    )
    files = materialize(files, "originals")
    return files.join(hop_counts(edges, files), "vertex").selectExpr(
        "vertex AS mediafile_id", "origin AS original_id", "hops", "same_owner"
    )


def build_group_history(pairs: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the duplicate groups of each extract and compare them with the previous extract.

    Dismissing a pair can split a group, so groups are recomputed for each date. All dates share
    the same passes over the data.
    """
    edges = pairs.selectExpr(f"unix_date({EXTRACT_DATE}) AS graph", *_EDGE_COLUMNS)
    members = _label_components(
        connected_components(edges), ["graph", "root"]
    ).selectExpr(
        f"date_from_unix_date(CAST(graph AS int)) AS {EXTRACT_DATE}",
        "vertex",
        "group_id",
        "group_size",
    )
    members = materialize(members, "group-members")
    previous_members = with_adjacent_dates(members, EXTRACT_DATE, dates).selectExpr(
        f"next_date AS {EXTRACT_DATE}",
        "vertex",
        "group_id AS old_group",
        "group_size AS old_size",
    )
    previous_group_count = F.col("previous_groups")
    status = first_true_name(
        {
            "new": previous_group_count == 0,
            "merged": previous_group_count > 1,
            "same": (F.col("new_files") == 0)
            & (F.col("old_size") == F.col("group_size")),
            "changed": F.lit(True),
        }
    )
    return (
        members.join(previous_members, [EXTRACT_DATE, "vertex"], "left")
        .groupBy(EXTRACT_DATE, "group_id", "group_size")
        .agg(
            F.count_distinct("old_group").alias("previous_groups"),
            F.count_if(F.col("old_group").isNull()).alias("new_files"),
            F.max("old_size").alias("old_size"),
        )
        .withColumn("status", status)
        .drop("old_size")
    )


def _label_components(components: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    aggregates = {"group_id": (F.min, F.col("vertex")), "group_size": group_size()}
    return with_group_totals(components, group_keys, "vertex", aggregates)


def _assign_file_groups(edges: DataFrame, mediafiles: DataFrame) -> DataFrame:
    files = mediafiles.selectExpr(
        "id AS vertex", "user_id", "is_favorite", "uploaded_datetime"
    )
    return materialize(
        connected_components(edges).join(files, "vertex"), "grouped-files"
    )

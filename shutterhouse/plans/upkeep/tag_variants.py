"""Merge a user's tags that differ only in case, surrounding whitespace or Unicode composition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.text import fold_name
from shutterhouse.operators.skew import group_size, with_group_totals
from shutterhouse.workspace import materialize


@dataclass(frozen=True)
class TagMergeResult:
    """The `tags` and `links` after a merge, with one summary row per merged group in `groups`."""

    tags: DataFrame
    links: DataFrame
    groups: DataFrame


def merge_variants(tags: DataFrame, links: DataFrame) -> TagMergeResult:
    """Keep the lowest id in each variant group, remap links to it and deduplicate them per file."""
    normalized = tags.select(
        "id", "user_id", "name", fold_name(F.col("name")).alias("folded")
    )
    aggregations = {"survivor_id": (F.min, F.col("id")), "tag_count": group_size()}
    grouped = with_group_totals(normalized, ["user_id", "folded"], "id", aggregations)
    variants = materialize(grouped.filter("tag_count > 1").drop("folded"), "variants")

    survivor_lookup = variants.selectExpr("id AS tag_id", "survivor_id")
    remapped_links = (
        links.join(survivor_lookup, "tag_id")
        .groupBy("survivor_id", "mediafile_id")
        .agg(F.min("id").alias("id"), F.count("*").alias("merged"))
    )
    remapped_links = materialize(remapped_links, "moved-links")
    link_counts = remapped_links.groupBy("survivor_id").agg(
        F.sum("merged").alias("links_before"), F.count("*").alias("links_after")
    )
    survivors = variants.filter("id = survivor_id").selectExpr(
        "survivor_id", "user_id", "name AS survivor_name", "tag_count"
    )
    return TagMergeResult(
        tags=tags.join(variants.filter("id <> survivor_id"), "id", "left_anti"),
        links=remapped_links.selectExpr(
            "id", "mediafile_id", "survivor_id AS tag_id"
        ).unionByName(links.join(survivor_lookup, "tag_id", "left_anti")),
        groups=survivors.join(link_counts, "survivor_id", "left").fillna(0),
    )

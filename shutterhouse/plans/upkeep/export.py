"""Export stored links in the list feed format, to migrate libraries to another installation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.functions.text import fits_in_list
from shutterhouse.schemas.collections import COLLECTIONS, Collection
from shutterhouse.schemas.operational import MEDIAFILES
from shutterhouse.schemas.table import Table


def name_lists(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each file's URL with sorted, comma-separated album and tag names, null if empty.

    A link is skipped, and counted in `links_skipped`, if it could not be re-imported: its album or
    tag is missing, belongs to another user, or has a name that the list format cannot represent.

    The feed has one row per file, so names are collected per file. The links of a popular album
    or tag are never collected into a single value.
    """
    links = union_all(
        tables[collection.links]
        .selectExpr("mediafile_id", f"{collection.id_column} AS id")
        .join(tables[collection.table], "id", "left")
        .selectExpr(
            "mediafile_id",
            f"'{collection.kind}' AS kind",
            "user_id AS owner_id",
            "name",
        )
        for collection in COLLECTIONS
    )
    files = tables[MEDIAFILES].selectExpr(
        "id AS mediafile_id", "user_id", "object_storage_url"
    )
    is_exportable = (F.col("owner_id") == F.col("user_id")) & fits_in_list(
        F.col("name")
    )

    def aggregate_names(collection: Collection) -> Column:
        names = F.collect_set(
            F.when(is_exportable & (F.col("kind") == collection.kind), F.col("name"))
        )
        delimited_names = F.array_join(F.sort_array(names), ", ")
        return F.nullif(delimited_names, F.lit("")).alias(collection.list_column)

    return (
        files.join(links, "mediafile_id", "left")
        .groupBy("mediafile_id", "object_storage_url")
        .agg(
            *map(aggregate_names, COLLECTIONS),
            (F.count("kind") - F.count_if(is_exportable)).alias("links_skipped"),
        )
        .drop("mediafile_id")
    )

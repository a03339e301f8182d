"""Views of the warehouse tables with surrogate keys resolved to source ids and dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.operators.calendar import with_full_date
from shutterhouse.plans.warehouse.dimensions import get_key_map
from shutterhouse.schemas.collections import Collection
from shutterhouse.schemas.operational import PREFERENCE_FLAGS
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import (
    ACTIVITY_MEASURES,
    ALBUM_MEASURES,
    DIM_ALBUM,
    DIM_DATE,
    DIM_MEDIAFILE,
    DIM_TAG,
    DIM_USER,
    DIM_USER_PREFERENCES,
    FACT_ALBUM_STATS,
    FACT_DUPLICATES,
    FACT_MEDIAFILE_ACTIVITY,
    FACT_TAGGING_ACTIVITY,
    FACTS,
    TAG_BRIDGE,
    VALIDITY_COLUMNS,
)
from shutterhouse.sources.store import Store

_DIMENSION_BY_ENTITY = {
    "user": DIM_USER,
    "mediafile": DIM_MEDIAFILE,
    "album": DIM_ALBUM,
    "tag": DIM_TAG,
}

# The measure that is summed as each fact's control total.
_CONTROL_MEASURES = {
    FACT_ALBUM_STATS: "mediafile_count",
    FACT_MEDIAFILE_ACTIVITY: "total_files",
    FACT_DUPLICATES: "duplicate_pair_count",
    FACT_TAGGING_ACTIVITY: "event_count",
}


def resolve_keys(rows: DataFrame, warehouse: Store) -> DataFrame:
    """Add the `full_date` or source id for each date, user, file, album and tag surrogate key."""
    if "date_key" in rows.columns:
        rows = with_full_date(rows, warehouse.read(DIM_DATE))
    for entity, dimension in _DIMENSION_BY_ENTITY.items():
        if f"{entity}_key" in rows.columns:
            rows = rows.join(
                get_key_map(warehouse.read(dimension), entity), f"{entity}_key"
            )
    return rows


def read_collections(warehouse: Store, collection: Collection) -> DataFrame:
    """Return the album or tag dimension with each owner's `user_id`."""
    return resolve_keys(warehouse.read(collection.dimension), warehouse).select(
        F.col("id").alias(f"{collection.kind}_key"),
        collection.id_column,
        "user_id",
        "name",
        "loaded_on",
        "is_deleted",
        "deleted_on",
    )


def read_preference_versions(warehouse: Store) -> DataFrame:
    """Return the SCD Type 2 history of each user's preferences."""
    versions = resolve_keys(warehouse.read(DIM_USER_PREFERENCES), warehouse)
    return versions.select(
        "user_id", *VALIDITY_COLUMNS, "user_preferences_id", *PREFERENCE_FLAGS
    )


def read_tag_versions(warehouse: Store) -> DataFrame:
    """Return the validity periods during which each tag was linked to a non-trashed file."""
    return resolve_keys(warehouse.read(TAG_BRIDGE), warehouse).select(
        "mediafile_id",
        "tag_id",
        *VALIDITY_COLUMNS,
        F.col("mediafiles_tags_id").alias("link_id"),
    )


def read_album_stats(warehouse: Store, *extra_columns: str) -> DataFrame:
    """Return the daily album snapshot, including any stored columns named in `extra_columns`."""
    fact = resolve_keys(warehouse.read(FACT_ALBUM_STATS), warehouse)
    return fact.select("album_id", "full_date", *ALBUM_MEASURES, *extra_columns)


def read_mediafile_activity(warehouse: Store, *extra_columns: str) -> DataFrame:
    """Return the daily snapshot of file activity per user."""
    fact = resolve_keys(warehouse.read(FACT_MEDIAFILE_ACTIVITY), warehouse)
    return fact.select("user_id", "full_date", *ACTIVITY_MEASURES, *extra_columns)


def duplicate_pairs(warehouse: Store, *extra_columns: str) -> DataFrame:
    """Return the duplicate pairs as of each run date, with the smaller file id first."""
    return _resolve_pairs(warehouse.read(FACT_DUPLICATES), warehouse).select(
        "full_date",
        "mediafile_1_id",
        "mediafile_2_id",
        "user_id",
        "duplicate_pair_count",
        *extra_columns,
    )


def read_tagging_events(warehouse: Store, *extra_columns: str) -> DataFrame:
    """Return the tagging events, each with the start date of its tag link version."""
    return _resolve_events(warehouse.read(FACT_TAGGING_ACTIVITY), warehouse).select(
        "full_date",
        "mediafile_id",
        "tag_id",
        "event_type",
        "version_start",
        "event_count",
        *extra_columns,
    )


def read_fact_ids(warehouse: Store) -> DataFrame:
    """Return the `id` of every fact row, with its date and source ids."""
    return union_facts_with_source_ids(warehouse, warehouse.read_all(FACTS), "id")


def union_facts_with_source_ids(
    warehouse: Store, facts: Mapping[Table, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the fact rows into a common schema of table name, date and source ids."""
    key_specs = {
        FACT_ALBUM_STATS: (resolve_keys, "album_id", "0L"),
        FACT_MEDIAFILE_ACTIVITY: (resolve_keys, "user_id", "0L"),
        FACT_DUPLICATES: (_resolve_pairs, "mediafile_1_id", "mediafile_2_id"),
        FACT_TAGGING_ACTIVITY: (_resolve_events, "mediafile_id", "tag_id"),
    }
    return union_all(
        resolve(facts[fact], warehouse)
        .selectExpr(f"'{fact.name}'", "full_date", *id_exprs, *extra_columns)
        .toDF("table_name", "full_date", "source_id", "other_id", *extra_columns)
        for fact, (resolve, *id_exprs) in key_specs.items()
    )


def compute_control_totals(warehouse: Store) -> DataFrame:
    """Return each fact's `row_count` and `measure_total` per day."""
    measures = union_all(
        warehouse.read(fact).selectExpr(
            f"'{fact.name}' AS table_name", "date_key", f"{measure} AS m"
        )
        for fact, measure in _CONTROL_MEASURES.items()
    )
    totals = measures.groupBy("table_name", "date_key").agg(
        F.count("*").alias("row_count"), F.sum("m").alias("measure_total")
    )
    return with_full_date(totals, warehouse.read(DIM_DATE)).select(
        "table_name", "full_date", "row_count", "measure_total"
    )


def _resolve_pairs(rows: DataFrame, warehouse: Store) -> DataFrame:
    rows = resolve_keys(rows, warehouse)
    files = warehouse.read(DIM_MEDIAFILE)
    for side in (1, 2):
        key_map = files.selectExpr(
            f"id AS mediafile{side}_key", f"mediafile_id AS file_{side}"
        )
        rows = rows.join(key_map, f"mediafile{side}_key")
    return rows.selectExpr(
        "*",
        "least(file_1, file_2) AS mediafile_1_id",
        "greatest(file_1, file_2) AS mediafile_2_id",
    )


def _resolve_events(rows: DataFrame, warehouse: Store) -> DataFrame:
    versions = warehouse.read(TAG_BRIDGE).selectExpr(
        "id AS bridge_tag_key",
        "mediafile_key",
        "tag_key",
        "start_date AS version_start",
    )
    return resolve_keys(rows.join(versions, "bridge_tag_key"), warehouse)

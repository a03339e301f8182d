"""Data mart at user-month grain, built from all four fact tables and the preference history.

Each fact table is aggregated separately before being combined, to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.operators.calendar import with_full_date
from shutterhouse.operators.versions import is_valid_on
from shutterhouse.plans.warehouse.dimensions import get_key_map
from shutterhouse.schemas import warehouse as tables
from shutterhouse.schemas.operational import PREFERENCE_FLAGS
from shutterhouse.schemas.table import Table, unique
from shutterhouse.sources.store import Store
from shutterhouse.workspace import materialize_with_metrics

_COUNT_COLUMNS = (
    "closing_albums",
    "closing_album_entries",
    "tags_added",
    "tags_removed",
    "duplicate_pairs",
)
_USER_MONTH_KEYS = ["user_key", "month_start"]

MONTHLY_USERS = Table(
    "monthly_users",
    {"user_id": "bigint", "month_start": "date"}
    | dict.fromkeys(("uploads", "closing_files", *_COUNT_COLUMNS), "bigint")
    | dict.fromkeys(PREFERENCE_FLAGS, "boolean"),
    nullable=tuple(PREFERENCE_FLAGS),
    unique=(unique("user_id", "month_start"),),
    partition_by="month_start",
)


def monthly_users(warehouse: Store) -> DataFrame:
    """Build one summary row for each user and month in the activity snapshot.

    Uploads, tagging events and distinct duplicate pairs are counted over the month. Files, albums
    and preferences are as of the user's last snapshot date in that month.
    """
    months = (
        _with_date_columns(warehouse, warehouse.read(tables.FACT_MEDIAFILE_ACTIVITY))
        .groupBy(*_USER_MONTH_KEYS)
        .agg(
            F.sum("num_files_uploaded_today").alias("uploads"),
            F.max_by("total_files", "full_date").alias("closing_files"),
            F.max("full_date").alias("full_date"),
            F.max("date_key").alias("date_key"),
        )
    )
    months, closing_keys = materialize_with_metrics(
        months, "months", F.collect_set("date_key")
    )
    albums = _aggregate_albums(warehouse, closing_keys).join(
        months.select(*_USER_MONTH_KEYS, "date_key"), ["user_key", "date_key"]
    )
    counts = (
        union_all(
            [
                albums,
                _aggregate_tagging(warehouse),
                _aggregate_duplicate_pairs(warehouse),
            ]
        )
        .groupBy(*_USER_MONTH_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    preferences = warehouse.read(tables.DIM_USER_PREFERENCES).withColumnRenamed(
        "user_key", "owner"
    )
    join_condition = (F.col("user_key") == F.col("owner")) & is_valid_on(
        F.col("full_date")
    )
    return (
        months.join(counts, _USER_MONTH_KEYS, "left")
        .join(preferences, join_condition, "left")
        .join(get_key_map(warehouse.read(tables.DIM_USER), "user"), "user_key")
        .select(*MONTHLY_USERS.columns)
        .fillna(0, _COUNT_COLUMNS)
    )


def _with_date_columns(warehouse: Store, fact: DataFrame) -> DataFrame:
    fact_with_date = with_full_date(fact, warehouse.read(tables.DIM_DATE))
    return fact_with_date.withColumn("month_start", F.trunc("full_date", "month"))


def _aggregate_albums(warehouse: Store, date_keys: list[int]) -> DataFrame:
    """Count each user's albums and album entries, reading only the `date_keys` partitions."""
    owners = get_key_map(warehouse.read(tables.DIM_ALBUM), "album", "user_key")
    stats = (
        warehouse[tables.FACT_ALBUM_STATS]
        .read_slices(date_keys)
        .join(owners, "album_key")
    )
    return stats.groupBy("user_key", "date_key").agg(
        F.count("*").alias("closing_albums"),
        F.sum("mediafile_count").alias("closing_album_entries"),
    )


def _aggregate_tagging(warehouse: Store) -> DataFrame:
    tag_bridge = warehouse.read(tables.TAG_BRIDGE).selectExpr(
        "id AS bridge_tag_key", "tag_key"
    )
    return (
        _with_date_columns(warehouse, warehouse.read(tables.FACT_TAGGING_ACTIVITY))
        .join(tag_bridge, "bridge_tag_key")
        .groupBy("tag_key", "month_start")
        .agg(
            F.count_if(F.col("event_type") == tables.TAG_ADDED).alias("tags_added"),
            F.count_if(F.col("event_type") == tables.TAG_REMOVED).alias("tags_removed"),
        )
        .join(get_key_map(warehouse.read(tables.DIM_TAG), "tag", "user_key"), "tag_key")
    )


def _aggregate_duplicate_pairs(warehouse: Store) -> DataFrame:
    pair_count = F.count_distinct("mediafile1_key", "mediafile2_key").alias(
        "duplicate_pairs"
    )
    pairs = _with_date_columns(warehouse, warehouse.read(tables.FACT_DUPLICATES))
    return pairs.groupBy(*_USER_MONTH_KEYS).agg(pair_count)

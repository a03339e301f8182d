"""Detect and repair incremental load discrepancies: stale snapshots, skipped rows and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.frames import run_concurrently, union_all
from shutterhouse.functions.logic import all_true_names, any_of
from shutterhouse.operators.calendar import (
    ONE_DAY,
    DaySpan,
    get_date_keys,
    pending_dates,
)
from shutterhouse.operators.changes import ACTION, filter_changed_rows
from shutterhouse.operators.merge import insert_missing, upsert
from shutterhouse.plans.warehouse import dimensions, facts, views
from shutterhouse.schemas.collections import COLLECTIONS
from shutterhouse.schemas.operational import ALBUMS, MEDIAFILES, TAGS, USERS
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import (
    ACTIVITY_MEASURES,
    ALBUM_MEASURES,
    DIM_ALBUM,
    DIM_DATE,
    DIM_MEDIAFILE,
    DIM_TAG,
    DIM_USER,
    FACT_ALBUM_STATS,
    FACT_MEDIAFILE_ACTIVITY,
)
from shutterhouse.sources.store import Store
from shutterhouse.workspace import materialize

# Maps each source-backed dimension to its operational table and natural key column.
DIMENSION_SOURCES = {
    DIM_USER: (USERS, "user_id"),
    DIM_MEDIAFILE: (MEDIAFILES, "mediafile_id"),
    DIM_ALBUM: (ALBUMS, "album_id"),
    DIM_TAG: (TAGS, "tag_id"),
}

WATERMARKED_DIMENSIONS = (DIM_MEDIAFILE, DIM_ALBUM, DIM_TAG)


def restate_activity(
    warehouse: Store, mediafiles: DataFrame, date_range: DaySpan
) -> DataFrame:
    """Recompute the user snapshot for `date_range` from current files; return the changed rows.

    The daily load never updates a loaded date, so late uploads, restores and deletes are only
    applied here. Only partitions in `date_range` are rewritten; dates not yet loaded are skipped.
    """
    date_range = _limit_to_loaded_days(warehouse, FACT_MEDIAFILE_ACTIVITY, date_range)
    dim_user = warehouse.read(DIM_USER)
    dim_date = warehouse.read(DIM_DATE)
    updates = facts.load_fact_mediafile_activity(
        date_range, mediafiles, dim_user, dim_date
    )
    return _restate(
        warehouse, FACT_MEDIAFILE_ACTIVITY, updates, ACTIVITY_MEASURES, date_range
    ).select("user_id", "full_date", ACTION, *ACTIVITY_MEASURES, "previous_total_files")


def restate_albums(
    warehouse: Store, links: DataFrame, mediafiles: DataFrame, date_range: DaySpan
) -> DataFrame:
    """Recompute the album snapshot as in `restate_activity`. Deleted albums' rows are unchanged."""
    date_range = _limit_to_loaded_days(warehouse, FACT_ALBUM_STATS, date_range)
    dim_album = warehouse.read(DIM_ALBUM)
    dim_date = warehouse.read(DIM_DATE)
    updates = facts.load_fact_album_stats(
        date_range, links, mediafiles, dim_album, dim_date
    )
    return _restate(
        warehouse, FACT_ALBUM_STATS, updates, ALBUM_MEASURES, date_range
    ).select(
        "album_id", "full_date", ACTION, *ALBUM_MEASURES, "previous_mediafile_count"
    )


def find_discontinuities(warehouse: Store) -> DataFrame:
    """Find user snapshot rows whose file count does not reconcile with the previous day's.

    The count should equal the previous day's plus that day's uploads. A positive `unexplained`
    value indicates late-arriving files; a negative value indicates hard-deleted files.
    """
    user_window = Window.partitionBy("user_key").orderBy("date_key")
    file_count = F.col("total_files") + F.col("total_trashed_files")
    balances = warehouse.read(FACT_MEDIAFILE_ACTIVITY).select(
        "user_key",
        "date_key",
        F.lag(file_count).over(user_window).alias("files_before"),
        F.col("num_files_uploaded_today").alias("uploads"),
        file_count.alias("files_after"),
    )
    balances = balances.withColumn(
        "unexplained", F.expr("files_after - files_before - uploads")
    )
    return views.resolve_keys(balances.filter("unexplained <> 0"), warehouse).select(
        "user_id", "full_date", "files_before", "uploads", "files_after", "unexplained"
    )


def repair_gaps(
    warehouse: Store, source: Mapping[Table, DataFrame], as_of: date
) -> DataFrame:
    """Backfill, by natural key, the files, albums and tags that arrived below a high-water mark.

    Returns the `dimension` and `source_id` of every source row that was missing, and whether it
    was `inserted`. Albums and tags whose owner is still unknown are not inserted.
    """
    dim_user = warehouse.read(DIM_USER)
    members = {
        DIM_MEDIAFILE: dimensions.build_mediafile_members(source[MEDIAFILES], as_of)
    } | {
        coll.dimension: dimensions.build_collection_members(
            coll, source[coll.table], dim_user, as_of
        )
        for coll in COLLECTIONS
    }

    def backfill(dimension: Table) -> DataFrame:
        table, id_column = DIMENSION_SOURCES[dimension]
        target = warehouse[dimension]
        target.append(insert_missing(target.read(), members[dimension], [id_column]))
        source_ids = source[table].select(F.col("id").alias(id_column))
        outcomes = {
            True: target.read_last_write(),
            False: source_ids.join(target.read(), id_column, "left_anti"),
        }
        return union_all(
            df.select(
                F.lit(dimension.name).alias("dimension"),
                F.col(id_column).alias("source_id"),
                F.lit(inserted).alias("inserted"),
            )
            for inserted, df in outcomes.items()
        )

    return union_all(
        run_concurrently(warehouse.spark, [partial(backfill, dim) for dim in members])
    )


def find_drift(warehouse: Store, source: Mapping[Table, DataFrame]) -> DataFrame:
    """Compare four dimensions with their source tables, and return one row per `issue`.

    The issues are 'not_loaded', 'gone_from_source' for users and files, and 'wrongly_deleted' and
    'stale_name' for albums and tags. Only 'stale_name' populates `stored_name` and `source_name`.
    """
    return union_all(
        _find_dimension_drift(
            dimension, warehouse.read(dimension), source[table], id_column
        )
        for dimension, (table, id_column) in DIMENSION_SOURCES.items()
    )


def _limit_to_loaded_days(
    warehouse: Store, fact: Table, date_range: DaySpan
) -> DaySpan:
    """Clamp the range to loaded dates; writing a later one would make the next run skip dates."""
    max_key = warehouse[fact].highest("date_key")
    dim_date = warehouse.read(DIM_DATE)
    pending = pending_dates(
        max_key, dim_date, date_range.last, epoch=date_range.first - ONE_DAY
    )
    return DaySpan(date_range.first, min(date_range.last, pending.first - ONE_DAY))


def _restate(
    warehouse: Store,
    fact: Table,
    updates: DataFrame,
    measures: Sequence[str],
    date_range: DaySpan,
) -> DataFrame:
    date_keys = get_date_keys(warehouse.read(DIM_DATE), date_range).values()
    existing = warehouse[fact].read_slices(date_keys)
    max_key = warehouse[fact].highest()
    merged = upsert(
        existing,
        updates,
        fact.grain,
        measures,
        ids_above=max_key,
        keep_previous=measures,
    )
    merged = materialize(merged, "restated")
    warehouse[fact].replace_slices(merged.hint("rebalance", "date_key"), date_keys)
    return views.resolve_keys(filter_changed_rows(merged), warehouse)


def _find_dimension_drift(
    dimension: Table, stored: DataFrame, source: DataFrame, id_column: str
) -> DataFrame:
    stored_id = F.col(f"stored.{id_column}")
    source_id = F.col("source.id")
    checks: dict[str, Column] = {"not_loaded": stored_id.isNull()}
    if "is_deleted" in dimension.columns:
        stored_name = F.col("stored.name")
        source_name = F.col("source.name")
        checks["wrongly_deleted"] = F.col("stored.is_deleted") & source_id.isNotNull()
        checks["stale_name"] = stored_name != source_name
    else:
        stored_name = source_name = F.lit(None).cast("string")
        checks["gone_from_source"] = source_id.isNull()
    is_stale = F.col("issue") == "stale_name"
    return (
        stored.alias("stored")
        .join(source.alias("source"), stored_id == source_id, "full")
        .filter(any_of(checks.values()))
        .withColumn("issue", F.explode(all_true_names(checks)))
        .select(
            F.lit(dimension.name).alias("dimension"),
            F.coalesce(stored_id, source_id).alias("source_id"),
            "issue",
            F.when(is_stale, stored_name).alias("stored_name"),
            F.when(is_stale, source_name).alias("source_name"),
        )
    )

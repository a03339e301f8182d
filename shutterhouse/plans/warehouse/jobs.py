"""Warehouse jobs that run against a data directory.

Each job builds the tables it needs in a new warehouse by loading the extracts incrementally in date
order, then queries the stored tables for its result.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.errors import LoadStopped
from shutterhouse.frames import run_concurrently, union_all
from shutterhouse.operators.calendar import DaySpan
from shutterhouse.operators.integrity import check_unique
from shutterhouse.plans.quality.audit import audit_tables, report_violations
from shutterhouse.plans.warehouse import corrections, erasure, row_ids, views
from shutterhouse.plans.warehouse.run import (
    load_tables,
    open_sources,
    rebuild,
    run_warehouse,
)
from shutterhouse.schemas.collections import ALBUM, TAG
from shutterhouse.schemas.logs import LOAD_LOG
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    USERS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import (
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
    WAREHOUSE_TABLES,
)
from shutterhouse.sources import staging
from shutterhouse.sources.extracts import EXTRACT_DATE, ExtractArchive, dataset_path
from shutterhouse.sources.store import Store
from shutterhouse.workspace import scratch_space

# Default start date for snapshot restatements.
DEFAULT_RESTATE_FROM = date(2020, 2, 1)


def stage_operational_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every extract, restage the latest, and summarize the staged data by table and date.

    Schemas are inferred from the files, so a missing column or a changed type fails the job.
    """
    source_dfs = {
        table: spark.read.parquet(dataset_path(data_dir, table))
        for table in OPERATIONAL_TABLES
    }
    archive = ExtractArchive(source_dfs)
    staging_area = Store.fresh(spark, "staging")
    staging.stage_archive(staging_area, archive)
    staging.stage_extract(staging_area, archive.latest())
    return staging.describe(staging_area)


def load_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user ever loaded with their latest email and name, flagging duplicate emails."""
    warehouse = _rebuild_warehouse(spark, data_dir, DIM_USER)
    users = warehouse.read(DIM_USER)
    report_violations(warehouse, {DIM_USER: users})
    return users.join(check_unique(users, ["email"]), "email", "left").select(
        F.col("id").alias("user_key"),
        "user_id",
        "email",
        "display_name",
        F.col("occurrences").isNotNull().alias("email_clash"),
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after one run per user extract, with each row's load date."""
    dim_date = rebuild(ExtractArchive.open(spark, data_dir, USERS), DIM_DATE).read(
        DIM_DATE
    )
    return dim_date.withColumnsRenamed({"id": "date_key", "loaded_on": "added_on"})


def load_dim_mediafile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media files inserted by high-water-mark loads, with their load dates."""
    files = _rebuild_warehouse(spark, data_dir, DIM_MEDIAFILE).read(DIM_MEDIAFILE)
    return files.withColumnRenamed("id", "mediafile_key")


def load_dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the albums as first loaded, with their load and soft-delete dates."""
    return views.read_collections(_rebuild_warehouse(spark, data_dir, DIM_ALBUM), ALBUM)


def load_dim_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags as first loaded, with their load and soft-delete dates."""
    return views.read_collections(_rebuild_warehouse(spark, data_dir, DIM_TAG), TAG)


def load_dim_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's preferences."""
    return views.read_preference_versions(
        _rebuild_warehouse(spark, data_dir, DIM_USER_PREFERENCES)
    )


def load_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of tag assignments for live files."""
    return views.read_tag_versions(_rebuild_warehouse(spark, data_dir, TAG_BRIDGE))


def load_fact_album_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of files, favourites and trashed files per album and loaded day."""
    return views.read_album_stats(_rebuild_warehouse(spark, data_dir, FACT_ALBUM_STATS))


def load_fact_mediafile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of uploads, live files and trashed files per user and loaded day."""
    return views.read_mediafile_activity(
        _rebuild_warehouse(spark, data_dir, FACT_MEDIAFILE_ACTIVITY)
    )


def load_fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate pairs for each run date, attributed to the first file's owner."""
    return views.duplicate_pairs(_rebuild_warehouse(spark, data_dir, FACT_DUPLICATES))


def load_fact_tagging_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag additions and removals that each run detected on live files."""
    return views.read_tagging_events(
        _rebuild_warehouse(spark, data_dir, FACT_TAGGING_ACTIVITY)
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit all tables for every extract, and return the metrics of all runs."""
    warehouse = Store.fresh(spark, "warehouse")
    for extract in open_sources(spark, data_dir, *WAREHOUSE_TABLES):
        run_warehouse(extract.tables, warehouse.root, extract.date)
    return warehouse.read(LOAD_LOG)


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the last run between two facts, resume it, then rerun it.

    Returns each fact's daily row count and control total, which must be unaffected by the recovery.
    """
    warehouse = Store.fresh(spark, "warehouse")
    archive = open_sources(spark, data_dir, *WAREHOUSE_TABLES)
    for extract in archive:
        is_last = extract.date == archive.dates[-1]
        for stop_after in (FACT_ALBUM_STATS, None, None) if is_last else (None,):
            with suppress(LoadStopped):
                run_warehouse(
                    extract.tables,
                    warehouse.root,
                    extract.date,
                    audit=False,
                    stop_after=stop_after,
                )
    return views.compute_control_totals(warehouse)


def load_fact_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that fact row ids are stable by loading every extract and then reloading the latest.

    Returns each fact row with its load date, original id and final id. Only tagging events get new
    ids, because a rerun replaces them.
    """
    warehouse = Store.fresh(spark, "warehouse")
    commits = {fact: {} for fact in FACTS}
    archive = open_sources(spark, data_dir, *WAREHOUSE_TABLES)
    for extract in archive:
        run_warehouse(extract.tables, warehouse.root, extract.date, audit=False)
        for fact in FACTS:
            commits[fact][extract.date] = warehouse[fact].last_commit()
    for extract in list(archive)[-1:]:
        run_warehouse(extract.tables, warehouse.root, extract.date, audit=False)

    run_concurrently(
        spark, [partial(row_ids.require_unique_ids, warehouse[fact]) for fact in FACTS]
    )
    fact_dfs = {
        fact: row_ids.with_first_ids(warehouse[fact], commits[fact]) for fact in FACTS
    }
    return views.union_facts_with_source_ids(
        warehouse, fact_dfs, "loaded_on", "first_id", "id"
    )


def rerun_tagging_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagging events after rerunning the second-latest date with the latest extract."""
    archive = open_sources(spark, data_dir, FACT_TAGGING_ACTIVITY)
    warehouse = Store.fresh(spark, "warehouse")
    if len(archive.dates) >= 2:
        for extract in archive:
            run_date = min(extract.date, archive.dates[-2])
            load_tables(warehouse, extract.tables, run_date, [FACT_TAGGING_ACTIVITY])
    return views.read_tagging_events(warehouse).drop("event_count")


def restate_mediafile_activity(
    spark: SparkSession, data_dir: str, restate_from: date = DEFAULT_RESTATE_FROM
) -> DataFrame:
    """Recompute the user snapshot starting at `restate_from` and return the corrected rows."""
    archive = open_sources(spark, data_dir, FACT_MEDIAFILE_ACTIVITY)
    warehouse = rebuild(archive, FACT_MEDIAFILE_ACTIVITY)
    latest = archive.latest()
    days = DaySpan(restate_from, latest.date)
    return corrections.restate_activity(warehouse, latest[MEDIAFILES], days)


def restate_album_stats(
    spark: SparkSession, data_dir: str, restate_from: date = DEFAULT_RESTATE_FROM
) -> DataFrame:
    """Recompute the album snapshot starting at `restate_from` and return the corrected rows."""
    archive = open_sources(spark, data_dir, FACT_ALBUM_STATS)
    warehouse = rebuild(archive, FACT_ALBUM_STATS)
    latest = archive.latest()
    days = DaySpan(restate_from, latest.date)
    return corrections.restate_albums(
        warehouse, latest[ALBUM_LINKS], latest[MEDIAFILES], days
    )


def repair_high_water_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows skipped by high-water-mark loads and report each row's first extract date."""
    archive = open_sources(spark, data_dir, *corrections.WATERMARKED_DIMENSIONS)
    warehouse = rebuild(archive, *corrections.WATERMARKED_DIMENSIONS)
    latest = archive.latest()
    missing = corrections.repair_gaps(warehouse, latest.tables, latest.date)
    source_history = union_all(
        archive.histories[corrections.DIMENSION_SOURCES[dimension][0]].selectExpr(
            f"'{dimension.name}' AS dimension", "id AS source_id", EXTRACT_DATE
        )
        for dimension in corrections.WATERMARKED_DIMENSIONS
    )
    return (
        source_history.join(missing, ["dimension", "source_id"])
        .groupBy("dimension", "source_id")
        .agg(
            F.min(EXTRACT_DATE).alias("first_seen"),
            F.bool_or("inserted").alias("inserted"),
        )
    )


def reconcile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the loaded dimensions and the latest extract."""
    archive = open_sources(spark, data_dir, *corrections.DIMENSION_SOURCES)
    return corrections.find_drift(
        rebuild(archive, *corrections.DIMENSION_SOURCES), archive.latest().tables
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all stored tables in full and count the failing rows per table and check type."""
    warehouse = _rebuild_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    return audit_tables(warehouse, warehouse.read_all(WAREHOUSE_TABLES))


def snapshot_discontinuities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the change in a user's file count differs from their uploads."""
    return corrections.find_discontinuities(
        _rebuild_warehouse(spark, data_dir, FACT_MEDIAFILE_ACTIVITY)
    )


def anonymize_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after anonymizing the email and name of deleted users.

    Earlier versions of the dimension are written to scratch space and deleted with it, so the job
    leaves no files containing the original values.
    """
    archive = open_sources(spark, data_dir, DIM_USER)
    output_store = Store.fresh(spark, "warehouse")
    with scratch_space(spark):
        warehouse = rebuild(archive, DIM_USER)
        erasure.anonymize_deleted_users(warehouse, archive.latest()[USERS])
        output_store[DIM_USER].replace(warehouse.read(DIM_USER))
    return output_store.read(DIM_USER).drop("id")


def _rebuild_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    return rebuild(open_sources(spark, data_dir, *tables), *tables)

"""Entry points for the history jobs, built from the same operators as the warehouse.

Most jobs maintain a single table incrementally: extracts are loaded in date order, and each run
starts from the state written by the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.operators.calendar import ONE_DAY, DaySpan
from shutterhouse.operators.diff import build_change_log
from shutterhouse.plans.history import loads
from shutterhouse.plans.warehouse.facts import build_file_snapshot, join_links_to_files
from shutterhouse.schemas import history
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    MEDIAFILES,
    OPERATIONAL_TABLES,
    TAG_LINKS,
    TAGS,
)
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import CURRENT_VERSION_PARTITIONS, EPOCH
from shutterhouse.sources.extracts import (
    EXTRACT_DATE,
    ExtractArchive,
    read_latest_extract,
)
from shutterhouse.sources.store import Store, StoredTable


def upsert_mediafile_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's latest favourite and trash state, with its change count."""
    target = _create_table(spark, history.FILE_STATE)
    for extract in ExtractArchive.open(spark, data_dir, MEDIAFILES):
        target.replace(loads.load_file_state(target.read(), extract))
    return target.read()


def version_mediafile_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of each file's favourite flag and trash timestamp."""
    target = _create_table(spark, history.FILE_STATE_VERSIONS)
    for extract in ExtractArchive.open(spark, data_dir, MEDIAFILES):
        versions = loads.load_file_versions(
            target.read_slices(CURRENT_VERSION_PARTITIONS), extract
        )
        target.replace_slices(versions, CURRENT_VERSION_PARTITIONS)
    return target.read()


def version_album_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one SCD2 version for each continuous period in which a file was in an album."""
    target = _create_table(spark, history.ALBUM_MEMBERSHIP)
    for extract in ExtractArchive.open(spark, data_dir, ALBUM_LINKS):
        versions = loads.load_album_membership(
            target.read_slices(CURRENT_VERSION_PARTITIONS), extract
        )
        target.replace_slices(versions, CURRENT_VERSION_PARTITIONS)
    return target.read()


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable, gapless surrogate key for each (file, tag) pair, in first-seen order."""
    target = _create_table(spark, history.TAG_LINK_KEYS)
    for extract in ExtractArchive.open(spark, data_dir, TAG_LINKS):
        target.append(loads.load_tag_link_keys(target.read(), extract))
    return target.read().withColumnRenamed("id", "surrogate_key")


def track_mediafile_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an accumulating snapshot with the first run date of each milestone per file.

    The milestones are first seen, favourited, added to an album, tagged, trashed and removed.
    """
    target = _create_table(spark, history.FILE_LIFECYCLE)
    for extract in ExtractArchive.open(
        spark, data_dir, MEDIAFILES, ALBUM_LINKS, TAG_LINKS
    ):
        target.replace(loads.load_file_lifecycle(target.read(), extract))
    return target.read()


def backfill_tag_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily counts of uploaded, active and trashed files per tag in a single load."""
    extract = read_latest_extract(spark, data_dir, TAGS, TAG_LINKS, MEDIAFILES)
    snapshot = build_file_snapshot(
        extract[TAGS].selectExpr("id AS tag_id"),
        join_links_to_files(extract[TAG_LINKS], extract[MEDIAFILES]),
        "tag_id",
        DaySpan(EPOCH + ONE_DAY, extract.date),
    )
    renames = {
        "uploaded": "files_uploaded_today",
        "live": "live_files",
        "trashed": "trashed_files",
    }
    target = _create_table(spark, history.TAG_SNAPSHOT)
    target.append(snapshot.withColumnsRenamed(renames))
    return target.read()


def diff_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between successive extracts of all eight tables."""
    archive = ExtractArchive.open(spark, data_dir, *OPERATIONAL_TABLES)
    return union_all(
        build_change_log(snapshots, "id", EXTRACT_DATE, archive.dates).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, snapshots in archive.histories.items()
    )


def _create_table(spark: SparkSession, table: Table) -> StoredTable:
    return Store.fresh(spark, "history")[table]

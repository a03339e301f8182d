"""Entry points for the duplicate-group jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.plans.duplicates import groups
from shutterhouse.schemas.operational import DUPLICATES, MEDIAFILES, TAG_LINKS
from shutterhouse.sources.extracts import ExtractArchive, read_latest_extract


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest extract's duplicate pairs into connected components."""
    return groups.find_duplicate_groups(
        read_latest_extract(spark, data_dir, DUPLICATES)[DUPLICATES]
    )


def duplicate_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's redundant active files, with the file to retain and a tags-to-move count."""
    extract = read_latest_extract(spark, data_dir, DUPLICATES, MEDIAFILES, TAG_LINKS)
    return groups.build_cleanup_plan(
        extract[DUPLICATES], extract[MEDIAFILES], extract[TAG_LINKS], extract.date
    )


def duplicate_distance_to_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each duplicate's hop count to its original, since longer paths are less reliable."""
    extract = read_latest_extract(spark, data_dir, DUPLICATES, MEDIAFILES)
    return groups.compute_distance_to_original(extract[DUPLICATES], extract[MEDIAFILES])


def duplicate_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each extract's duplicate groups as `new`, `merged`, `changed` or `same`."""
    archive = ExtractArchive.open(spark, data_dir, DUPLICATES)
    return groups.build_group_history(archive.histories[DUPLICATES], archive.dates)

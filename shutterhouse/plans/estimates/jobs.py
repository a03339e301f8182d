"""Entry points for the approximate aggregation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.plans.estimates import sketches
from shutterhouse.plans.ingest.merges import parse_lists
from shutterhouse.schemas.collections import TAG
from shutterhouse.schemas.feeds import LIST_FEED, TEXT_FEEDS, get_text_fields
from shutterhouse.schemas.operational import MEDIAFILES
from shutterhouse.schemas.table import Table
from shutterhouse.sources.extracts import read_latest_extract, read_feed
from shutterhouse.sources.store import Store

UPLOADER_SKETCHES = Table(
    "uploader_sketches", {"full_date": "date", "uploads": "bigint", "users": "binary"}
)

FREQUENT_TAG_SHARE = 0.003


def approx_active_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches and use them to estimate uploaders per day, week and month."""
    sketch_table = Store.fresh(spark, "sketches")[UPLOADER_SKETCHES]
    files = read_latest_extract(spark, data_dir, MEDIAFILES)[MEDIAFILES]
    sketch_table.replace(sketches.build_daily_uploader_sketches(files))
    return sketches.estimate_uploaders_per_period(sketch_table.read())


def approx_time_to_trash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from upload to trash, to help choose a retention period."""
    return sketches.estimate_time_to_trash(
        read_latest_extract(spark, data_dir, MEDIAFILES)[MEDIAFILES]
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tag names that make up about 0.3% or more of the list feed's tags."""
    tags = parse_lists(read_feed(spark, data_dir, LIST_FEED), [TAG])
    return sketches.estimate_frequent_names(tags.select("name"), FREQUENT_TAG_SHARE)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the three all-text feeds."""
    return union_all(
        sketches.profile_text(
            read_feed(spark, data_dir, feed), get_text_fields(feed)
        ).select(F.lit(feed.name).alias("table_name"), "*")
        for feed in TEXT_FEEDS
    )

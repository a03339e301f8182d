"""Single-pass, bounded-memory estimates of distinct counts, percentiles and frequent items."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.functions.times import explode_periods, utc_day

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_PRECISION = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has a count error below 0.03% of all occurrences.
_MAX_TRACKED_NAMES = 10_000

# Partial sketches are merged into this many groups first, so no single task merges them all.
_MERGE_FAN_IN = 64


def build_daily_uploader_sketches(mediafiles: DataFrame) -> DataFrame:
    """Aggregate each upload day into an exact `uploads` count and an HLL sketch of `users`."""
    return mediafiles.groupBy(utc_day("uploaded_datetime").alias("full_date")).agg(
        F.count("*").alias("uploads"),
        F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"),
    )


def estimate_uploaders_per_period(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct uploaders per period by merging the daily sketches."""
    return (
        sketches.select("uploads", "users", explode_periods(F.col("full_date"), grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("uploads").alias("uploads"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_time_to_trash(
    mediafiles: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time from upload to trash, in whole seconds, per upload month."""
    lifetime_seconds = F.expr(
        "(unix_micros(trashed_datetime) - unix_micros(uploaded_datetime)) DIV 1000000"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        mediafiles.filter("trashed_datetime >= uploaded_datetime")
        .groupBy(F.trunc(utc_day("uploaded_datetime"), "month").alias("upload_month"))
        .agg(
            F.count("*").alias("file_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(
                lifetime_seconds, quantiles, _PERCENTILE_ACCURACY
            ).alias("lifetime_seconds"),
        )
    )
    return monthly_stats.select(
        "upload_month",
        "file_count",
        F.inline(F.arrays_zip("percentile", "lifetime_seconds")),
    ).select("upload_month", "percentile", "file_count", "lifetime_seconds")


def estimate_frequent_names(df: DataFrame, min_support: float) -> DataFrame:
    """Return each `name` estimated to occur in at least `min_support` of rows, with the total."""
    merged_sketch = (
        df.withColumn("part", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {_MAX_TRACKED_NAMES}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows; a global merge would fail on it.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES}) AS sketch"),
            F.sum("rows").alias("total_count"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_support)}))"
    return (
        merged_sketch.selectExpr(top_k_expr, "total_count")
        .filter(F.col("count") >= F.col("total_count") * min_support)
        .selectExpr("item AS name", "count AS approx_count", "total_count")
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null, empty and approximate distinct counts and max length per text column."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        # Hash the values first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "").alias("empty_count"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )

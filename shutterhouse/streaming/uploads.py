"""Streaming daily upload counts that handle arbitrarily late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.functions.times import utc_day
from shutterhouse.operators.merge import incoming, stored, upsert
from shutterhouse.plans.ingest.merges import URL
from shutterhouse.plans.ingest.validation import valid_mediafile_rows
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.table import Table
from shutterhouse.sources.store import Store
from shutterhouse.streaming.batches import apply_batches, filter_to_batch_keys

SEEN_UPLOADS = Table(
    "seen_uploads",
    {
        "user_email": "string",
        URL: "string",
        "uploaded_datetime": "timestamp",
        "upload_month": "int",
    },
    partition_by="upload_month",
)

DAILY_UPLOADS = Table(
    "daily_uploads",
    {
        "user_email": "string",
        "upload_date": "date",
        "uploads": "bigint",
        "first_upload": "timestamp",
        "last_upload": "timestamp",
        "upload_month": "int",
    },
    partition_by="upload_month",
)


def count_daily_uploads(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_uploads` with one row per email and UTC upload date.

    Valid rows are deduplicated on email, URL and upload timestamp. Rows can arrive months late,
    so no watermark could safely expire streaming state. Deduplication state is therefore stored
    in a table, and each micro-batch reads and rewrites only the month partitions it affects.
    """
    dedup_keys = ["user_email", URL, "uploaded_datetime"]
    upload_date = utc_day("uploaded_datetime")

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        months = [
            month for (month,) in batch_df.select("upload_month").distinct().collect()
        ]

        def append_new_uploads() -> None:
            seen_df = filter_to_batch_keys(
                batch_df, batch_store[SEEN_UPLOADS].read_slices(months), dedup_keys
            )
            batch_store[SEEN_UPLOADS].append(
                batch_df.distinct().join(seen_df, dedup_keys, "left_anti")
            )

        def upsert_daily_counts() -> None:
            new_counts_df = (
                batch_store[SEEN_UPLOADS]
                .read_last_write()
                .groupBy("user_email", upload_date.alias("upload_date"), "upload_month")
                .agg(
                    F.count("*").alias("uploads"),
                    F.min("uploaded_datetime").alias("first_upload"),
                    F.max("uploaded_datetime").alias("last_upload"),
                )
            )
            update_exprs = {
                "uploads": stored("uploads") + incoming("uploads"),
                "first_upload": F.least(
                    stored("first_upload"), incoming("first_upload")
                ),
                "last_upload": F.greatest(
                    stored("last_upload"), incoming("last_upload")
                ),
            }
            counts_table = batch_store[DAILY_UPLOADS]
            merge_keys = ["user_email", "upload_date"]
            merged_df = upsert(
                counts_table.read_slices(months),
                new_counts_df,
                merge_keys,
                update_exprs,
            )
            counts_table.replace_slices(merged_df, months)

        return {SEEN_UPLOADS: append_new_uploads, DAILY_UPLOADS: upsert_daily_counts}

    upload_month = (F.year(upload_date) * 100 + F.month(upload_date)).alias(
        "upload_month"
    )
    uploads_df = valid_mediafile_rows(feed_df).select(*dedup_keys, upload_month)
    return apply_batches(uploads_df, store, "daily-uploads", plan_batch, every)

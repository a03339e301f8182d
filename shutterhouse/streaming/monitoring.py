"""Monitor the file feed's data quality while a delivery is still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.functions.times import utc_day
from shutterhouse.operators.merge import incoming, stored, upsert
from shutterhouse.plans.ingest.validation import convert_mediafile_feed
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.table import Table, unique
from shutterhouse.sources.store import Store
from shutterhouse.streaming.batches import apply_batches
from shutterhouse.workspace import materialize_with_metrics

FEED_QUALITY = Table(
    "feed_quality",
    {
        "delivery_date": "date",
        "outcome": "string",
        "row_count": "bigint",
        "max_delay_days": "int",
    },
    nullable=("max_delay_days",),
    unique=(unique("delivery_date", "outcome"),),
    partition_by="delivery_date",
)


def monitor_file_feed(
    feed_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one `feed_quality` row per delivery and `outcome` ('valid' or a validation error).

    `max_delay_days` is the longest time from upload to delivery. Each batch's counts are added to
    the stored totals, so deliveries may arrive out of order and arbitrarily late.
    """

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        batch_metrics_df = batch_df.groupBy(*FEED_QUALITY.grain).agg(
            F.count("*").alias("row_count"), F.max("delay_days").alias("max_delay_days")
        )
        batch_metrics_df, delivery_dates = materialize_with_metrics(
            batch_metrics_df, "counts", F.collect_set("delivery_date")
        )
        update_exprs = {
            "row_count": stored("row_count") + incoming("row_count"),
            "max_delay_days": F.greatest(
                stored("max_delay_days"), incoming("max_delay_days")
            ),
        }
        quality_table = batch_store[FEED_QUALITY]
        merged_df = upsert(
            quality_table.read_slices(delivery_dates),
            batch_metrics_df,
            FEED_QUALITY.grain,
            update_exprs,
        )
        return {
            FEED_QUALITY: lambda: quality_table.replace_slices(
                merged_df, delivery_dates
            )
        }

    outcomes_df = convert_mediafile_feed(feed_df).select(
        "delivery_date",
        F.coalesce("problem", F.lit("valid")).alias("outcome"),
        F.datediff("delivery_date", utc_day("uploaded_datetime")).alias("delay_days"),
    )
    return apply_batches(
        outcomes_df, store, "feed-quality", plan_batch, trigger_interval
    )

"""Stream incoming files and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.operators.changes import ACTION, INSERTED, KEPT, UPDATED, with_action
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.table import Table
from shutterhouse.sources.extracts import EXTRACT_DATE
from shutterhouse.sources.store import Store, StoredTable
from shutterhouse.workspace import materialize, materialize_with_metrics, scratch_space

# Default number of hash buckets for a stream's keyed tables. A batch reads only the buckets of its
# own keys, so large tables benefit from more. The number must not change during a table's lifetime.
NUM_BUCKETS = 16


def watch_feed(
    spark: SparkSession, folder: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from `folder` and its subdirectories, oldest first."""
    return _read_parquet_stream(spark, folder, feed.ddl, files_per_batch)


def watch_extracts(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream dated extracts of an operational table from `folder` and its subdirectories."""
    return _read_parquet_stream(
        spark, folder, f"{table.ddl}, {EXTRACT_DATE} date", files_per_batch
    )


def apply_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    plan_batch: Callable[[Store, DataFrame], Steps],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs the steps returned by `plan_batch`, in order, for each micro-batch.

    The query polls at `trigger_interval`, such as '1 minute'. Without one, it processes the
    available data and stops. It is checkpointed in the store and resumes from there on restart.

    Spark replays an interrupted batch. Every commit is tagged with its batch id, so the replay
    skips the tables that have already committed that batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = store.for_run(f"{stream_name} batch {batch_id}")
        with scratch_space(store.spark):
            # Read back through the caller's session, where AQE adapts joins to size and skew.
            materialized_df = materialize(batch_df, "batch", reader=store.spark)
            for table, step in plan_batch(batch_store, materialized_df).items():
                if not batch_store[table].is_done():
                    step()

    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/_progress/{stream_name}"
        )
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(process_batch)
        .start()
    )


def filter_to_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a stored table to a batch's keys; for a small batch it is scanned but not shuffled."""
    batch_keys_df = materialize(batch_df.select(*keys).distinct(), "batch-keys")
    return stored_df.join(batch_keys_df, list(keys), "left_semi").select(
        *stored_df.columns
    )


def assign_buckets(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> tuple[DataFrame, list[int]]:
    """Hash `keys` into a bucket column, `slice`; return the materialized rows and buckets used."""
    bucketed_df = df.withColumn(
        "slice", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    )
    return materialize_with_metrics(bucketed_df, "sliced", F.collect_set("slice"))


def upsert_min_by_key(
    target: StoredTable,
    source_df: DataFrame,
    source_buckets: Sequence[int],
    order_by: str,
    insert_condition: Column | bool = True,
) -> None:
    """Upsert source rows, keeping the row with the lowest `order_by` value for each key.

    Ties keep the existing row. The result is otherwise independent of arrival order and batching.
    `source_df` and `source_buckets` come from `assign_buckets`. New keys are appended if they meet
    `insert_condition`, and a bucket is only rewritten if one of its rows is updated.
    """
    keys = list(target.table.grain)
    existing_value = F.col("rival")
    existing_df = target.read_slices(source_buckets).join(source_df, keys, "left_semi")
    joined_df = source_df.join(
        existing_df.select(*keys, F.col(order_by).alias("rival")), keys, "left"
    )
    upserts_df = joined_df.filter(
        F.coalesce(F.col(order_by) < existing_value, F.lit(insert_condition))
    ).select(
        *target.table.columns,
        F.when(existing_value.isNull(), INSERTED).otherwise(UPDATED).alias(ACTION),
    )
    updated_buckets_metric = F.collect_set(
        F.when(F.col(ACTION) == UPDATED, F.col("slice"))
    )
    upserts_df, updated_buckets = materialize_with_metrics(
        upserts_df, "winners", updated_buckets_metric
    )
    unchanged_df = target.read_slices(updated_buckets).join(
        upserts_df, keys, "left_anti"
    )
    merged_df = with_action(unchanged_df, KEPT).unionByName(upserts_df)
    target.replace_slices(merged_df.hint("rebalance", "slice"), updated_buckets)


def _read_parquet_stream(
    spark: SparkSession, folder: str, ddl: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)

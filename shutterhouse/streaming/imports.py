"""Streaming ingestion of the file feed and tag lists."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.operators.keys import assign_sparse_keys
from shutterhouse.operators.merge import first_per_key
from shutterhouse.plans.ingest import merges, validation
from shutterhouse.plans.ingest.merges import URL
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.collections import TAG
from shutterhouse.schemas.feeds import QUARANTINE
from shutterhouse.schemas.operational import TAG_LINKS, TAGS
from shutterhouse.schemas.table import Table, unique
from shutterhouse.sources.store import Store
from shutterhouse.streaming.batches import (
    NUM_BUCKETS,
    apply_batches,
    assign_buckets,
    upsert_min_by_key,
    filter_to_batch_keys,
)
from shutterhouse.workspace import materialize

NEW_FILES = Table(
    "new_mediafiles",
    {
        URL: "string",
        "line_no": "bigint",
        "user_email": "string",
        "is_favorite": "boolean",
        "trashed_datetime": "timestamp",
        "uploaded_datetime": "timestamp",
        "slice": "int",
    },
    nullable=("trashed_datetime",),
    unique=(unique(URL),),
    partition_by="slice",
)

NEW_TAG_LINKS = Table(
    "new_tag_links",
    {
        "mediafile_id": "bigint",
        "tag_id": "bigint",
        "tag_name": "string",
        "user_id": "bigint",
        "first_delivery": "date",
        "slice": "int",
    },
    unique=(unique("mediafile_id", "tag_id"),),
    partition_by="slice",
)


def import_files(
    feed_df: DataFrame,
    mediafiles_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    slices: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Write the first valid row for each URL not in `mediafiles_df` to `new_mediafiles`.

    The first row is the one with the lowest `line_no`, even if it arrives last. Invalid rows are
    quarantined and excluded from deduplication. The stored tables are the stream's only state, so
    duplicates are detected however late they arrive.
    """

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        validation_result = validation.split_by_validation_error(batch_df)

        def upsert_new_files() -> None:
            valid_df = validation_result.accepted.drop("user_name", "delivery_date")
            deduplicated_df, buckets = assign_buckets(
                first_per_key(valid_df, [URL], "line_no"), [URL], slices
            )
            existing_urls_df = mediafiles_df.select(URL).join(
                deduplicated_df, URL, "left_semi"
            )
            upsert_min_by_key(
                batch_store[NEW_FILES],
                deduplicated_df.join(existing_urls_df, URL, "left_anti"),
                buckets,
                "line_no",
            )

        return {
            QUARANTINE: lambda: batch_store[QUARANTINE].append(
                validation_result.rejected
            ),
            NEW_FILES: upsert_new_files,
        }

    return apply_batches(
        validation.convert_mediafile_feed(feed_df),
        store,
        "files",
        plan_batch,
        trigger_interval,
    )


def import_tag_links(
    feed_df: DataFrame,
    mediafiles_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    slices: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Insert new tags and links from incoming lists into the tag tables in `store`.

    Each new link is also recorded in `new_tag_links` with its earliest delivery date, regardless
    of the order in which deliveries arrive.
    """
    link_keys = ["mediafile_id", "tag_id"]

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        list_entries_df = (
            merges.resolve_list_names(batch_df, mediafiles_df, [TAG])
            .groupBy("mediafile_id", "user_id", "kind", "name")
            .agg(F.min("delivery_date").alias("first_delivery"))
        )
        list_entries_df = materialize(list_entries_df, "listed")
        id_watermarks = merges.get_stored_id_watermarks(batch_store)

        def insert_tags() -> None:
            existing_tags_df = filter_to_batch_keys(
                list_entries_df, batch_store.read(TAGS), ["user_id", "name"]
            )
            now = datetime.now(timezone.utc)
            batch_store[TAGS].append(
                merges.ingest_collections(
                    TAG, existing_tags_df, list_entries_df, now, id_watermarks[TAGS]
                )
            )

        @cache
        def resolve_links() -> tuple[DataFrame, list[int]]:
            existing_links_df = filter_to_batch_keys(
                list_entries_df, batch_store.read(TAG_LINKS), ["mediafile_id"]
            )
            links_df = merges.resolve_list_links(
                TAG, list_entries_df, batch_store.read(TAGS)
            ).join(existing_links_df, link_keys, "left")
            return assign_buckets(
                links_df.withColumnRenamed("name", "tag_name"), link_keys, slices
            )

        def upsert_new_links() -> None:
            upsert_min_by_key(
                batch_store[NEW_TAG_LINKS],
                *resolve_links(),
                "first_delivery",
                F.isnull("id"),
            )

        def insert_links() -> None:
            links_df, _ = resolve_links()
            new_links_df = links_df.filter("id IS NULL").select(*link_keys)
            batch_store[TAG_LINKS].append(
                assign_sparse_keys(new_links_df, link_keys, id_watermarks[TAG_LINKS])
            )

        return {
            TAGS: insert_tags,
            NEW_TAG_LINKS: upsert_new_links,
            TAG_LINKS: insert_links,
        }

    return apply_batches(
        feed_df.drop("album_names"), store, "tag-links", plan_batch, trigger_interval
    )

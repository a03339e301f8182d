"""Streaming join of album lists to their files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.plans.ingest.merges import URL, parse_lists
from shutterhouse.plans.ingest.validation import valid_mediafile_rows
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.collections import ALBUM
from shutterhouse.schemas.table import Table
from shutterhouse.sources.store import Store
from shutterhouse.streaming.batches import apply_batches, filter_to_batch_keys
from shutterhouse.workspace import materialize

# Join state: rows that can still match. `value` is a list row's album name or a file row's email.
PENDING_ROWS = Table(
    "waiting_rows",
    {"is_list": "boolean", URL: "string", "value": "string", "delivery_date": "date"},
    partition_by="delivery_date",
)

LIST_MATCHES = Table(
    "list_matches",
    {
        URL: "string",
        "album_name": "string",
        "user_email": "string",
        "list_delivery": "date",
        "file_delivery": "date",
    },
)


def match_lists_to_files(
    lists_df: DataFrame,
    files_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    max_days_apart: int = 1,
) -> StreamingQuery:
    """Join album list entries on URL to valid file rows delivered within `max_days_apart` days.

    Each match is appended to `list_matches` once. Each stream must arrive in delivery date order,
    but either may be ahead: rows are buffered until the slower stream passes their join window.

    State is kept in a table because a stream-stream join sends all rows for a URL to one task,
    whereas a batch join can split a skewed URL across tasks.
    """
    albums_df = parse_lists(lists_df.dropna(subset=[URL]), [ALBUM])
    owners_df = valid_mediafile_rows(files_df)
    combined_df = albums_df.selectExpr(
        "true AS is_list", URL, "name AS value", "delivery_date"
    ).union(owners_df.selectExpr("false", URL, "user_email", "delivery_date"))

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        pending_df = batch_store.read(PENDING_ROWS)
        existing_df = materialize(
            filter_to_batch_keys(batch_df, pending_df, [URL]), "earlier"
        )
        new_df = materialize(
            batch_df.distinct().join(existing_df, batch_df.columns, "left_anti"), "new"
        )
        candidates_df = _join_on_url(new_df, existing_df.union(new_df)).union(
            _join_on_url(existing_df, new_df)
        )
        matches_df = candidates_df.filter(
            F.abs(F.datediff("list_delivery", "file_delivery")) <= max_days_apart
        )
        expired_dates = _find_expired_dates(
            pending_df.union(new_df), timedelta(days=max_days_apart)
        )
        # Commit matches first, so a replayed batch still sees the pending rows unchanged.
        return {
            LIST_MATCHES: lambda: batch_store[LIST_MATCHES].append(matches_df),
            PENDING_ROWS: lambda: batch_store[PENDING_ROWS].replace_slices(
                new_df, expired_dates
            ),
        }

    return apply_batches(combined_df, store, "matches", plan_batch, trigger_interval)


def _join_on_url(list_side_df: DataFrame, file_side_df: DataFrame) -> DataFrame:
    albums_df = list_side_df.filter("is_list").toDF(
        "_", URL, "album_name", "list_delivery"
    )
    owners_df = file_side_df.filter("NOT is_list").toDF(
        "_", URL, "user_email", "file_delivery"
    )
    return albums_df.join(owners_df, URL).select(*LIST_MATCHES.columns)


def _find_expired_dates(df: DataFrame, join_window: timedelta) -> list[date]:
    """Return the delivery dates that can no longer be matched by either stream."""
    deliveries = df.select("is_list", "delivery_date").distinct().collect()
    latest_by_stream = dict(sorted(deliveries))
    if len(latest_by_stream) < 2:
        return []
    return [
        day
        for _, day in deliveries
        if day + join_window < min(latest_by_stream.values())
    ]

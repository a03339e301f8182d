"""Buffer list, pair and preference rows that arrive before the file or user they reference."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.plans.ingest.merges import URL
from shutterhouse.schemas.feeds import (
    LIST_FEED,
    PAIR_FEED,
    PREFERENCE_FEED,
    PREFERENCE_FIELDS,
)
from shutterhouse.schemas.operational import MEDIAFILES, USERS
from shutterhouse.schemas.table import Table
from shutterhouse.sources.quarantine import to_quarantine_rows
from shutterhouse.sources.store import Store

PENDING_TABLES = {
    LIST_FEED: Table("waiting_lists", LIST_FEED.columns, LIST_FEED.nullable),
    PAIR_FEED: Table("waiting_pairs", PAIR_FEED.columns),
    PREFERENCE_FEED: Table(
        "waiting_preferences",
        {"line_no": "bigint", **PREFERENCE_FIELDS, "delivery_date": "date"},
    ),
}

# Maps each feed to (parent table, parent key column, foreign key columns).
_REFERENCES = {
    LIST_FEED: (MEDIAFILES, URL, [URL]),
    PAIR_FEED: (MEDIAFILES, URL, [f"{URL}_1", f"{URL}_2"]),
    PREFERENCE_FEED: (USERS, "email", ["user_email"]),
}


def with_pending_rows(
    store: Store,
    valid_feeds: Mapping[Table, DataFrame],
    delivery_date: date,
    cutoff_date: date,
) -> tuple[dict[Table, DataFrame], list[DataFrame]]:
    """Union each feed's valid rows with pending rows delivered on or after `cutoff_date`.

    Returns the combined feeds, and quarantine rows for the pending rows that have expired.
    """
    candidates, expired_dfs = dict(valid_feeds), []
    for feed, table in PENDING_TABLES.items():
        pending_df = store.read(table)
        within_retention = F.col("delivery_date") >= cutoff_date
        incoming_df = (
            valid_feeds[feed]
            .withColumn("delivery_date", F.lit(delivery_date))
            .select(*table.columns)
        )
        candidates[feed] = incoming_df.union(pending_df.filter(within_retention))
        expired_dfs.append(
            to_quarantine_rows(
                pending_df.filter(~within_retention), feed, "never_matched"
            )
        )
    return candidates, expired_dfs


def save_unmatched_rows(store: Store, candidates: Mapping[Table, DataFrame]) -> None:
    """Overwrite the pending tables with the candidate rows whose file or user is still missing."""
    store.replace_all(
        {
            table: _find_unmatched_rows(store, candidates[feed], *_REFERENCES[feed])
            for feed, table in PENDING_TABLES.items()
            if not store[table].is_done()
        }
    )


def _find_unmatched_rows(
    store: Store, df: DataFrame, parent: Table, parent_key: str, foreign_keys: list[str]
) -> DataFrame:
    for column in foreign_keys:
        lookup_df = store.read(parent).selectExpr(
            f"{parent_key} AS {column}", f"id AS {column}_match"
        )
        df = df.join(lookup_df, column, "left")
    return df.filter(" OR ".join(f"{column}_match IS NULL" for column in foreign_keys))

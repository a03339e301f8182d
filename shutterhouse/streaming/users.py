"""Streaming updates to the user dimension and the preference change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shutterhouse.functions.logic import any_of
from shutterhouse.operators.merge import incoming, latest_per_key, stored, upsert
from shutterhouse.plans.steps import Steps
from shutterhouse.schemas.operational import PREFERENCE_FLAGS
from shutterhouse.schemas.table import Table
from shutterhouse.schemas.warehouse import DIM_USER
from shutterhouse.sources.extracts import EXTRACT_DATE
from shutterhouse.sources.store import Store
from shutterhouse.streaming.batches import (
    NUM_BUCKETS,
    apply_batches,
    assign_buckets,
    filter_to_batch_keys,
)

LIVE_DIM_USER = Table(
    "live_dim_user",
    {**DIM_USER.columns, "first_seen": "date", "last_seen": "date", "slice": "int"},
    partition_by="slice",
)

_PREVIOUS_FLAG_COLUMNS = {
    "is_dark_theme": "was_dark_theme",
    "is_ai_allowed": "was_ai_allowed",
}

PREFERENCE_EVENTS = Table(
    "preference_events",
    {"user_id": "bigint", "changed_on": "date", "version_no": "int"}
    | dict.fromkeys(
        [*_PREVIOUS_FLAG_COLUMNS, *_PREVIOUS_FLAG_COLUMNS.values()], "boolean"
    ),
    nullable=tuple(_PREVIOUS_FLAG_COLUMNS.values()),
)


def maintain_dim_user(
    extracts_df: DataFrame,
    store: Store,
    every: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Upsert a stream of user extracts into `live_dim_user`, regardless of arrival order.

    Each micro-batch reads and rewrites only the partitions that contain its users.
    """

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        dim_table, (bucketed_df, buckets) = batch_store[LIVE_DIM_USER], assign_buckets(
            batch_df, ["id"], num_buckets
        )
        merged_df = merge_users(
            dim_table.read_slices(buckets), bucketed_df, dim_table.highest()
        )
        return {LIVE_DIM_USER: lambda: dim_table.replace_slices(merged_df, buckets)}

    return apply_batches(extracts_df, store, "users", plan_batch, every)


def merge_users(dim_df: DataFrame, extracts_df: DataFrame, max_id: int) -> DataFrame:
    """Upsert user extracts into the dimension without overwriting newer values with older ones."""
    attribute_cols = ["email", "display_name", "slice"]
    latest_df = extracts_df.groupBy(F.col("id").alias("user_id")).agg(
        *(F.max_by(name, EXTRACT_DATE).alias(name) for name in attribute_cols),
        F.min(EXTRACT_DATE).alias("first_seen"),
        F.max(EXTRACT_DATE).alias("last_seen"),
    )
    is_newer = incoming("last_seen") > stored("last_seen")
    update_exprs = {
        name: F.when(is_newer, incoming(name)).otherwise(stored(name))
        for name in [*attribute_cols, "last_seen"]
    }
    update_exprs["first_seen"] = F.least(stored("first_seen"), incoming("first_seen"))
    return upsert(dim_df, latest_df, ["user_id"], update_exprs, ids_above=max_id)


def track_preferences(
    extracts_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each change in a user's flags to `preference_events`.

    Extracts must arrive in chronological order. A user's latest event holds their current flags,
    so the table itself serves as the streaming state.
    """

    def plan_batch(batch_store: Store, batch_df: DataFrame) -> Steps:
        events_table = batch_store[PREFERENCE_EVENTS]
        return {
            PREFERENCE_EVENTS: lambda: events_table.append(
                detect_preference_changes(events_table.read(), batch_df)
            )
        }

    return apply_batches(extracts_df, store, "preferences", plan_batch, every)


def detect_preference_changes(
    events_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Return new change events by comparing preference extracts with the stored `events_df`."""
    latest_df = latest_per_key(
        filter_to_batch_keys(extracts_df, events_df, ["user_id"]),
        ["user_id"],
        "changed_on",
    )
    latest_df = latest_df.select(
        "user_id", F.struct("changed_on", "version_no", *PREFERENCE_FLAGS).alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy(EXTRACT_DATE)
    previous_flags = {
        prev_flag: F.coalesce(F.lag(flag).over(user_window), F.col(f"last.{flag}"))
        for flag, prev_flag in _PREVIOUS_FLAG_COLUMNS.items()
    }
    version_no = F.coalesce("last.version_no", F.lit(0)) + F.row_number().over(
        user_window
    )
    return (
        extracts_df.join(latest_df, "user_id", "left")
        .filter(
            F.col("last").isNull() | (F.col(EXTRACT_DATE) > F.col("last.changed_on"))
        )
        .withColumns(previous_flags)
        .filter(
            any_of(
                ~F.col(flag).eqNullSafe(F.col(prev_flag))
                for flag, prev_flag in _PREVIOUS_FLAG_COLUMNS.items()
            )
        )
        .withColumns({"changed_on": F.col(EXTRACT_DATE), "version_no": version_no})
        .select(*PREFERENCE_EVENTS.columns)
    )

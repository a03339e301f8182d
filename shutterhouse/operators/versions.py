"""Operators for Type 2 slowly changing dimensions (SCD2).

A version is valid from `start_date` (inclusive) to `end_date` (exclusive, null while current).
Like the merge operators, the SCD2 merges return the target with an `action` on every row. Closed
versions pass through unchanged, so callers can pass just the current ones with `max_existing_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.functions.logic import any_of
from shutterhouse.operators.changes import ACTION, CLOSED, INSERTED, KEPT, with_action
from shutterhouse.operators.merge import (
    INCOMING,
    STORED,
    incoming,
    inserted_values,
    join_target_and_source,
    stored,
    with_new_ids,
)
from shutterhouse.operators.snapshots import explode_deltas

_VALIDITY_COLUMNS = ("start_date", "end_date", "is_current")


def merge_scd2_attributes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    as_of: date,
    max_existing_id: int | None = None,
) -> DataFrame:
    """Insert a new version for each key that is new or whose `tracked_columns` have changed.

    The comparison is null-safe. Keys missing from the source stay current.
    """
    has_changed = any_of(
        ~stored(name).eqNullSafe(incoming(name)) for name in tracked_columns
    )
    return _apply_scd2_changes(
        target,
        source,
        keys,
        F.col(INCOMING).isNotNull() & has_changed,
        as_of,
        max_existing_id,
    )


def merge_scd2_membership(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    as_of: date,
    max_existing_id: int | None = None,
) -> DataFrame:
    """Close versions for keys missing from the source and open them for new or re-added keys."""
    return _apply_scd2_changes(
        target, source, keys, F.col(INCOMING).isNull(), as_of, max_existing_id
    )


def is_valid_on(day: Column) -> Column:
    """Return a predicate that is true for versions valid on `day`."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (day < F.col("end_date"))
    )


def compute_membership_deltas(
    versions: DataFrame, group_key: str, member_key: str, measure: str
) -> DataFrame:
    """Return a `measure` of +1 or -1 for each `day` on which a member enters or leaves a group.

    A member belongs to a group while any of its versions is valid. Running sums of these deltas
    give exact daily distinct counts, at a cost that does not grow with the number of days.
    """
    boundaries = explode_deltas(
        (F.col("start_date"), {"step": 1}), (F.col("end_date"), {"step": -1})
    )
    version_deltas = (
        versions.select(group_key, member_key, boundaries)
        .dropna(subset=["day"])
        .groupBy(group_key, member_key, "day")
        .agg(F.sum("step").alias("step"))
    )
    valid_count = F.sum("step").over(
        Window.partitionBy(group_key, member_key).orderBy("day")
    )
    member_delta = (valid_count > 0).cast("int") - (
        valid_count - F.col("step") > 0
    ).cast("int")
    return version_deltas.select(group_key, "day", member_delta.alias(measure))


def _apply_scd2_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    should_close: Column,
    as_of: date,
    max_existing_id: int | None,
) -> DataFrame:
    """Close current versions matching `should_close`, then open one per source row without one."""
    target = target.drop(ACTION)
    attribute_columns = target.drop(*keys, *_VALIDITY_COLUMNS).columns
    has_version = F.col(STORED).isNotNull()
    should_insert = F.col(INCOMING).isNotNull() & (~has_version | should_close)
    new_values = inserted_values(target, source, keys)

    def build_version(
        values: list[Column], start: Column, end: Column, action: Column
    ) -> Column:
        fields = [*values, start, end, end.isNull(), action]
        names = [*attribute_columns, *_VALIDITY_COLUMNS, ACTION]
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    existing_version = build_version(
        [stored(name) for name in attribute_columns],
        stored("start_date"),
        F.when(should_close, F.lit(as_of)),
        F.when(has_version & should_close, CLOSED).when(has_version, KEPT),
    )
    new_version = build_version(
        [new_values[name] for name in attribute_columns],
        F.lit(as_of),
        F.lit(None).cast("date"),
        F.when(should_insert, INSERTED),
    )
    merged = (
        join_target_and_source(
            target.filter("is_current").drop("end_date", "is_current"), source, keys
        )
        .select(*keys, F.array(existing_version, new_version).alias("versions"))
        .select(*keys, F.inline("versions"))
        .filter(F.col(ACTION).isNotNull())
    )
    merged = with_new_ids(merged, target, source, keys, max_existing_id)
    return with_action(target.filter("NOT is_current"), KEPT).unionByName(merged)

"""Change data capture from successive full snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.operators.calendar import with_adjacent_dates


def build_change_log(
    snapshots: DataFrame, key: str, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Compare each snapshot with the previous one and return one row per change.

    `change_type` is 'insert', 'update' or 'delete', recorded under the later date. Updates list
    their `changed_columns`, using null-safe comparison. `dates` must include every snapshot date,
    even those with no rows.

    All snapshots are compared in one shuffle, in which a key has at most one row per date.
    """
    window = Window.partitionBy(key).orderBy(date_column)
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in snapshots.drop(key, date_column).columns
    ]
    compared = with_adjacent_dates(snapshots, date_column, dates).select(
        key,
        date_column,
        "previous_date",
        "next_date",
        F.lag(date_column)
        .over(window)
        .eqNullSafe(F.col("previous_date"))
        .alias("was_there"),
        F.lead(date_column).over(window).eqNullSafe(F.col("next_date")).alias("stays"),
        F.concat_ws(",", *column_diffs).alias("differing"),
    )

    def build_event(
        event_date_column: str, change_type: Column, changed_columns: Column
    ) -> Column:
        return F.struct(
            F.col(event_date_column).alias(date_column),
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )

    is_update = (
        F.col("was_there")
        & F.col("previous_date").isNotNull()
        & (F.col("differing") != "")
    )
    upsert_event = build_event(
        date_column,
        F.when(~F.col("was_there"), "insert").when(is_update, "update"),
        F.when(is_update, F.col("differing")),
    )
    delete_event = build_event(
        "next_date", F.when(~F.col("stays"), "delete"), F.lit(None).cast("string")
    )
    return (
        compared.select(key, F.inline(F.array(upsert_event, delete_event)))
        .filter(F.col("change_type").isNotNull())
        .select(date_column, key, "change_type", "changed_columns")
    )

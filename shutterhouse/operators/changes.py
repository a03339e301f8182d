"""Helpers for the `action` column, which records how a merge operator affected each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "action"

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
CLOSED = "closed"
FLAGGED = "flagged"

# Actions that modify an existing row.
MODIFYING_ACTIONS = (UPDATED, CLOSED, FLAGGED)


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add the `action` column, unless an earlier operator in the same load already added it."""
    return df if ACTION in df.columns else df.withColumn(ACTION, F.lit(action))


def filter_changed_rows(df: DataFrame) -> DataFrame:
    """Return only the rows that a load inserted or modified."""
    return df.filter(F.col(ACTION) != KEPT)


def load_metrics() -> list[Column]:
    """Return aggregates that count a load's rows by action, for `agg` or `observe`."""
    return [
        F.expr(f"count_if({ACTION} = '{name}') AS {name}")
        for name in (INSERTED, *MODIFYING_ACTIONS)
    ]

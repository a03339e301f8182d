"""Separate valid from invalid feed rows and quarantine the invalid ones with a reason."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.errors import ConstraintError
from shutterhouse.frames import union_all
from shutterhouse.functions.text import as_json
from shutterhouse.schemas.feeds import QUARANTINE
from shutterhouse.schemas.table import Table
from shutterhouse.sources.store import Store


@dataclass(frozen=True)
class ValidationResult:
    """The feed rows that passed validation, and quarantine rows for those that failed."""

    accepted: DataFrame
    rejected: DataFrame


def to_quarantine_rows(
    df: DataFrame, feed: Table, reason: Column | str, record: Column | None = None
) -> DataFrame:
    """Convert rows to the quarantine schema. `record` defaults to all columns as JSON."""
    return df.select(
        F.lit(feed.name).alias("feed"),
        F.lit(reason).alias("reason"),
        (as_json(*df.columns) if record is None else record).alias("record"),
        F.current_timestamp().alias("set_aside_at"),
    )


def quarantine_rows(
    store: Store, rejected_dfs: Iterable[DataFrame], strict: bool = False
) -> None:
    """Quarantine rejected rows idempotently. In strict mode, raise on the first one instead.

    A named run skips the write if it has already committed it. Otherwise rows already in quarantine
    are excluded. CSV records include their file and line number, so identical lines stay distinct.
    """
    rejected_df = union_all(rejected_dfs)
    if strict:
        invalid_row = rejected_df.first()
        if invalid_row is not None:
            raise ConstraintError(
                f"{invalid_row.feed}: {invalid_row.reason}: {invalid_row.record}"
            )
    elif not store[QUARANTINE].is_done():
        if store.run is None:
            rejected_df = rejected_df.join(
                store.read(QUARANTINE), ["feed", "reason", "record"], "left_anti"
            )
        store[QUARANTINE].append(rejected_df)

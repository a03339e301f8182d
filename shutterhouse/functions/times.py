"""Timestamp and UTC date helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Accepted timestamp format: a date with optional time, fractional seconds and UTC offset.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:0\d|1[0-5])(?::[0-5]\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid.

    The format is validated first because Spark's cast also accepts partial dates, such as a year.
    """
    trimmed = F.trim(text)
    suffix = (
        F.when(trimmed.rlike(rf"\A{_DATE}[ T]{_TIME_OF_DAY}\z"), "Z")
        .when(trimmed.rlike(rf"\A{_DATE}[ T]{_TIME_OF_DAY}{_ZONE}\z"), "")
        .when(trimmed.rlike(rf"\A{_DATE}\z"), "T00:00:00Z")
    )
    return F.concat(trimmed, suffix).try_cast("timestamp_ltz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp; midnight counts as the start of the new day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_by_end_of_day(day: date, timestamp: Column) -> Column:
    """Check whether a timestamp falls on or before `day` in UTC. Supports predicate pushdown."""
    return timestamp < timestamp_literal(
        datetime.combine(day + timedelta(days=1), time.min)
    )


def is_active_on(day: date) -> Column:
    """Check whether a file was still active (not trashed) at the end of `day`."""
    trashed_at = F.col("trashed_datetime")
    return trashed_at.isNull() | ~is_by_end_of_day(day, trashed_at)


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Generate a `grain` and `period_start` row for each calendar period that contains `day`.

    A grain is 'day', 'week' (starting Monday), 'month', 'quarter' or 'year'.
    """
    period_starts = {
        grain: day if grain == "day" else F.trunc(day, grain) for grain in grains
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*periods))

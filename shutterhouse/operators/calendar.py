"""Generate date ranges, find a fact table's pending dates, and look up date keys.

The date dimension has one row per day regardless of data volume, so it is safe to broadcast it
and to collect a range of it to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.errors import CalendarGapError
from shutterhouse.frames import create_local_df

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DaySpan:
    """An inclusive range of dates, empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def covering(cls, dates: Sequence[date]) -> DaySpan:
        """Return the smallest range containing all `dates`, or an empty range if there are none."""
        return (
            cls(min(dates), max(dates))
            if dates
            else cls(date(1970, 1, 2), date(1970, 1, 1))
        )

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def holds(self, day: Column) -> Column:
        """Return a condition that is true when `day` is within the range."""
        return day.between(self.first, self.last)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one `full_date` row per day."""
        day = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return spark.range(0, len(self), numPartitions=1).select(day.alias("full_date"))


def pending_dates(
    last_date_key: int, dim_date: DataFrame, as_of: date, epoch: date
) -> DaySpan:
    """Return the dates after a fact table's last loaded date, or after `epoch`, through `as_of`.

    Date keys increase with the date, so `last_date_key` is the table's maximum, or 0 if it is empty.
    """
    if not last_date_key:
        return DaySpan(epoch + ONE_DAY, as_of)
    last_loaded = (
        dim_date.filter(F.col("id") == last_date_key).select("full_date").collect()
    )
    if not last_loaded:
        raise CalendarGapError(
            f"The calendar lacks the key {last_date_key}, which a fact holds."
        )
    return DaySpan(last_loaded[0].full_date + ONE_DAY, as_of)


def get_date_keys(dim_date: DataFrame, date_range: DaySpan) -> dict[date, int]:
    """Return the key of each date in `date_range` that exists in the date dimension."""
    return dict(
        dim_date.filter(date_range.holds(F.col("full_date")))
        .select("full_date", "id")
        .collect()
    )


def get_date_key(dim_date: DataFrame, day: date) -> int:
    """Return the date key for `day`, raising `CalendarGapError` if it is missing."""
    keys = get_date_keys(dim_date, DaySpan(day, day))
    if day not in keys:
        raise CalendarGapError(
            f"The calendar lacks {day}; extend it before loading this fact."
        )
    return keys[day]


def with_date_key(df: DataFrame, dim_date: DataFrame, date_range: DaySpan) -> DataFrame:
    """Add the `date_key` for each `full_date`. Dates not in `dim_date` are logged and skipped."""
    date_keys = get_date_keys(dim_date, date_range)
    for day in date_range:
        if day not in date_keys:
            log.warning("The calendar lacks %s, so that day is skipped.", day)
    calendar = dim_date.filter(date_range.holds(F.col("full_date")))
    return df.join(
        F.broadcast(calendar.select("full_date", F.col("id").alias("date_key"))),
        "full_date",
    )


def with_full_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the `full_date` for each row's `date_key`."""
    calendar = dim_date.select(F.col("id").alias("date_key"), "full_date")
    return fact.join(F.broadcast(calendar), "date_key")


def with_adjacent_dates(df: DataFrame, column: str, dates: Sequence[date]) -> DataFrame:
    """Add the `previous_date` and `next_date` of each row's date within the sorted `dates`."""
    adjacent_dates = list(zip(dates, [None, *dates], [*dates[1:], None]))
    ddl = f"{column} date, previous_date date, next_date date"
    return df.join(
        F.broadcast(create_local_df(df.sparkSession, adjacent_dates, ddl)), column
    )

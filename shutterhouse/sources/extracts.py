"""Read feed deliveries and dated full extracts, stored as one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import union_all
from shutterhouse.schemas.table import Table

EXTRACT_DATE = "extract_date"

# The date assigned to the latest extract when the archive is empty.
_PLACEHOLDER_EXTRACT_DATE = date(1970, 1, 1)


def dataset_path(data_dir: str, table: Table) -> str:
    """Return a table's path under `data_dir`: a file or an optionally partitioned directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read all deliveries of a feed."""
    df = spark.read.schema(feed.ddl).parquet(dataset_path(data_dir, feed))
    return df.select(*feed.columns)


def distinct_dates(dfs: Iterable[DataFrame], column: str) -> list[date]:
    """Collect the distinct dates in a column, oldest first; at most one value per calendar day."""
    dates_df = union_all(df.select(column) for df in dfs).distinct()
    return sorted(day for (day,) in dates_df.collect())


@dataclass(frozen=True)
class Extract:
    """A snapshot of operational tables on one date."""

    date: date
    tables: Mapping[Table, DataFrame]

    def __getitem__(self, table: Table) -> DataFrame:
        return self.tables[table]


class ExtractArchive:
    """All extracts of a set of operational tables, iterated oldest first.

    A date is included if any table has rows for it; the others are treated as empty on that date.
    """

    def __init__(self, histories: Mapping[Table, DataFrame]) -> None:
        self.histories = histories
        self.spark = next(iter(histories.values())).sparkSession

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, *tables: Table) -> ExtractArchive:
        """Open the extracts of `tables` in `data_dir` using their declared schemas."""

        def read_history(table: Table) -> DataFrame:
            reader = spark.read.schema(f"{table.ddl}, {EXTRACT_DATE} date")
            return reader.parquet(dataset_path(data_dir, table))

        return cls({table: read_history(table) for table in tables})

    def __iter__(self) -> Iterator[Extract]:
        return (self.on(extract_date) for extract_date in self.dates)

    @cached_property
    def dates(self) -> list[date]:
        """The extract dates, oldest first."""
        return distinct_dates(self.histories.values(), EXTRACT_DATE)

    def on(self, extract_date: date) -> Extract:
        """Return the extract for a date. Filtering on a literal lets scans prune other dates."""
        date_filter = F.col(EXTRACT_DATE) == extract_date
        tables = self.histories.items()
        return Extract(
            extract_date,
            {table: df.filter(date_filter).drop(EXTRACT_DATE) for table, df in tables},
        )

    def latest(self) -> Extract:
        """Return the latest extract, or an empty one if the archive is empty."""
        return self.on(max(self.dates, default=_PLACEHOLDER_EXTRACT_DATE))


def read_latest_extract(spark: SparkSession, data_dir: str, *tables: Table) -> Extract:
    """Return the latest extract of `tables` in `data_dir`."""
    return ExtractArchive.open(spark, data_dir, *tables).latest()

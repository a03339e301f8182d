"""A synthetic media library, as tables and CSV feeds, small enough to verify results by hand."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shutterhouse.schemas import feeds, operational
from shutterhouse.schemas.table import Table
from shutterhouse.sources.csv_feeds import feed_path
from tests.helpers import day, make_table_df, utc

EPOCH, SECOND, THIRD, FOURTH, FIFTH = (
    day(f"2024-01-0{number}") for number in range(1, 6)
)
_TIMES = (utc("2024-01-01"),) * 3

# A normal file, one trashed at midnight, one uploaded at midnight, one trashed before its upload.
FILES = [
    (1, 1, "u/1", True, None, utc("2024-01-02 10:00:00")),
    (2, 1, "u/2", False, utc("2024-01-04 00:00:00"), utc("2024-01-02 23:59:59")),
    (3, 1, "u/3", True, utc("2024-01-03 12:00:00"), utc("2024-01-03 00:00:00")),
    (4, 2, "u/4", False, utc("2024-01-02 08:00:00"), utc("2024-01-04 08:00:00")),
]

ROWS = {
    operational.USERS: [
        (1, "a@x.test", "Ann"),
        (2, "b@x.test", "Bo"),
        (3, "c@x.test", "Cy"),
    ],
    operational.MEDIAFILES: FILES,
    operational.ALBUMS: [
        (1, 1, "Trip", *_TIMES),
        (2, 2, "Trip", *_TIMES),
        (3, 3, "New", *_TIMES),
    ],
    operational.TAGS: [(1, 1, "sea", *_TIMES)],
    operational.ALBUM_LINKS: [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2)],
    operational.TAG_LINKS: [(1, 1, 1), (2, 2, 1), (3, 3, 1)],
    operational.DUPLICATES: [(1, 1, 4)],
    operational.PREFERENCES: [(1, 1, True, False)],
}

FEED_TEXTS = {
    feeds.MEDIAFILE_FEED: """name,email,url,favourite,trashed,uploaded
Ann,a@x.test,u/1,on,,2024-01-02 01:00:00+03
Annie,a@x.test,u/1,off,,2024-01-03
Bo,b@x.test,u/2," T ","",2024-01-02
Cy,c@x.test,u/3,maybe,,2024-01-02
short,row
""",
    feeds.LIST_FEED: """url,albums,tags
u/1,"Trip, trip"," a, ,b,,a "
u/2,Trip,
u/3,Unknown,
,Lost,
""",
    feeds.PAIR_FEED: """first,second
u/1,u/2
u/2,u/1
u/1,u/1
u/1,u/9
""",
    feeds.PREFERENCE_FEED: """b@x.test,true,true
"a@x.test",no,yes
a@x.test,yes,no
b@x.test,,true
z@x.test,true,true
""",
}


def source(
    spark: SparkSession, overrides: dict[Table, list[tuple]] | None = None
) -> dict[Table, DataFrame]:
    """Return the eight operational tables, replacing the rows of any table in `overrides`."""
    return {
        table: make_table_df(spark, table, rows)
        for table, rows in (ROWS | (overrides or {})).items()
    }


def write_feeds(feed_dir: Path) -> str:
    """Write the four feeds as CSV files to a new directory and return its path."""
    feed_dir.mkdir()
    for feed, content in FEED_TEXTS.items():
        Path(feed_path(str(feed_dir), feed)).write_text(content)
    return str(feed_dir)

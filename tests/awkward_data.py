"""Generate a small dataset with a high rate of edge cases and invalid data.

All names, addresses and malformed values are synthetic. Values are drawn from small pools, so keys
collide, rows disappear and reappear, foreign keys are orphaned and some extracts lack whole tables.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import combinations, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shutterhouse.schemas import feeds, operational
from shutterhouse.schemas.table import Table
from shutterhouse.sources.extracts import EXTRACT_DATE, dataset_path
from tests.helpers import day, utc

EXTRACT_DATES = (
    day("2020-01-01"),
    day("2020-01-30"),
    day("2020-02-02"),
    day("2020-02-09"),
)
DELIVERY_DATES = (day("2020-02-10"), day("2020-02-11"), day("2020-02-14"))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_EMAILS = [
    "",
    "A@x.test",
    "a@x.test ",
    'q"t,c@x.test',
    *(f"{c}@x.test" for c in "abcdefghijkl"),
]
_URLS = [
    "",
    "U/1",
    " u/2 ",
    'u/"a",\nb',
    "#u\\",
    *(f"u/{number}" for number in range(70)),
]
_NAMES = [
    "trip",
    "Trip",
    "\ttrip",
    "café",
    "cafe\u0301",
    "cafe",
    "a,b",
    " sea",
    "",
    "\U0001f30a",
]
_FLAGS = ["t", " OFF ", "yes", "0", "tru", "N"] * 4 + [None, "", "o", "true\n"]
_TIMES = [
    "2020-02-09",
    "2020-02-09 00:00:00",
    "2020-02-09T03:00:00+03",
    " 2020-02-14 23:59:59.999999 ",
    "2020-02-14 16:00:00-08:00",
    "2019-12-31T23:30:00.5Z",
    "1500-03-01 12:00:00",
]
_BAD_TIMES = [None, "", " ", "2020", "2020-02-30", "2020-02-09 24:00:00", "2020-02-09Z"]


def write_data_folder(
    data_dir: Path,
    seed: int,
    extract_dates: Sequence[date] = EXTRACT_DATES,
    delivery_dates: Sequence[date] = DELIVERY_DATES,
) -> str:
    """Write all twelve tables and return the directory. Tables are empty if no dates are given."""
    rng = random.Random(seed)
    extracts = {dt: _generate_extract(rng, dt) for dt in extract_dates}
    for table in operational.OPERATIONAL_TABLES:
        can_skip = table in (
            operational.ALBUMS,
            operational.PREFERENCES,
            operational.DUPLICATES,
        )
        skipped_date = (
            rng.choice(extract_dates[:2]) if can_skip and len(extracts) > 2 else None
        )
        rows = [
            (*row, dt)
            for dt in extract_dates
            if dt != skipped_date
            for row in extracts[dt][table]
        ]
        _write(data_dir, table, {**table.columns, EXTRACT_DATE: "date"}, rows)
    for feed, rows in _generate_feeds(rng, delivery_dates).items():
        _write(data_dir, feed, feed.columns, rows)
    return str(data_dir)


def _generate_extract(
    rng: random.Random, extract_date: date
) -> dict[Table, list[tuple]]:
    growth = (extract_date - EXTRACT_DATES[0]).days // 10
    user_ids = range(1, 8 + growth)
    file_ids = range(2**32, 2**32 + 25 + 5 * growth)
    collection_ids = range(1, 16 + 4 * growth)

    def sample_ids(ids: range) -> list[int]:
        return [id_ for id_ in ids if rng.random() < 0.85]

    def shuffled(values: Sequence) -> list:
        return rng.sample(values, len(values))

    def random_timestamp() -> object:
        days = rng.choice([-400, -22, -21, 0, 8, 9, 25, 29, 30, 32, 33, 39, 40])
        micros = rng.choice([-1, 0, 1_800_000_000, 3_600_000_001])
        return utc("2020-01-01") + timedelta(days=days, microseconds=micros)

    def random_flag() -> bool:
        return rng.random() < 0.4

    def random_owner_id() -> int:
        return rng.choice([1, 1, rng.choice(user_ids)])

    def generate_collections() -> list[tuple]:
        owner_ids = [1, 2, user_ids[-1], 99]
        keys = zip(
            sample_ids(collection_ids), shuffled(list(product(owner_ids, _NAMES)))
        )
        return [
            (
                id_,
                user_id,
                name,
                random_timestamp(),
                random_timestamp(),
                random_timestamp(),
            )
            for id_, (user_id, name) in keys
        ]

    def sample_pairs_with_ids(pairs: list[tuple[int, int]], count: int) -> list[tuple]:
        return [
            (id_, *pair) for id_, pair in enumerate(rng.sample(pairs, count), start=1)
        ]

    def generate_links() -> list[tuple]:
        return sample_pairs_with_ids(
            list(product([*file_ids[:5], *file_ids[-3:]], collection_ids)), 70
        )

    return {
        operational.USERS: [
            (id_, email, rng.choice(["Ann", "", "Bo"]))
            for id_, email in zip(sample_ids(user_ids), shuffled(_EMAILS[:12]))
        ],
        operational.MEDIAFILES: [
            (
                id_,
                random_owner_id(),
                url,
                random_flag(),
                random_timestamp() if random_flag() else None,
                random_timestamp(),
            )
            for id_, url in zip(sample_ids(file_ids), shuffled(_URLS[:50]))
        ],
        operational.ALBUMS: generate_collections(),
        operational.TAGS: generate_collections(),
        operational.ALBUM_LINKS: generate_links(),
        operational.TAG_LINKS: generate_links(),
        operational.DUPLICATES: sample_pairs_with_ids(
            list(combinations(file_ids, 2)), 20
        ),
        operational.PREFERENCES: [
            (id_, user_id, random_flag(), random_flag())
            for id_, user_id in enumerate(rng.sample(range(1, 12), 6), start=1)
        ],
    }


def _generate_feeds(
    rng: random.Random, dates: Sequence[date]
) -> dict[Table, list[tuple]]:
    def generate_rows(count: int, make_row: Callable[[int], tuple]) -> list[tuple]:
        """Generate rows across the delivery dates, with line numbers increasing by date."""
        return [
            (*make_row(3 * i), dates[i * len(dates) // count])
            for i in range(count if dates else 0)
        ]

    def random_url() -> str | None:
        return rng.choice([None, *_URLS[:12], *_URLS[-12:]])

    def random_name_list() -> str | None:
        return rng.choice([None, " , ", *[" ,".join(rng.choices(_NAMES, k=3))] * 4])

    def make_mediafile_row(line_no: int) -> tuple:
        return (
            line_no,
            rng.choice([None, *["Ann", "", 'B"o\r\nb'] * 5]),
            rng.choice([None, *_EMAILS]),
            random_url(),
            rng.choice(_FLAGS),
            rng.choice([None, ""] * 10 + _TIMES + _BAD_TIMES),
            rng.choice(_TIMES * 5 + _BAD_TIMES),
        )

    def format_csv_field(value: str | None) -> str:
        quoted = '"' + (value or "").replace('"', '""') + '"'
        return "" if value is None else rng.choice([value, quoted]).replace("\n", "")

    def make_preference_row(line_no: int) -> tuple:
        values = [
            rng.choice(_EMAILS),
            *rng.choices(_FLAGS, k=rng.choice([1, 3] + [2] * 9)),
        ]
        line = rng.choice(
            ["", '"open,t,f', *[",".join(map(format_csv_field, values))] * 12]
        )
        return line_no, rng.choice(["b.csv", "a.csv"]), line

    return {
        feeds.MEDIAFILE_FEED: generate_rows(70, make_mediafile_row),
        feeds.LIST_FEED: generate_rows(
            60, lambda _: (random_url(), random_name_list(), random_name_list())
        )
        * 2,
        feeds.PAIR_FEED: generate_rows(90, lambda _: (random_url(), random_url()))
        + generate_rows(2, lambda _: (None, None)),
        feeds.PREFERENCE_FEED: generate_rows(40, make_preference_row),
    }


def _write(
    data_dir: Path, table: Table, columns: dict[str, str], rows: list[tuple]
) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), dataset_path(str(data_dir), table)
    )

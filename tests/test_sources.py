"""Tests for CSV feeds, staging and the source database. All data and credentials are synthetic."""

import csv
import random
import uuid

import pytest
from pyspark.sql import functions as F
from shutterhouse.errors import SchemaMismatchError
from shutterhouse.frames import create_local_df
from shutterhouse.schemas.feeds import MEDIAFILE_FEED, PAIR_FEED
from shutterhouse.schemas.operational import MEDIAFILES, USERS
from shutterhouse.sources import csv_feeds
from shutterhouse.sources.csv_feeds import (
    read_feed_lines,
    read_text_feed,
    write_text_feed,
)
from shutterhouse.sources.extracts import EXTRACT_DATE, ExtractArchive, dataset_path
from tests.helpers import (
    day,
    in_order,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    utc,
)


@pytest.fixture
def read_feed(spark, monkeypatch):
    """Yield a text feed reader that uses input splits and blocks much smaller than the files."""
    monkeypatch.setattr(csv_feeds, "_LINES_PER_BLOCK", 5)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        yield lambda path, feed, **options: read_text_feed(
            spark, str(path), feed, **options
        )


def pairs_and_rejects(result):
    rejected_rows = collect_sorted_rows(
        result.rejected.select(F.get_json_object("record", "$.raw_record"))
    )
    return collect_sorted_rows(result.accepted.drop("file_name", "line_no")), [
        line for (line,) in rejected_rows
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, read_feed, ending):
    rng = random.Random(0)
    tokens = [*'"", \t\n\r\\#aé\0\ufeff \U0001f30a', "\r\n"]

    def random_value():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    rows = [(random_value(), random_value()) for _ in range(20_000)] + [
        ("x" * 2_000_000, "")
    ]
    df = create_local_df(
        spark, rows, "object_storage_url_1 string, object_storage_url_2 string"
    )
    if ending == "\n":
        write_text_feed(df, str(tmp_path / "feed"), PAIR_FEED)
    else:
        with open(tmp_path / "feed", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_NOTNULL).writerows(
                [("first", "second"), *rows]
            )
    result = read_feed(tmp_path / "feed", PAIR_FEED)
    assert collect_sorted_rows(
        result.accepted.drop("file_name", "line_no")
    ) == in_order(rows)
    assert result.rejected.isEmpty()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_maps_fields_by_position_and_rejects_wrong_field_count(
    tmp_path, read_feed, ending
):
    lines = ["second,first,extra", "a,b", "short", "too,many,fields", '"",']
    (tmp_path / "feed.csv").write_bytes(ending.join(lines).encode())
    result = read_feed(tmp_path / "feed.csv", PAIR_FEED)
    assert collect_sorted_rows(result.accepted.drop("file_name", "line_no")) == [
        ("", None),
        ("a", "b"),
    ]
    assert collect_sorted_rows(
        result.rejected.select(F.get_json_object("record", "$.raw_record"), "reason")
    ) == [
        ("short", "malformed"),
        ("too,many,fields", "malformed"),
    ]


def test_line_numbers_are_ordered_by_file_name_and_split(spark, tmp_path, read_feed):
    for name, numbers in {"b.csv": range(300, 2_000), "a.csv": range(1, 300)}.items():
        (tmp_path / name).write_text(
            "header\n" + "".join(f"{n},e,u,t,,2024\n" for n in numbers)
        )
    numbered_rows = collect_sorted_rows(
        read_feed(tmp_path, MEDIAFILE_FEED).accepted, "line_no", "user_name"
    )
    assert list(dict(numbered_rows).values()) == [str(n) for n in range(1, 2_000)]
    lines_df = read_feed_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df.filter("raw_line = 'header'"), "line_no") == [
        (1,),
        (301,),
    ]


def test_unclosed_quote_does_not_affect_next_file(tmp_path, read_feed):
    (tmp_path / "a.csv").write_text('first,second\na,b\n"open,c\n')
    (tmp_path / "b.csv").write_text('first,second\n"two\n\nlines",d\ne,f\n')
    result = read_feed(tmp_path, PAIR_FEED)
    assert collect_sorted_rows(result.accepted.drop("file_name", "line_no")) == [
        ("a", "b"),
        ("e", "f"),
        ("two\n\nlines", "d"),
    ]
    assert result.rejected.count() == 1


@pytest.mark.parametrize("stray", ['a,"b', '"a,b', '5" disk,b', 'a,5"', '"'])
def test_rejects_only_the_line_with_a_stray_quote(tmp_path, read_feed, stray):
    valid_csv = 'c,d\n"two\nlines",e\nf,"g, h"\ni,"three\r\nmore\nlines"\nj,k\n'
    (tmp_path / "a.csv").write_bytes(f"first,second\n{stray}\n{valid_csv}".encode())
    assert pairs_and_rejects(read_feed(tmp_path, PAIR_FEED)) == (
        [
            ("c", "d"),
            ("f", "g, h"),
            ("i", "three\r\nmore\nlines"),
            ("j", "k"),
            ("two\nlines", "e"),
        ],
        [stray],
    )


@pytest.mark.parametrize(
    "between", [['c,"d"'], ["c,d"] * 10], ids=["quoted", "too many"]
)
def test_accepts_lines_between_two_stray_quotes(tmp_path, read_feed, between):
    (tmp_path / "a.csv").write_text(
        "\n".join(["first,second", 'a,"b', *between, 'e,5"'])
    )
    result = read_feed(tmp_path, PAIR_FEED, max_record_lines=10)
    assert pairs_and_rejects(result) == ([("c", "d")] * len(between), ['a,"b', 'e,5"'])


def test_accepts_mixed_line_endings_within_and_across_files(tmp_path, read_feed):
    files = {"a": b"h\r\na,b\r\n", "b": b"h\nc,d\n", "c": b"h\r\ne,f\ng,h\r\n"}
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    expected = [("a", "b"), ("c", "d"), ("e", "f"), ("g", "h")]
    assert pairs_and_rejects(read_feed(tmp_path, PAIR_FEED)) == (expected, [])


def test_latest_extract_prunes_date_partitions(spark, awkward_dir, tmp_path):
    archive = ExtractArchive.open(spark, awkward_dir, USERS)
    partitioned_path = dataset_path(str(tmp_path), USERS)
    archive.histories[USERS].write.parquet(partitioned_path, partitionBy=EXTRACT_DATE)
    latest_df = ExtractArchive.open(spark, str(tmp_path), USERS).latest()[USERS]
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        archive.latest()[USERS]
    )
    assert f"PartitionFilters: [isnotnull({EXTRACT_DATE}" in get_physical_plan(
        latest_df
    )

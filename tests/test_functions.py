"""Tests for flag, timestamp, list and CSV field parsing. The malformed values are synthetic."""

import random
import unicodedata

from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.functions import text, times
from tests.helpers import day, collect_sorted_rows, utc


def apply_to_values(spark, column_fn, values, data_type="string"):
    """Apply `column_fn` to a column of `values` and return a dict of input to result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    results = df.select(column_fn(F.col("value")).alias("result")).toArrow()["result"]
    return dict(zip(values, results.to_pylist()))


def test_parse_flag_accepts_unique_prefixes_ignoring_ascii_case(spark):
    expected = (
        dict.fromkeys([*text.TRUE_STRINGS, " T ", "YES", "oN"], True)
        | dict.fromkeys([*text.FALSE_STRINGS, "  False"], False)
        | dict.fromkeys(
            [None, "", " ", "o", "2", "truee", "\ttrue", "true\n", "yeſ", "t f"]
        )
    )
    assert apply_to_values(spark, text.parse_flag, expected) == expected


def test_parse_instant_normalizes_time_zones_to_utc(spark):
    timestamps = [
        "2024-01-02",
        " 2024-01-02 00:00:00 ",
        "2024-01-02T00:00:00.000000Z",
        "2024-01-02 03:00:00+03",
        "2024-01-01T08:01:00-15:59",
    ]
    assert set(apply_to_values(spark, times.parse_instant, timestamps).values()) == {
        utc("2024-01-02")
    }


def test_parse_instant_preserves_microseconds_and_extreme_years(spark):
    expected = {
        "0001-01-02": utc("0001-01-02"),
        "1582-10-10 01:02:03.4": utc("1582-10-10 01:02:03.400000"),
        "9999-12-30 23:59:59.999999": utc("9999-12-30 23:59:59.999999"),
    }
    assert apply_to_values(spark, times.parse_instant, expected) == expected


def test_parse_instant_returns_null_for_invalid_input(spark):
    dates = [
        None,
        "",
        " ",
        "2024",
        "2024-01",
        "2023-02-29",
        "0000-01-01",
        "2024-1-2",
        "２024-01-02",
    ]
    suffixes = [
        "Z",
        "\n",
        " 10:00",
        " 24:00:00",
        " 23:59:60",
        " 10:00:00.",
        " 10:00:00.1234567",
    ]
    zones = ["+16", "+0300", " +03", "z", "+03:60"]
    values = [
        *dates,
        *(f"2024-01-02{suffix}" for suffix in suffixes),
        *(f"2024-01-02 10:00:00{zone}" for zone in zones),
    ]
    assert set(apply_to_values(spark, times.parse_instant, values).values()) == {None}


def test_utc_day_starts_at_midnight(spark):
    expected = {
        utc("2024-01-02"): day("2024-01-02"),
        utc("2024-01-01 23:59:59.999999"): day("2024-01-01"),
        utc("1969-12-31 23:59:59.999999"): day("1969-12-31"),
    }
    assert apply_to_values(spark, times.utc_day, expected, "timestamp") == expected


def test_weeks_start_on_monday(spark):
    periods_df = spark.range(1).select(
        times.explode_periods(F.lit(day("2020-01-05")), ["week", "year"])
    )
    assert collect_sorted_rows(periods_df) == [
        ("week", day("2019-12-30")),
        ("year", day("2020-01-01")),
    ]


def test_list_splitting_matches_python_reference(spark):
    rng = random.Random(0)
    raw_lists = [
        "".join(rng.choices(' ,,ab\t\n"', k=rng.randrange(9))) for _ in range(500)
    ]
    expected = {
        names: [name.strip(" ") for name in names.split(",") if name.strip(" ")]
        for names in raw_lists
    }
    assert apply_to_values(spark, text.split_names, expected) == expected
    assert apply_to_values(spark, text.has_names, expected) == {
        k: bool(v) for k, v in expected.items()
    }
    assert apply_to_values(spark, text.fits_in_list, expected) == {
        k: v == [k] for k, v in expected.items()
    }


def test_name_normalization_matches_lowercased_nfc(spark):
    names = [" Trip\t", "CAFÉ", "Café\r\n", "ΟΔΟΣ", "İstanbul", "STRAẞE", " x", ""]
    expected = {
        name: unicodedata.normalize("NFC", name.strip(" \t\r\n")).lower()
        for name in names
    }
    assert apply_to_values(spark, text.fold_name, names) == expected


def test_csv_parsing_distinguishes_null_from_empty_string(spark):
    expected = {
        "a,b": "a",
        ",b": None,
        '"",b': "",
        '"x,""y""",b': 'x,"y"',
        '"' + '""' * 50_000 + '",b': '"' * 50_000,
    }
    first_fields = apply_to_values(
        spark, lambda line: text.unquote(text.split_csv_fields(line, 2)[0]), expected
    )
    assert first_fields == expected


def test_csv_parsing_returns_null_for_malformed_records(spark):
    lines = ["", "a", "a,b,c", '"a,b', 'a"b,c', '"a" ,b', '"a"",b']
    assert set(
        apply_to_values(
            spark, lambda line: text.split_csv_fields(line, 2), lines
        ).values()
    ) == {None}

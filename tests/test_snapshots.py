"""Tests for the date dimension and dense daily snapshots."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shutterhouse.errors import CalendarGapError
from shutterhouse.frames import create_local_df
from shutterhouse.operators.calendar import (
    DaySpan,
    get_date_key,
    pending_dates,
    with_full_date,
)
from shutterhouse.operators.changes import ACTION, filter_changed_rows
from shutterhouse.operators.snapshots import build_periodic_snapshot
from shutterhouse.plans.warehouse.dimensions import load_dim_date
from shutterhouse.plans.warehouse.facts import load_fact_mediafile_activity
from shutterhouse.schemas.operational import MEDIAFILES
from shutterhouse.schemas.warehouse import ACTIVITY_MEASURES, DIM_DATE, DIM_USER
from tests.helpers import day, collect_sorted_rows, make_table_df, utc

EPOCH = day("2024-01-01")


@pytest.fixture
def calendar(spark):
    return load_dim_date(
        make_table_df(spark, DIM_DATE, []), day("2024-02-29"), EPOCH
    ).drop(ACTION)


@pytest.mark.parametrize("length", [0, 1, 12])
def test_snapshot_matches_brute_force_daily_totals(spark, length):
    rng = random.Random(length)
    changes = [
        (
            rng.randrange(1, 8),
            EPOCH + timedelta(days=rng.randrange(-3, 16)),
            1,
            rng.randint(-2, 2),
        )
        for _ in range(30)
    ]
    date_range = DaySpan(EPOCH, EPOCH + timedelta(days=length - 1))
    snapshot_df = build_periodic_snapshot(
        spark.range(6).toDF("k"),
        create_local_df(
            spark,
            [*changes, (1, None, 9, 9)],
            "k long, day date, today long, total long",
        ),
        "k",
        date_range,
        daily=["today"],
        running=["total"],
    )
    assert collect_sorted_rows(snapshot_df) == [
        (
            entity,
            snapshot_date,
            sum(
                count
                for k, change_date, count, _ in changes
                if k == entity and change_date == snapshot_date
            ),
            sum(
                delta
                for k, change_date, _, delta in changes
                if k == entity and change_date <= snapshot_date
            ),
        )
        for entity in range(6)
        for snapshot_date in date_range
    ]


def test_dim_date_extends_five_years_ahead_and_inserts_only_missing_dates(calendar):
    assert collect_sorted_rows(calendar)[-1][1:8] == (
        day("2029-02-28"),
        28,
        3,
        "Wednesday",
        2,
        "February",
        2029,
    )
    assert filter_changed_rows(load_dim_date(calendar, day("2024-02-28"))).isEmpty()
    inserted_df = filter_changed_rows(load_dim_date(calendar, day("2024-03-01")))
    assert collect_sorted_rows(inserted_df, "id", "full_date") == [
        (calendar.count() + 1, day("2029-03-01"))
    ]


def test_pending_dates_start_after_last_loaded_date(calendar):
    as_of = day("2024-01-05")
    assert pending_dates(0, calendar, as_of, EPOCH) == DaySpan(day("2024-01-02"), as_of)
    previous_date_key = get_date_key(calendar, day("2024-01-04"))
    assert list(pending_dates(previous_date_key, calendar, as_of, EPOCH)) == [as_of]
    assert not pending_dates(get_date_key(calendar, as_of), calendar, as_of, EPOCH)


def test_get_date_key_raises_for_date_outside_calendar(calendar):
    with pytest.raises(CalendarGapError):
        get_date_key(calendar, day("2023-12-31"))


def test_missing_date_is_skipped_but_its_files_count_in_running_totals(
    spark, calendar, caplog
):
    files_df = make_table_df(
        spark, MEDIAFILES, [(1, 7, "u", False, None, utc("2024-01-03 12:00"))]
    )
    users_df = make_table_df(spark, DIM_USER, [(1, 7, "a@x.test", "Ann")])
    incomplete_calendar_df = calendar.filter(F.col("full_date") != day("2024-01-03"))
    date_range = DaySpan(day("2024-01-02"), day("2024-01-04"))
    fact_df = with_full_date(
        load_fact_mediafile_activity(
            date_range, files_df, users_df, incomplete_calendar_df
        ),
        calendar,
    )
    assert collect_sorted_rows(fact_df, "full_date", *ACTIVITY_MEASURES) == [
        (date_range.first, 0, 0, 0),
        (date_range.last, 0, 1, 0),
    ]
    assert "lacks 2024-01-03" in caplog.text

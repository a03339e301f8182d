"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from shutterhouse.plans.estimates import jobs, sql
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (jobs.approx_active_uploaders, sql.EXACT_UPLOADERS),
        (jobs.approx_feed_profile, sql.EXACT_FEED_PROFILE),
    ],
    ids=["uploaders", "profile"],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, exact_sql):
    approx_rows = collect_sorted_rows(job(spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(exact_sql, data_dir))
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    lifetimes = dict(collect_sorted_rows(run_sql(sql.LIFETIMES_PER_MONTH, data_dir)))
    approx_rows = collect_sorted_rows(jobs.approx_time_to_trash(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [
        (month, p) for month in lifetimes for p in (50, 90, 99)
    ]
    for month, percentile, count, seconds in approx_rows:
        min_rank = bisect_left(lifetimes[month], seconds) + 1
        max_rank = bisect_right(lifetimes[month], seconds)
        tolerance = 0.01 * count + 1
        assert count == len(lifetimes[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_reports_all_frequent_tags_and_excludes_rare_tags(spark, data_dir):
    exact_counts = dict(collect_sorted_rows(run_sql(sql.EXACT_TAG_COUNTS, data_dir)))
    total = sum(exact_counts.values())
    approx_rows = collect_sorted_rows(jobs.approx_frequent_tags(spark, data_dir))
    assert {tag for tag, _, _ in approx_rows} >= {
        name for name, count in exact_counts.items() if count >= 0.004 * total
    }
    for tag, approx_count, reported_total in approx_rows:
        assert reported_total == total and exact_counts[tag] >= 0.002 * total
        assert abs(approx_count - exact_counts[tag]) <= ceil(0.001 * total)

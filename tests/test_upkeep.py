"""Tests for maintenance job results and upload report boundary cases."""

from datetime import timedelta

import pytest

from shutterhouse.operators.audit import find_violations
from shutterhouse.plans.ingest.merges import parse_lists
from shutterhouse.plans.reports import uploads
from shutterhouse.plans.upkeep import cleanup, jobs
from shutterhouse.plans.upkeep.tag_variants import merge_variants
from shutterhouse.schemas.feeds import LIST_FEED
from shutterhouse.schemas.operational import (
    MEDIAFILES,
    OPERATIONAL_TABLES,
    TAG_LINKS,
    TAGS,
)
from shutterhouse.sources.csv_feeds import feed_path, read_text_feed
from shutterhouse.sources.extracts import read_latest_extract
from tests.helpers import collect_sorted_rows, make_table_df, utc

START = utc("2024-01-01 23:15")


def make_mediafiles_df(spark, *offsets, favorites=()):
    rows = [
        (id_, 1, f"u/{id_}", id_ in favorites, None, START + offset)
        for id_, offset in enumerate(offsets)
    ]
    return make_table_df(spark, MEDIAFILES, rows)


def test_purge_preserves_referential_integrity_and_is_idempotent(spark, sample_dir):
    extract = read_latest_extract(spark, sample_dir, *OPERATIONAL_TABLES)
    tables_after_purge = {
        **extract.tables,
        **cleanup.purge_expired_rows(extract.tables, extract.date).remaining,
    }
    assert (
        find_violations(tables_after_purge)
        .subtract(find_violations(extract.tables))
        .isEmpty()
    )
    assert cleanup.list_purged_rows(
        cleanup.purge_expired_rows(tables_after_purge, extract.date)
    ).isEmpty()


def test_merging_tag_variants_deduplicates_links(spark):
    names = {1: "Café", 2: " café\n", 3: "cafe"}
    tags_df = make_table_df(
        spark,
        TAGS,
        [(id_, 1, name, START, START, START) for id_, name in names.items()],
    )
    links_df = make_table_df(
        spark, TAG_LINKS, [(1, 7, 1), (2, 7, 2), (3, 8, 2), (4, 8, 3), (5, 8, 99)]
    )
    result = merge_variants(tags_df, links_df)
    assert collect_sorted_rows(result.groups) == [(1, 1, "Café", 2, 3, 2)]
    assert collect_sorted_rows(result.tags, "id") == [(1,), (3,)]
    assert collect_sorted_rows(result.links) == [
        (1, 7, 1),
        (3, 8, 1),
        (4, 8, 3),
        (5, 8, 99),
    ]
    assert merge_variants(result.tags, result.links).groups.isEmpty()


def test_name_lists_round_trip_through_export_and_import(spark, awkward_dir, tmp_path):
    exported_rows = collect_sorted_rows(
        jobs.export_name_lists(spark, awkward_dir, str(tmp_path))
    )
    imported_df = read_text_feed(
        spark, feed_path(str(tmp_path), LIST_FEED), LIST_FEED
    ).accepted
    expected = [
        (url, kind, name)
        for url, albums, tags, _ in exported_rows
        for kind, names in {"album": albums, "tag": tags}.items()
        if names
        for name in names.split(", ")
    ]
    names = parse_lists(imported_df.drop("file_name", "line_no"))
    assert expected and collect_sorted_rows(names) == sorted(expected)


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    offsets = [timedelta(minutes=minutes) for minutes in (0, 30, 60)]
    files_df = make_mediafiles_df(
        spark, *offsets, timedelta(minutes=90, microseconds=1), favorites=(1, 2)
    )
    assert collect_sorted_rows(
        uploads.sessionize_uploads(files_df), "file_count", "cover_mediafile_id"
    ) == [(1, 3), (3, 1)]


@pytest.mark.parametrize(("days_later", "spike_count"), [(28, 1), (29, 2)])
def test_spike_detection_uses_28_day_lookback(spark, days_later, spike_count):
    files_df = make_mediafiles_df(
        spark, *[timedelta(0), timedelta(days=days_later)] * 10
    )
    assert uploads.detect_spikes(files_df).count() == spike_count

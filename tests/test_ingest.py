"""End-to-end ingestion tests for CSV files and deliveries. All rows, valid or not, are synthetic."""

import pytest

from shutterhouse.errors import ConstraintError, LoadStopped, MissingFeedError
from shutterhouse.plans.ingest import jobs, merges
from shutterhouse.plans.ingest.run import run_deliveries, run_ingest
from shutterhouse.plans.ingest.waiting import PENDING_TABLES
from shutterhouse.plans.installation import run_day
from shutterhouse.plans.warehouse.run import run_warehouse
from shutterhouse.schemas.feeds import FEEDS, LIST_FEED, MEDIAFILE_FEED, QUARANTINE
from shutterhouse.schemas.operational import (
    ALBUM_LINKS,
    ALBUMS,
    MEDIAFILES,
    PREFERENCES,
    TAG_LINKS,
    TAGS,
    USERS,
)
from shutterhouse.sources.store import Store
from tests import gallery
from tests.helpers import collect_sorted_rows, make_table_df, utc

LOAD_TIME = utc("2024-01-05 06:00")


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return gallery.write_feeds(tmp_path_factory.mktemp("import") / "feeds")


@pytest.fixture(scope="module")
def imported(spark, feed_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("operational")))
    run_ingest(spark, feed_dir, store.root, LOAD_TIME)
    return store


def test_deduplication_keeps_first_valid_row(imported):
    assert collect_sorted_rows(imported.read(USERS).drop("id")) == [
        ("a@x.test", "Ann"),
        ("b@x.test", "Bo"),
    ]
    assert collect_sorted_rows(imported.read(MEDIAFILES).drop("id", "user_id")) == [
        ("u/1", True, None, utc("2024-01-01 22:00")),
        ("u/2", True, None, utc("2024-01-02")),
    ]
    assert collect_sorted_rows(imported.read(PREFERENCES).drop("id", "user_id")) == [
        (False, True)
    ]


def test_album_names_are_scoped_to_owner_and_case_sensitive(imported):
    albums_df = imported.read(ALBUMS).join(
        imported.read(USERS).toDF("user_id", "email", "_"), "user_id"
    )
    assert collect_sorted_rows(albums_df, "email", "name", "created_datetime") == [
        ("a@x.test", "Trip", LOAD_TIME),
        ("a@x.test", "trip", LOAD_TIME),
        ("b@x.test", "Trip", LOAD_TIME),
    ]


def test_invalid_rows_are_quarantined_with_raw_values(imported):
    quarantine_df = imported.read(QUARANTINE).drop("set_aside_at").distinct()
    assert collect_sorted_rows(quarantine_df, "feed", "reason") == [
        ("feed_albums_tags", "missing_url"),
        ("feed_duplicates", "self_pair"),
        ("feed_mediafiles", "bad_favorite"),
        ("feed_mediafiles", "email_not_unique"),
        ("feed_mediafiles", "malformed"),
        ("feed_preferences", "missing_value"),
    ]
    record = quarantine_df.filter("reason = 'bad_favorite'").first().record
    assert '"is_favorite":"maybe"' in record and "feed_mediafiles.csv" in record


def test_ingest_rerun_inserts_no_rows(spark, feed_dir, imported):
    assert collect_sorted_rows(
        run_ingest(spark, feed_dir, imported.root, LOAD_TIME)
    ) == [
        ("app_album_links", 3, 0, 3),
        ("app_albums", 3, 0, 3),
        ("app_duplicates", 1, 0, 1),
        ("app_mediafiles", 2, 0, 2),
        ("app_preferences", 1, 0, 1),
        ("app_tag_links", 2, 0, 2),
        ("app_tags", 2, 0, 2),
        ("app_users", 2, 0, 2),
    ]


def test_strict_mode_raises_before_writing(spark, feed_dir, tmp_path):
    with pytest.raises(ConstraintError):
        run_ingest(spark, feed_dir, str(tmp_path), LOAD_TIME, strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [jobs.validate_mediafile_feed, jobs.ingest_users, jobs.ingest_duplicate_pairs],
)
def test_individual_jobs_support_strict_mode(spark, awkward_dir, job):
    with pytest.raises(ConstraintError):
        job(spark, awkward_dir, strict=True)


def test_id_watermarks_include_orphaned_foreign_keys(spark, tmp_path):
    tables = gallery.source(spark, {TAG_LINKS: [(1, 900, 70)], USERS: []})
    store = Store(spark, str(tmp_path))
    store.replace_all(tables)
    watermarks = merges.scan_id_watermarks(tables)
    assert (
        watermarks[MEDIAFILES],
        watermarks[TAGS],
        watermarks[USERS],
        watermarks[TAG_LINKS],
    ) == (900, 70, 3, 1)
    assert merges.get_stored_id_watermarks(store) == watermarks


def test_restarted_delivery_stores_and_quarantines_rows_exactly_once(spark, tmp_path):
    delivery_date = gallery.FIFTH
    rows = {
        MEDIAFILE_FEED: [
            (1, "Ann", "a@x.test", "u/1", "t", None, "2024-01-02", delivery_date),
            (2, "Ann", "a@x.test", "u/2", "t", None, "never", delivery_date),
        ],
        LIST_FEED: [("u/1", "Trip", None, delivery_date)],
    }
    feeds = {feed: make_table_df(spark, feed, rows.get(feed, [])) for feed in FEEDS}
    store = Store(spark, str(tmp_path))

    def get_row_counts():
        return [
            store.read(table).count() for table in (MEDIAFILES, ALBUM_LINKS, QUARANTINE)
        ]

    with pytest.raises(LoadStopped):
        run_deliveries(store, feeds, stop_at=(delivery_date, MEDIAFILES))
    assert get_row_counts() == [1, 0, 1]
    for _ in range(2):
        assert run_deliveries(Store(spark, store.root), feeds).count() == 8
        assert get_row_counts() == [1, 1, 1]


def test_single_feed_writes_only_its_tables_and_quarantines_once(spark, tmp_path):
    path = tmp_path / "any name.txt"
    store = Store(spark, str(tmp_path / "target"))
    path.write_text(gallery.FEED_TEXTS[MEDIAFILE_FEED] + "short,row\n")
    for expected_inserts in (4, 0):
        totals_df = run_ingest(
            spark, {MEDIAFILE_FEED: str(path)}, store.root, LOAD_TIME
        )
        assert (
            sum(count for (count,) in collect_sorted_rows(totals_df, "rows_inserted"))
            == expected_inserts
        )
        assert store.read(QUARANTINE).count() == 4
    written_tables = {table_dir.name for table_dir in (tmp_path / "target").iterdir()}
    assert written_tables == {USERS.name, MEDIAFILES.name, QUARANTINE.name}


def test_missing_feed_raises_before_writing(spark, feed_dir, tmp_path):
    incomplete_delivery = {
        MEDIAFILE_FEED: f"{feed_dir}/feed_mediafiles.csv",
        LIST_FEED: f"{tmp_path}/none",
    }
    for delivery in ({}, str(tmp_path), incomplete_delivery):
        with pytest.raises(MissingFeedError):
            run_ingest(spark, delivery, str(tmp_path), LOAD_TIME)
    assert not list(tmp_path.iterdir())


def test_only_unmatched_rows_stay_pending_and_expired_rows_are_quarantined(
    spark, tmp_path
):
    list_rows = [(url, "Trip", None, gallery.SECOND) for url in ("u/1", "u/2", "u/3")]
    rows = {
        MEDIAFILE_FEED: [
            (1, "Ann", "a@x.test", "u/1", "t", None, "2024-01-02", gallery.SECOND),
            (2, "Ann", "a@x.test", "u/2", "t", None, "2024-01-02", gallery.THIRD),
        ],
        LIST_FEED: [*list_rows, ("u/4", "Trip", None, gallery.FOURTH)],
    }
    feeds = {feed: make_table_df(spark, feed, rows.get(feed, [])) for feed in FEEDS}
    store = Store(spark, str(tmp_path))
    run_deliveries(store, feeds, retry_days=1)
    assert [commit.rows for commit in store[PENDING_TABLES[LIST_FEED]].history()] == [
        2,
        1,
        1,
    ]
    assert store.read(ALBUM_LINKS).count() == 2
    ((reason, record),) = collect_sorted_rows(
        store.read(QUARANTINE), "reason", "record"
    )
    assert reason == "never_matched" and "u/3" in record


def test_run_day_does_not_reuse_ids_or_load_after_failed_ingest(spark, tmp_path):
    operational_dir = str(tmp_path / "operational")
    warehouse_dir = str(tmp_path / "warehouse")
    deleted_source_rows = {MEDIAFILES: [(2**40, *gallery.FILES[0][1:])]}
    previous_tables = gallery.source(spark, deleted_source_rows)
    run_warehouse(previous_tables, warehouse_dir, gallery.THIRD, epoch=gallery.EPOCH)
    lines = ["header", 'Di,d@x.test,u/8,t,,"2024', "Di,d@x.test,u/9,t,,2024-01-04"]
    (tmp_path / "files.csv").write_text("\n".join(lines))
    run_args = (
        spark,
        {MEDIAFILE_FEED: f"{tmp_path}/files.csv"},
        operational_dir,
        warehouse_dir,
    )
    with pytest.raises(ConstraintError, match="malformed"):
        run_day(*run_args, gallery.FIFTH, strict=True)
    insert_counts = dict(
        collect_sorted_rows(
            run_day(*run_args, gallery.FOURTH), "table_name", "rows_inserted"
        )
    )
    assert insert_counts["dim_user"] == insert_counts["dim_mediafile"] == 1

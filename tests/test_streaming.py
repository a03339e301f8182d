"""Tests for streaming queries, restarted after each arrival and mid-batch. Data is synthetic."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from shutterhouse.frames import create_local_df
from shutterhouse.schemas.feeds import LIST_FEED, MEDIAFILE_FEED, QUARANTINE
from shutterhouse.schemas.operational import (
    MEDIAFILES,
    PREFERENCES,
    TAG_LINKS,
    TAGS,
    USERS,
)
from shutterhouse.sources.store import Store, StoredTable
from shutterhouse.streaming import imports, matching, monitoring, uploads, users
from shutterhouse.streaming.batches import watch_extracts, watch_feed
from tests.gallery import FIFTH, FOURTH, SECOND, THIRD, source
from tests.helpers import day, collect_sorted_rows, utc


class Inbox:
    """A streaming source directory that tests write input rows to."""

    def __init__(self, spark, folder, read_stream, table):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = read_stream(spark, self.folder, table, files_per_batch=1)

    def drop(self, *rows):
        df = create_local_df(self.stream.sparkSession, rows, self.stream.schema.toDDL())
        df.coalesce(1).write.parquet(f"{self.folder}/{uuid.uuid4().hex}")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def files(spark, tmp_path):
    return Inbox(spark, tmp_path / "files", watch_feed, MEDIAFILE_FEED)


@pytest.fixture
def lists(spark, tmp_path):
    return Inbox(spark, tmp_path / "lists", watch_feed, LIST_FEED)


def file_row(line_no, url, uploaded="2024-01-02", delivered=THIRD):
    return line_no, "Ann", "a@x.test", url, "f", None, uploaded, delivered


def crash_then_restart_stream(start_query, before_writing):
    """Inject a failure just before the query writes the given table, then restart the query."""
    original_write = StoredTable._write

    def failing_write(self, *args):
        if self.table is before_writing:
            raise OSError("lost the storage")
        return original_write(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", failing_write)
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_imports_files_and_quarantines_invalid_rows_exactly_once(spark, store, files):
    def start_query():
        return imports.import_files(files.stream, source(spark)[MEDIAFILES], store)

    files.drop(
        file_row(1, "u/1"),
        file_row(2, "u/8", "bad"),
        file_row(4, "u/9"),
        file_row(3, "u/9"),
    )
    crash_then_restart_stream(start_query, before_writing=imports.NEW_FILES)
    files.drop(file_row(5, "u/9"), file_row(6, "u/8", "1999-01-01"))
    start_query().awaitTermination()
    assert collect_sorted_rows(
        store.read(imports.NEW_FILES), "object_storage_url", "line_no"
    ) == [("u/8", 6), ("u/9", 3)]
    assert collect_sorted_rows(store.read(QUARANTINE), "reason") == [("bad_uploaded",)]


def test_creates_tags_and_links_exactly_once(spark, store, lists):
    tables = source(spark)
    store.replace_all({table: tables[table] for table in (TAGS, TAG_LINKS)})

    def start_query():
        return imports.import_tag_links(lists.stream, tables[MEDIAFILES], store)

    lists.drop(("u/1", None, "sea, sun, sun", THIRD), (None, None, "sun", THIRD))
    crash_then_restart_stream(start_query, before_writing=TAG_LINKS)
    lists.drop(("u/1", None, "sun", FIFTH), ("u/2", None, "sun", FIFTH))
    start_query().awaitTermination()
    new_links_df = store.read(imports.NEW_TAG_LINKS).drop("tag_id", "slice")
    assert collect_sorted_rows(new_links_df) == [
        (1, "sun", 1, THIRD),
        (2, "sun", 1, FIFTH),
    ]
    assert collect_sorted_rows(store.read(TAGS), "name") == [("sea",), ("sun",)]
    assert (
        len(set(collect_sorted_rows(store.read(TAG_LINKS), "id")))
        == store.read(TAG_LINKS).count()
        == 5
    )


def test_deduplication_keeps_lowest_line_number_regardless_of_arrival_order(
    spark, store, files
):
    files.drop(file_row(9, "u/9"), file_row(2, "u/8"), file_row(3, "u/7"))
    files.drop(file_row(1, "u/9"), file_row(8, "u/8"))
    existing_files_df = source(spark)[MEDIAFILES]
    imports.import_files(
        files.stream, existing_files_df, store, slices=1
    ).awaitTermination()
    assert collect_sorted_rows(store.read(imports.NEW_FILES), "line_no") == [
        (1,),
        (2,),
        (3,),
    ]


def test_keeps_earliest_delivery_date_regardless_of_arrival_order(spark, store, lists):
    tables = source(spark)
    store.replace_all({table: tables[table] for table in (TAGS, TAG_LINKS)})
    for delivery_date in (FIFTH, THIRD, FOURTH):
        lists.drop(("u/1", None, "sea, sun", delivery_date))
    imports.import_tag_links(lists.stream, tables[MEDIAFILES], store).awaitTermination()
    assert collect_sorted_rows(store.read(imports.NEW_TAG_LINKS), "first_delivery") == [
        (THIRD,)
    ]
    assert store.read(TAG_LINKS).count() == 4


def test_late_uploads_update_aggregate_for_their_upload_date(store, files):
    def start_query():
        return uploads.count_daily_uploads(files.stream, store)

    files.drop(file_row(1, "u/1", "2023-06-01 12:00:00"), file_row(2, "u/2"))
    start_query().awaitTermination()
    files.drop(
        file_row(3, "u/1", "2023-06-01 15:00:00+03"), file_row(4, "u/3", "2023-06-01")
    )
    crash_then_restart_stream(start_query, before_writing=uploads.DAILY_UPLOADS)
    assert collect_sorted_rows(
        store.read(uploads.DAILY_UPLOADS).drop("user_email", "upload_month")
    ) == [
        (day("2023-06-01"), 2, utc("2023-06-01"), utc("2023-06-01 12:00")),
        (SECOND, 1, utc("2024-01-02"), utc("2024-01-02")),
    ]


def test_processing_time_trigger_picks_up_new_files(store, files):
    query = uploads.count_daily_uploads(files.stream, store, every="1 second")
    try:
        for line_no in (1, 2):
            files.drop(file_row(line_no, f"u/{line_no}"))
            # The first call may return after a poll that listed the folder before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                store.read(uploads.DAILY_UPLOADS), "uploads"
            ) == [(line_no,)]
    finally:
        query.stop()


def test_list_rows_are_buffered_for_lagging_file_stream_then_expire(
    store, files, lists
):
    def start_query():
        return matching.match_lists_to_files(lists.stream, files.stream, store)

    next_month = day("2024-02-01")
    lists.drop(
        *(
            ("u/1", "Trip, Trip", None, date)
            for date in (SECOND, FOURTH, FIFTH, next_month)
        )
    )
    start_query().awaitTermination()
    files.drop(file_row(1, "u/1"), file_row(2, "u/2"))
    crash_then_restart_stream(start_query, before_writing=matching.PENDING_ROWS)
    files.drop(file_row(3, "u/1"), file_row(4, "u/3", delivered=next_month))
    start_query().awaitTermination()
    matches_df = store.read(matching.LIST_MATCHES)
    assert collect_sorted_rows(matches_df, "list_delivery", "file_delivery") == [
        (SECOND, THIRD),
        (FOURTH, THIRD),
    ]
    assert (
        collect_sorted_rows(store.read(matching.PENDING_ROWS), "delivery_date")
        == [(next_month,)] * 2
    )


def test_feed_quality_counts_accumulate_across_late_batches(store, files):
    def start_query():
        return monitoring.monitor_file_feed(files.stream, store)

    next_month = day("2024-02-01")
    files.drop(file_row(4, "u/4", delivered=next_month))
    start_query().awaitTermination()
    files.drop(file_row(1, "u/1"), file_row(2, "u/2", "bad"))
    crash_then_restart_stream(start_query, before_writing=monitoring.FEED_QUALITY)
    files.drop(file_row(3, "u/3", "2023-12-31"))
    start_query().awaitTermination()
    assert collect_sorted_rows(store.read(monitoring.FEED_QUALITY)) == [
        (THIRD, "bad_uploaded", 1, None),
        (THIRD, "valid", 2, 3),
        (next_month, "valid", 1, 30),
    ]


def test_older_extract_does_not_overwrite_newer_extract(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "users", watch_extracts, USERS)
    inbox.drop((1, "new@x.test", "New", FIFTH), (1, "mid@x.test", "Mid", FOURTH))
    users.maintain_dim_user(inbox.stream, store).awaitTermination()
    surrogate_key = store.read(users.LIVE_DIM_USER).first().id
    inbox.drop((1, "old@x.test", "Old", SECOND), (2, "new@x.test", "Gone", SECOND))
    users.maintain_dim_user(inbox.stream, store).awaitTermination()
    first_user, second_user = collect_sorted_rows(
        store.read(users.LIVE_DIM_USER).drop("slice")
    )
    assert first_user == (surrogate_key, 1, "new@x.test", "New", SECOND, FIFTH)
    assert second_user[1:] == (2, "new@x.test", "Gone", SECOND, SECOND)


def test_user_upsert_rewrites_only_affected_partitions(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "users", watch_extracts, USERS)
    dimension = store[users.LIVE_DIM_USER]
    for ids, extract_date in [(range(200), SECOND), ([7], THIRD)]:
        inbox.drop(
            *((id_, f"{id_}@x.test", str(extract_date), extract_date) for id_ in ids)
        )
        users.maintain_dim_user(inbox.stream, store).awaitTermination()
    assert dimension.read().count() == 200
    assert len(set(collect_sorted_rows(dimension.read_last_write(), "slice"))) == 1


def test_preference_state_persists_across_restarts(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "preferences", watch_extracts, PREFERENCES)
    inbox.drop((1, 7, True, True, SECOND))
    users.track_preferences(inbox.stream, store).awaitTermination()
    inbox.drop(
        (2, 7, True, True, THIRD),
        (2, 7, True, True, FIFTH),
        (2, 7, True, False, FOURTH),
    )
    users.track_preferences(inbox.stream, store).awaitTermination()
    assert collect_sorted_rows(store.read(users.PREFERENCE_EVENTS)) == [
        (7, SECOND, 1, True, True, None, None),
        (7, FOURTH, 2, True, False, True, True),
        (7, FIFTH, 3, True, True, True, False),
    ]

"""Tests for the merge and SCD Type 2 operators."""

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.operators import merge
from shutterhouse.operators.changes import ACTION, load_metrics
from shutterhouse.operators.diff import build_change_log
from shutterhouse.operators.versions import merge_scd2_attributes, merge_scd2_membership
from tests.helpers import JOB_FAILURE, day, collect_sorted_rows

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")
WEDNESDAY = day("2024-01-03")
VERSIONS_DDL = "id bigint, k int, v string, note string, start_date date, end_date date, is_current boolean"


@pytest.fixture
def target(spark):
    return create_local_df(
        spark,
        [(10, 1, "a", "x"), (20, 5, "b", "x")],
        "id long, k int, v string, note string",
    )


def source(spark, *rows):
    return create_local_df(spark, rows, "k int, v string, note string")


def test_insert_missing_keeps_existing_rows_and_inserts_first_row_per_new_key(
    spark, target
):
    source_df = source(spark, (1, "rival", "1"), (2, "second", "3"), (2, None, "2"))
    merged_df = merge.insert_missing(
        target, source_df, ["k"], order_by="note", ids_above=500
    )
    assert collect_sorted_rows(merged_df, "k", "v", ACTION) == [
        (1, "a", "kept"),
        (2, None, "inserted"),
        (5, "b", "kept"),
    ]
    assert [key > 500 for _, key in collect_sorted_rows(merged_df, "k", "id")] == [
        False,
        True,
        False,
    ]


def test_upsert_overwrites_selected_columns_even_with_null(spark, target):
    source_df = source(spark, (1, None, "y"), (5, "b", "y"), (6, "c", "y"))
    merged_df = merge.upsert(target, source_df, ["k"], ["v"], keep_previous=["v"])
    assert collect_sorted_rows(merged_df.drop("id")) == [
        (1, None, "x", "updated", "a"),
        (5, "b", "x", "kept", "b"),
        (6, "c", "y", "inserted", None),
    ]
    updated_id, unchanged_id, inserted_id = (
        key for _, key in collect_sorted_rows(merged_df, "k", "id")
    )
    assert (updated_id, unchanged_id) == (10, 20) and inserted_id > 20
    assert merged_df.agg(*load_metrics()).first() == (1, 1, 0, 0)


@pytest.mark.parametrize("key", [1, 2])
def test_upsert_rejects_duplicate_source_keys(spark, target, key):
    duplicates_df = source(spark, (key, "a", "x"), (key, "a", "x"))
    with pytest.raises(JOB_FAILURE, match="repeats the key"):
        merge.upsert(target, duplicates_df, ["k"], ["v"]).collect()


def test_append_above_watermark_skips_late_rows(spark, target):
    source_df = source(
        spark, (3, "late", ""), (5, "known", ""), (9, "new", ""), (6, "new", "")
    )
    merged_df = merge.append_above_watermark(
        target, source_df, "k", ids_in_key_order=True
    )
    assert collect_sorted_rows(merged_df, "k", "id") == [
        (1, 10),
        (5, 20),
        (6, 21),
        (9, 22),
    ]


def test_soft_delete_is_never_undone(spark):
    target_df = create_local_df(
        spark, [(1, False), (2, False), (3, True), (4, True)], "k int, gone boolean"
    )
    source_df = source(spark, (1, "", ""), (1, "", ""), (3, "", ""))
    assert collect_sorted_rows(
        merge.soft_delete_missing(target_df, source_df, ["k"], "gone")
    ) == [
        (1, False, "kept"),
        (2, True, "flagged"),
        (3, True, "kept"),
        (4, True, "kept"),
    ]


def test_replace_slice_with_empty_source_deletes_slice(target):
    assert collect_sorted_rows(
        merge.replace_slice(target, target.limit(0), "v", "a"), "k"
    ) == [(5,)]


def test_scd2_creates_versions_only_for_tracked_column_changes(spark):
    monday_df = source(spark, (1, None, "old"), (2, None, "old"), (3, "c", "old"))
    tuesday_df = source(spark, (1, None, "new"), (2, "b", "new"), (4, "d", "new"))
    versions_df = merge_scd2_attributes(
        create_local_df(spark, [], VERSIONS_DDL), monday_df, ["k"], ["v"], MONDAY
    )
    versions_df = merge_scd2_attributes(versions_df, tuesday_df, ["k"], ["v"], TUESDAY)
    assert collect_sorted_rows(versions_df.drop("id")) == [
        (1, None, "old", MONDAY, None, True, "kept"),
        (2, None, "old", MONDAY, TUESDAY, False, "closed"),
        (2, "b", "new", TUESDAY, None, True, "inserted"),
        (3, "c", "old", MONDAY, None, True, "kept"),
        (4, "d", "new", TUESDAY, None, True, "inserted"),
    ]
    assert len(set(collect_sorted_rows(versions_df, "id"))) == 5


def test_scd2_membership_tracks_repeated_additions_and_removals(spark):
    versions_df = create_local_df(spark, [], VERSIONS_DDL)
    member_df = source(spark, (1, "a", "x"))
    for is_present, as_of in [
        (True, MONDAY),
        (False, TUESDAY),
        (True, WEDNESDAY),
        (False, WEDNESDAY),
    ]:
        merged_df = merge_scd2_membership(
            versions_df, member_df.limit(int(is_present)), ["k"], as_of
        )
        versions_df = create_local_df(
            spark, collect_sorted_rows(merged_df.drop(ACTION)), VERSIONS_DDL
        )
    assert collect_sorted_rows(versions_df, "start_date", "end_date") == [
        (MONDAY, TUESDAY),
        (WEDNESDAY, WEDNESDAY),
    ]
    assert len(set(collect_sorted_rows(versions_df, "id"))) == 2


def test_change_log_treats_empty_snapshot_as_deletes(spark):
    thursday = day("2024-01-04")
    snapshots_df = create_local_df(
        spark,
        [(1, "a", None, MONDAY), (1, "b", None, WEDNESDAY), (1, None, "c", thursday)],
        "k int, v string, w string, copied date",
    )
    assert collect_sorted_rows(
        build_change_log(
            snapshots_df, "k", "copied", [MONDAY, TUESDAY, WEDNESDAY, thursday]
        )
    ) == [
        (TUESDAY, 1, "delete", None),
        (WEDNESDAY, 1, "insert", None),
        (thursday, 1, "update", "v,w"),
    ]

"""Tests for the daily load across several runs, using a dataset small enough to verify by hand."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shutterhouse.errors import ConstraintError, RunOrderError
from shutterhouse.operators.audit import find_violations
from shutterhouse.operators.calendar import DaySpan
from shutterhouse.plans.reports.warehouse import build_user_overview
from shutterhouse.plans.warehouse import (
    corrections,
    erasure,
    facts,
    jobs,
    row_ids,
    sql,
    views,
)
from shutterhouse.plans.warehouse.run import load_tables, run_warehouse
from shutterhouse.schemas.collections import ALBUM
from shutterhouse.schemas.logs import LOAD_LOG, VIOLATIONS
from shutterhouse.schemas.operational import (
    ALBUMS,
    DUPLICATES,
    MEDIAFILES,
    PREFERENCES,
    TAG_LINKS,
    USERS,
)
from shutterhouse.schemas.warehouse import (
    DIM_USER,
    FACT_DUPLICATES,
    FACT_MEDIAFILE_ACTIVITY,
    FACT_TAGGING_ACTIVITY,
    FACTS,
    TAG_BRIDGE,
    WAREHOUSE_TABLES,
)
from shutterhouse.sources.store import Store, StoredTable
from shutterhouse.workspace import scratch_space
from tests.gallery import EPOCH, FIFTH, FILES, FOURTH, ROWS, SECOND, THIRD, source
from tests.helpers import (
    JOB_FAILURE,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    make_table_df,
    utc,
)

FLIPPED_PREFERENCES = {PREFERENCES: [(9, 1, False, False)]}

# File 2 is restored, user 3 is deleted and user 4 reuses their email, album 1 is renamed, and
# album 3 and all preferences are deleted.
LATER_EXTRACT_ROWS = {
    MEDIAFILES: [FILES[0], (*FILES[1][:4], None, FILES[1][5]), *FILES[2:]],
    USERS: [(1, "a@x.test", "Anna"), (2, "b@x.test", "Bo"), (4, "c@x.test", "Di")],
    ALBUMS: [(1, 1, "Renamed", *ROWS[ALBUMS][0][3:]), ROWS[ALBUMS][1]],
    PREFERENCES: [],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    for run_date, overrides in {
        THIRD: None,
        FOURTH: FLIPPED_PREFERENCES,
        FIFTH: LATER_EXTRACT_ROWS,
    }.items():
        audit = run_date == FIFTH
        run_warehouse(
            source(spark, overrides), store.root, run_date, epoch=EPOCH, audit=audit
        )
    return store


@pytest.fixture
def empty(spark, tmp_path):
    return Store(spark, str(tmp_path))


def daily_measures_by_entity(snapshot_df):
    """Return each entity's measures on the 2nd, 3rd and 4th."""
    by_entity = {}
    for entity_id, _, *measures in collect_sorted_rows(
        snapshot_df.where(F.col("full_date") <= FOURTH)
    ):
        by_entity.setdefault(entity_id, []).append(tuple(measures))
    return by_entity


def test_user_snapshot_counts_uploads_live_and_trashed_files(warehouse):
    assert daily_measures_by_entity(views.read_mediafile_activity(warehouse)) == {
        1: [(2, 2, 0), (1, 2, 1), (0, 1, 2)],
        2: [(0, 0, 0), (0, 0, 0), (1, 0, 1)],
        3: [(0, 0, 0), (0, 0, 0), (0, 0, 0)],
    }


def test_album_snapshot_includes_trashed_files(warehouse):
    stats_df = views.read_album_stats(warehouse)
    assert daily_measures_by_entity(stats_df) == {
        1: [(2, 1, 0), (3, 2, 1), (3, 2, 2)],
        2: [(0, 0, 0), (0, 0, 0), (1, 0, 1)],
        3: [(0, 0, 0), (0, 0, 0), (0, 0, 0)],
    }
    assert collect_sorted_rows(
        stats_df.where(F.col("full_date") == FIFTH), "album_id"
    ) == [(1,), (2,)]


def test_trashing_emits_tag_removed_and_restoring_emits_tag_added(warehouse):
    assert collect_sorted_rows(
        views.read_tagging_events(warehouse), "full_date", "mediafile_id", "event_type"
    ) == [
        (THIRD, 1, "Tag added"),
        (THIRD, 2, "Tag added"),
        (FOURTH, 2, "Tag removed"),
        (FIFTH, 2, "Tag added"),
    ]


def test_duplicate_pairs_are_attributed_to_first_owner_on_run_dates_only(warehouse):
    expected = [(run_date, 1, 4, 1, 1) for run_date in (THIRD, FOURTH, FIFTH)]
    assert collect_sorted_rows(views.duplicate_pairs(warehouse)) == expected


def test_preference_version_stays_current_after_source_delete(warehouse):
    assert collect_sorted_rows(views.read_preference_versions(warehouse)) == [
        (1, THIRD, FOURTH, False, 1, True, False),
        (1, FOURTH, None, True, 9, False, False),
    ]


def test_dim_album_flags_deletes_and_ignores_renames(spark, warehouse):
    albums_df = views.read_collections(warehouse, ALBUM)
    assert collect_sorted_rows(albums_df, "album_id", "name", "deleted_on") == [
        (1, "Trip", None),
        (2, "Trip", None),
        (3, "New", FIFTH),
    ]
    assert collect_sorted_rows(
        corrections.find_drift(warehouse, source(spark, LATER_EXTRACT_ROWS))
    ) == [
        ("dim_album", 1, "stale_name", "Trip", "Renamed"),
        ("dim_user", 3, "gone_from_source", None, None),
    ]


def test_reused_email_is_the_only_constraint_violation(warehouse):
    expected = [("dim_user", ["unique(email)"])] * 2
    assert (
        collect_sorted_rows(warehouse.read(VIOLATIONS), "table_name", "checks")
        == expected
    )
    full_audit_df = find_violations(warehouse.read_all(WAREHOUSE_TABLES))
    assert collect_sorted_rows(full_audit_df, "table_name", "checks") == expected


def test_load_log_counts_rows_for_all_dates_in_a_run(warehouse):
    log_df = warehouse.read(LOAD_LOG).where(
        "table_name IN ('dim_user', 'fact_mediafile_activity')"
    )
    assert [row[2:] for row in collect_sorted_rows(log_df)] == [
        *[(3, 0, 3), (6, 0, 6)],
        *[(0, 0, 3), (3, 0, 9)],
        *[(1, 1, 4), (4, 0, 13)],
    ]


def test_user_overview_reports_requested_date(warehouse):
    assert collect_sorted_rows(build_user_overview(warehouse, THIRD))[:2] == [
        ("a@x.test", "Anna", 2, 1, 1, 3, 2, True, False),
        ("b@x.test", "Bo", 0, 0, 1, 0, 0, None, None),
    ]


def test_rejects_run_date_earlier_than_last_run(spark, warehouse):
    with pytest.raises(RunOrderError, match="earlier"):
        run_warehouse(source(spark), warehouse.root, FOURTH, epoch=EPOCH)


def test_rerun_is_idempotent_except_for_event_ids(spark, warehouse):
    def collect_tables():
        tables = warehouse.read_all(WAREHOUSE_TABLES)
        tables[FACT_TAGGING_ACTIVITY] = tables[FACT_TAGGING_ACTIVITY].drop("id")
        return {table: collect_sorted_rows(df) for table, df in tables.items()}

    rows_before = collect_tables()
    events_table = warehouse[FACT_TAGGING_ACTIVITY]
    previous_max_id = events_table.highest()
    run_warehouse(
        source(spark, LATER_EXTRACT_ROWS),
        warehouse.root,
        FIFTH,
        epoch=EPOCH,
        audit=False,
    )
    assert collect_tables() == rows_before
    assert min(collect_sorted_rows(events_table.read_last_write(), "id")) > (
        previous_max_id,
    )
    assert all(
        warehouse[t].last_commit().rows == len(rows) for t, rows in rows_before.items()
    )


def test_incremental_run_does_not_scan_old_facts_or_closed_versions(
    spark, empty, monkeypatch
):
    for run_date, overrides in {THIRD: None, FOURTH: FLIPPED_PREFERENCES}.items():
        run_warehouse(
            source(spark, overrides), empty.root, run_date, epoch=EPOCH, audit=False
        )
    history_folders = {
        folder
        for table in WAREHOUSE_TABLES
        for folder in empty[table].last_commit().folders
        if table in FACTS or folder.endswith("is_current=false")
    }
    scanned_folders = set()
    original_read = StoredTable._read
    monkeypatch.setattr(
        StoredTable,
        "_read",
        lambda table, folders: scanned_folders.update(folders)
        or original_read(table, folders),
    )
    run_warehouse(source(spark, LATER_EXTRACT_ROWS), empty.root, FIFTH, epoch=EPOCH)
    assert (
        len(history_folders) > 10
        and scanned_folders
        and not scanned_folders & history_folders
    )


def test_fact_violations_are_logged_and_retained_across_runs(spark, empty):
    original_load = facts.load_fact_mediafile_activity

    def load_with_violations(*args):
        df = original_load(*args).where("total_files > 0")
        orphans_df = df.withColumn("user_key", F.lit(0))
        return (
            df.withColumn("total_files", F.lit(-1)).union(orphans_df).union(orphans_df)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(facts, "load_fact_mediafile_activity", load_with_violations)
        run_warehouse(source(spark), empty.root, SECOND, epoch=EPOCH)
    run_warehouse(source(spark), empty.root, THIRD, epoch=EPOCH)
    assert collect_sorted_rows(empty.read(VIOLATIONS), "found_on", "kinds") == [
        (SECOND, ["rule"]),
        *[(SECOND, ["unique", "reference"])] * 2,
    ]


def test_backfill_writes_one_file_per_small_partition(spark, sample_dir):
    files = [
        f
        for f in jobs.load_fact_album_stats(spark, sample_dir).inputFiles()
        if "fact_" in f
    ]
    assert len(files) == len({Path(path).parent.name for path in files}) > 50


def test_fact_row_ids_are_stable_across_loads(spark, sample_dir):
    actual_df = jobs.load_fact_row_ids(spark, sample_dir)
    expected = run_sql(sql.FACT_ROWS, sample_dir)
    assert collect_sorted_rows(
        actual_df, *expected.column_names
    ) == collect_sorted_rows(expected)
    for table_name, rows in actual_df.toArrow().to_pandas().groupby("table_name"):
        assert rows.id.is_unique and rows.first_id.is_unique and rows.first_id.min() > 0
        assert rows.sort_values("first_id").loaded_on.is_monotonic_increasing
        is_rerun = (rows.loaded_on == rows.loaded_on.max()) & (
            table_name == FACT_TAGGING_ACTIVITY.name
        )
        assert (rows.id == rows.first_id)[~is_rerun].all()
        assert (rows.id > rows.first_id.max())[is_rerun].all()


def test_id_lineage_avoids_shuffle_for_partitions_written_once(spark, empty):
    fact_table = empty[FACT_MEDIAFILE_ACTIVITY]
    commits_by_date = {}
    for run_number, run_date in enumerate((SECOND, THIRD), start=1):
        fact_table.append(
            make_table_df(
                spark, fact_table.table, [(run_number, run_number, 7, 0, 0, 0)]
            )
        )
        commits_by_date[run_date] = fact_table.last_commit()
    lineage_df = row_ids.with_first_ids(fact_table, commits_by_date)
    assert (
        "Exchange" not in get_physical_plan(lineage_df)
        and get_physical_plan(lineage_df).count("FileScan") == 2
    )
    assert collect_sorted_rows(lineage_df, "loaded_on", "first_id", "id") == [
        (SECOND, 1, 1),
        (THIRD, 2, 2),
    ]


def test_detects_ids_changed_or_duplicated_by_partition_overwrite(spark, empty):
    fact_table = empty[FACT_DUPLICATES]

    def overwrite_partition(*ids):
        rows = [
            (id_, 1, 1, 1, mediafile2_key, 1)
            for mediafile2_key, id_ in enumerate(ids, start=2)
        ]
        action = F.expr(
            f"if(id > {fact_table.highest()}, 'inserted', 'kept') AS action"
        )
        fact_table.replace_slices(
            make_table_df(spark, fact_table.table, rows).select("*", action), [1]
        )
        return fact_table.last_commit()

    def collect_id_lineage():
        columns = ("mediafile2_key", "loaded_on", "first_id", "id")
        return collect_sorted_rows(
            row_ids.with_first_ids(fact_table, commits_by_date), *columns
        )

    commits_by_date = {SECOND: overwrite_partition(1), THIRD: overwrite_partition(1, 2)}
    assert collect_id_lineage() == [(2, SECOND, 1, 1), (3, THIRD, 2, 2)]
    overwrite_partition(1, 9, 9)
    assert collect_id_lineage() == [
        (2, SECOND, 1, 1),
        (3, THIRD, 2, 9),
        (4, None, None, 9),
    ]
    with pytest.raises(ConstraintError, match="have the id 9"):
        row_ids.require_unique_ids(fact_table)


def read_files_as_text(folder):
    tables = (pq.ParquetFile(path).read() for path in Path(folder).rglob("*.parquet"))
    return "".join(str(table.to_pylist()) for table in tables)


def test_anonymization_leaves_no_deleted_user_pii_outside_returned_folders(
    spark, empty
):
    for run_date, overrides in {
        THIRD: None,
        FOURTH: LATER_EXTRACT_ROWS,
        FIFTH: LATER_EXTRACT_ROWS,
    }.items():
        run_warehouse(source(spark, overrides), empty.root, run_date, epoch=EPOCH)
    for folder in erasure.anonymize_deleted_users(
        empty, source(spark, LATER_EXTRACT_ROWS)[USERS].where("id <> 4")
    ):
        shutil.rmtree(folder)
    stored_text = read_files_as_text(empty.root)
    assert "b@x.test" in stored_text and not any(
        pii in stored_text for pii in ("c@x.test", "Cy", "Di")
    )
    assert (
        collect_sorted_rows(empty.read(VIOLATIONS), "found_on")
        == [(FOURTH,)] * 2 + [(FIFTH,)] * 2
    )


def test_anonymization_job_retains_only_anonymized_dimension_files(spark, sample_dir):
    with scratch_space(spark):
        files = jobs.anonymize_departed_users(spark, sample_dir).inputFiles()
        remaining_files = (
            Path(files[0].removeprefix("file://")).parents[3].rglob("*.parquet")
        )
        assert len(list(remaining_files)) == len(files)


def test_load_fails_on_reversed_duplicate_pair(spark, empty):
    with pytest.raises(JOB_FAILURE, match="smaller_file_first"):
        load_tables(
            empty, source(spark, {DUPLICATES: [(1, 4, 1)]}), THIRD, [FACT_DUPLICATES]
        )


def test_failed_run_blocks_later_dates_and_keeps_commits_on_resume(spark, empty):
    self_pair = {DUPLICATES: [(1, 4, 4)]}
    with pytest.raises(JOB_FAILURE, match="smaller_key_first"):
        run_warehouse(source(spark, self_pair), empty.root, THIRD, epoch=EPOCH)
    assert empty.read(FACT_DUPLICATES).isEmpty() and empty.read(LOAD_LOG).isEmpty()
    with pytest.raises(RunOrderError, match="unfinished"):
        run_warehouse(source(spark), empty.root, FOURTH, epoch=EPOCH)
    dim_user_commit = empty[DIM_USER].last_commit()
    metrics_df = run_warehouse(
        source(spark), empty.root, THIRD, epoch=EPOCH, audit=False
    )
    assert empty[DIM_USER].last_commit() == dim_user_commit
    assert (
        metrics_df.where("rows_inserted = rows_after AND rows_after > 0").count() == 11
    )


def test_same_day_rerun_replaces_events_but_keeps_duplicate_pairs(spark, empty):
    for overrides in (None, {TAG_LINKS: [(1, 1, 1)], DUPLICATES: [(2, 1, 2)]}):
        tables = [FACT_TAGGING_ACTIVITY, FACT_DUPLICATES]
        counts = load_tables(
            empty, source(spark, overrides), THIRD, tables, epoch=EPOCH
        )
    events_df = views.read_tagging_events(empty)
    assert collect_sorted_rows(events_df, "mediafile_id", "event_type") == [
        (1, "Tag added"),
        (2, "Tag removed"),
    ]
    tagging_counts = counts[FACT_TAGGING_ACTIVITY]
    assert [
        tagging_counts[name] for name in ("deleted", "tags_added", "tags_removed")
    ] == [2, 1, 1]
    assert collect_sorted_rows(views.duplicate_pairs(empty), "mediafile_2_id") == [
        (2,),
        (4,),
    ]


def test_surrogate_keys_of_closed_versions_are_not_reused(spark, empty):
    for run_date, links in {
        SECOND: [(1, 1, 1)],
        THIRD: [],
        FOURTH: [(1, 1, 1)],
    }.items():
        load_tables(empty, source(spark, {TAG_LINKS: links}), run_date, [TAG_BRIDGE])
    assert len(set(collect_sorted_rows(empty.read(TAG_BRIDGE), "id"))) == 2


def test_loaded_snapshot_changes_only_when_restated(spark, empty):
    late_source = source(
        spark, {MEDIAFILES: [*FILES, (5, 3, "u/5", False, None, utc("2024-01-02"))]}
    )
    for tables in (source(spark), late_source):
        load_tables(empty, tables, THIRD, [FACT_MEDIAFILE_ACTIVITY], epoch=EPOCH)
    date_range = DaySpan(THIRD, THIRD)
    restated_df = corrections.restate_activity(
        empty, late_source[MEDIAFILES], date_range
    )
    assert collect_sorted_rows(restated_df) == [(3, THIRD, "updated", 0, 1, 0, 0)]
    assert daily_measures_by_entity(views.read_mediafile_activity(empty))[3] == [
        (0, 0, 0),
        (0, 1, 0),
    ]
    assert corrections.restate_activity(
        empty, late_source[MEDIAFILES], date_range
    ).isEmpty()


def test_restatement_skips_dates_not_yet_loaded(spark, empty):
    tables = source(spark)
    load_tables(empty, tables, THIRD, [FACT_MEDIAFILE_ACTIVITY], epoch=EPOCH)
    assert corrections.restate_activity(
        empty, tables[MEDIAFILES], DaySpan(FIFTH, FIFTH)
    ).isEmpty()
    load_tables(empty, tables, FIFTH, [FACT_MEDIAFILE_ACTIVITY], epoch=EPOCH)
    loaded_dates_df = (
        views.read_mediafile_activity(empty).select("full_date").distinct()
    )
    assert collect_sorted_rows(loaded_dates_df) == [
        (SECOND,),
        (THIRD,),
        (FOURTH,),
        (FIFTH,),
    ]


def test_duplicate_pair_loads_after_dimension_gap_is_repaired(spark, empty):
    tables = [*corrections.WATERMARKED_DIMENSIONS, FACT_DUPLICATES]
    load_tables(
        empty, source(spark, {MEDIAFILES: FILES[1:]}), THIRD, tables, epoch=EPOCH
    )
    assert collect_sorted_rows(
        corrections.repair_gaps(empty, source(spark), THIRD)
    ) == [("dim_mediafile", 1, True)]
    assert corrections.repair_gaps(empty, source(spark), THIRD).isEmpty()
    counts = load_tables(empty, source(spark), FOURTH, [FACT_DUPLICATES], epoch=EPOCH)
    assert counts[FACT_DUPLICATES]["swapped"] == 1
    assert collect_sorted_rows(views.duplicate_pairs(empty)) == [(FOURTH, 1, 4, 1, 1)]

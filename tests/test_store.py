"""Tests for atomic table writes and scratch space cleanup."""

import os
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shutterhouse import errors, workspace
from shutterhouse.frames import run_concurrently
from shutterhouse.plans.steps import run_steps
from shutterhouse.schemas.operational import MEDIAFILES, USERS
from shutterhouse.schemas.table import Table
from shutterhouse.sources.journal import Journal
from shutterhouse.sources.store import Store
from tests.helpers import collect_sorted_rows, make_table_df

FACT = Table(
    "fact",
    {"id": "bigint", "day": "bigint", "note": "string"},
    nullable=("note",),
    partition_by="day",
)
FIRST_ROWS = [(1, 1, "a"), (2, 2, None)]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store[FACT].append(make_table_df(spark, FACT, FIRST_ROWS))
    return store


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(USERS).dtypes == list(USERS.columns.items())
    assert store.read(USERS).isEmpty() and store[USERS].highest() == 0


def test_table_can_be_overwritten_from_its_own_snapshot(store):
    snapshot_df = store.read(FACT)
    store[FACT].replace(snapshot_df.filter("id = 1"))
    assert collect_sorted_rows(store.read(FACT)) == FIRST_ROWS[:1]
    assert collect_sorted_rows(snapshot_df) == FIRST_ROWS


def test_empty_overwrite_clears_partition_and_keeps_id_high_water_mark(spark, store):
    store[FACT].replace_slices(make_table_df(spark, FACT, []), [2])
    assert collect_sorted_rows(store.read(FACT)) == FIRST_ROWS[:1]
    assert store[FACT].read_slices([2]).isEmpty()
    assert store[FACT].highest() == 2


def test_failed_write_leaves_table_unchanged(store):
    failing_df = store.read(FACT).withColumn(
        "note", F.when(F.col("id") == 2, F.raise_error("broken"))
    )
    with pytest.raises(PySparkException):
        store[FACT].replace(failing_df)
    assert collect_sorted_rows(store.read(FACT)) == FIRST_ROWS


def test_append_rejects_null_in_required_column(spark, store):
    with pytest.raises(errors.ConstraintError):
        store[FACT].append(make_table_df(spark, FACT, [(None, 3, "c")]))
    assert collect_sorted_rows(store.read(FACT)) == FIRST_ROWS


def test_read_rejects_schema_mismatch(store):
    with pytest.raises(errors.SchemaMismatchError):
        store.read(replace(FACT, columns={"id": "string", "day": "bigint"}))


def test_compaction_preserves_rows_and_retains_old_folders(spark, store):
    store[FACT].append(make_table_df(spark, FACT, [(3, 2, "c")]))
    store[FACT].compact()
    assert collect_sorted_rows(store.read(FACT)) == [*FIRST_ROWS, (3, 2, "c")]
    assert len(store.read(FACT).inputFiles()) == 2
    assert [os.path.isdir(folder) for folder in store[FACT].unused_folders()] == [
        True,
        True,
    ]


def test_journal_is_shared_across_instances_and_rejects_conflicting_write(
    spark, tmp_path
):
    writer = Journal(spark, str(tmp_path))
    reader = Journal(spark, str(tmp_path))
    for index in range(11):
        assert len(reader) == len(Journal(spark, str(tmp_path))) == index
        writer.append({"n": index}, after=index)
    with pytest.raises(errors.ConcurrentWriteError):
        reader.append({"n": "late"}, after=10)
    assert reader.records()[-1] == {"n": 10}


def test_no_step_starts_after_a_failure(store):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_steps(
            store,
            {USERS: lambda: 1 / 0, MEDIAFILES: lambda: started.append(MEDIAFILES)},
        )
    assert not started


def test_named_run_is_idempotent(spark, store):
    run_store = store.for_run("nightly")
    steps = {
        FACT: lambda: run_store[FACT].append(make_table_df(spark, FACT, [(3, 3, "c")]))
    }
    assert run_steps(run_store, steps) == run_steps(run_store, steps)
    assert store.read(FACT).count() == 3


def test_scratch_space_deletes_only_its_own_files(spark):
    outside_df = workspace.materialize(spark.range(3), "outside")
    with workspace.scratch_space(spark):
        inside_dfs = run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3), "inside")] * 2
        )
        files = [
            path.removeprefix("file://")
            for df in inside_dfs
            for path in df.inputFiles()
        ]
        assert all(
            path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in files
        )
        assert all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
    assert outside_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(errors.ShutterhouseError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)

"""Tests for the key deduplication and scratch space handling shared by all corpus operators."""

import os

from shutterhouse.frames import create_local_df
from shutterhouse.llm.corpus import deduplicate_by_key, stored_result
from shutterhouse.workspace import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")]
    docs_df = create_local_df(spark, rows, "doc_id bigint, row string")
    assert collect_sorted_rows(deduplicate_by_key(docs_df)) == [(1, "b"), (2, None)]


def test_does_not_shuffle_texts_when_ids_are_unique(spark):
    docs_df = create_local_df(spark, [(1, "a"), (2, "a")], "doc_id bigint, text string")
    assert "Exchange" not in get_physical_plan(deduplicate_by_key(docs_df))


def test_stored_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @stored_result
    def double_ids(df):
        intermediate_files.extend(
            (materialized_df := materialize(df, "step")).inputFiles()
        )
        return materialized_df.selectExpr("2 * id AS id")

    result_df = double_ids(spark.range(3))
    assert collect_sorted_rows(result_df) == [(0,), (2,), (4,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in result_df.inputFiles()
    )
    assert intermediate_files and not any(
        os.path.exists(path.removeprefix("file://")) for path in intermediate_files
    )

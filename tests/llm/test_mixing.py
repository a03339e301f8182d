"""Tests that distributed source mixing matches sequential weighted fair queuing."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from shutterhouse.llm import jobs
from shutterhouse.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import with_conflicting_columns

DDL = "doc_id bigint, text string, source string"


def make_weights_df(spark, weights):
    return create_local_df(spark, list(weights.items()), "source string, weight double")


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "a10", "a2", "🙂", "～", "b"]
    docs_df = create_local_df(
        spark, [(n, "", source) for n, source in enumerate(sources)], DDL
    )
    expected = {"B": 5, "a10": 2, "a2": 1, "b": 5, "～": 2, "🙂": 1, None: 5}
    assert (
        dict(collect_sorted_rows(assign_round_robin_weights(docs_df, (5, 2, 1))))
        == expected
    )


def test_range_partitioned_mix_matches_single_queue_order(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "small", "tiny", None], [70, 12, 3, 15], k=900)
    rows = [
        (n, "w " * rng.randrange(1, 30), source) for n, source in enumerate(sources)
    ]
    docs_df = create_local_df(spark, rows, DDL)
    weights_df = make_weights_df(
        spark, {"big": 2.0, "small": 2.0, "tiny": 9.0, None: 0.5}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = plan_mix(docs_df, weights_df, budget_share=1.5, max_passes=2)

    source_sizes, targets = (
        dict(collect_sorted_rows(plan_df, "source", name))
        for name in ("source_size", "target")
    )
    budget = 1.5 * sum(source_sizes.values())
    assert all(
        targets[source] == 2 * source_sizes[source] for source in ("tiny", "small")
    )
    assert targets["big"] == pytest.approx(4 * targets[None])
    assert sum(targets.values()) == pytest.approx(budget)

    candidates_df = docs_df.select(
        "doc_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("pass")
    )
    cumulative_sizes, finish_times = Counter(), []
    for *_, doc_id in collect_sorted_rows(
        candidates_df.select("pass", F.xxhash64(F.lit(0), "pass", "doc_id"), "doc_id")
    ):
        cumulative_sizes[sources[doc_id]] += (size := len(rows[doc_id][1].split()))
        finish_times.append(
            (cumulative_sizes[sources[doc_id]] / targets[sources[doc_id]], doc_id, size)
        )
    expected_offsets = defaultdict(list)
    next_offset = 0
    for _, doc_id, size in sorted(finish_times):
        expected_offsets[doc_id] += [next_offset] * (next_offset + size <= budget)
        next_offset += size
    assert dict(collect_sorted_rows(plan_df, "doc_id", "offsets")) == expected_offsets
    expected_order = sorted(
        (offset, doc_id)
        for doc_id, offsets in expected_offsets.items()
        for offset in offsets
    )
    assert [row.doc_id for row in apply_mix(docs_df, plan_df).collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_handles_edge_case_rows_unweighted_sources_and_oversized_budget(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (3, "w " * 200_000, "a"),
        (4, "x y", "unweighted"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, [*rows, *rows, (None, "x", "a")], DDL), "size", "queue"
    )
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, {"a": 1.0, "blank": 1.0}),
        budget_share=9,
        max_passes=2,
    )
    assert collect_sorted_rows(plan_df, "doc_id", "size", "target", "taken") == [
        (1, 0, 400_000, 0),
        (2, 0, 0, 0),
        (3, 200_000, 400_000, 400_000),
        (4, 2, 0, 0),
    ]
    assert jobs.plan_standard_mix(create_local_df(spark, [], DDL)).isEmpty()


def test_each_source_is_within_one_document_of_target(spark, sample_dir):
    report_df = jobs.source_mixing(spark, sample_dir)
    assert report_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    source_stats_df = report_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size")
    )
    assert all(
        abs(sampled - target) <= max_size
        for _, target, sampled, max_size in source_stats_df.collect()
    )

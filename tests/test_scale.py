"""Test the physical plan properties that jobs need to scale to large and skewed data."""

import pytest
from pyspark.sql import functions as F

from shutterhouse.operators import overlap
from shutterhouse.operators.calendar import DaySpan
from shutterhouse.operators.merge import append_above_watermark, upsert
from shutterhouse.operators.ranking import top_n_per_group
from shutterhouse.operators.skew import (
    group_size,
    prepare_skew_join_lookup,
    with_group_totals,
)
from shutterhouse.operators.snapshots import compute_running_totals
from shutterhouse.operators.versions import merge_scd2_membership
from shutterhouse.plans.history import jobs as history
from shutterhouse.plans.ingest import merges
from shutterhouse.plans.quality import jobs as quality
from shutterhouse.plans.reports import jobs as reports
from shutterhouse.plans.warehouse.dimensions import build_collection_members
from shutterhouse.plans.warehouse.facts import build_file_snapshot
from shutterhouse.schemas.collections import TAG
from shutterhouse.schemas.operational import MEDIAFILES, USERS
from shutterhouse.sources.extracts import read_latest_extract
from tests.helpers import day, get_physical_plan, collect_sorted_rows, settings

LARGE_SCALE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def latest(spark, sample_dir):
    return read_latest_extract(spark, sample_dir, USERS, MEDIAFILES)


@pytest.fixture
def skewed(spark):
    """Return skewed tags where user 0 owns a third of the rows."""
    return spark.range(90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS user_id", "md5(CAST(id AS string)) AS name"
    )


def largest_partition_fraction(df):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_watermark_and_date_filters_are_pushed_down(latest):
    files_df = latest[MEDIAFILES].select("id", "uploaded_datetime")
    plan = get_physical_plan(
        append_above_watermark(files_df.limit(0), files_df, "id", mark=1234)
    )
    assert (
        "GreaterThan(id,1234)" in plan
        and f"EqualTo(extract_date,{latest.date})" in plan
    )
    assert "object_storage_url" not in plan


def test_multi_year_snapshot_scans_inputs_once_and_never_shuffles_dense_rows(latest):
    users_df = latest[USERS].selectExpr("id AS user_id")
    date_range = DaySpan(day("2015-01-01"), latest.date)
    plan = get_physical_plan(
        build_file_snapshot(users_df, latest[MEDIAFILES], "user_id", date_range)
    )
    assert plan.count("FileScan") == 2
    assert "Exchange" not in plan[: plan.index("explode(sequence")]


def test_group_totals_distribute_hot_key_across_partitions(skewed):
    totals_df = with_group_totals(skewed, ["user_id"], "id", {"size": group_size()})
    assert largest_partition_fraction(totals_df) < 0.1
    assert collect_sorted_rows(totals_df.groupBy("size").count()) == [
        (1, 60_000),
        (30_000, 30_000),
    ]


def test_dimension_lookup_uses_skew_join(spark, skewed):
    dim_user_df = spark.range(90_000).selectExpr(
        "id + 1 AS id", "id % 90000 AS user_id"
    )
    members_df = build_collection_members(TAG, skewed, dim_user_df, day("2024-01-01"))
    assert len(members_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(members_df)


def test_aggregated_lookup_uses_skew_join(skewed):
    counts_df = prepare_skew_join_lookup(skewed.groupBy("user_id").count(), "user_id")
    joined_df = skewed.join(counts_df, "user_id")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_deferred_elements_of_large_set_are_distributed_across_partitions(spark):
    candidates_df = spark.range(3).selectExpr(
        "0L AS set_a", "id AS set_b", "60000L AS held"
    )
    probe_df = spark.range(60_000).selectExpr(
        "id div 60000 AS set_a", "id AS element", "true AS is_held", "60000L AS held"
    )
    deferred_df = overlap._join_deferred_elements(candidates_df, probe_df)
    assert (
        deferred_df.count() == 180_000 and largest_partition_fraction(deferred_df) < 0.1
    )


@pytest.mark.parametrize("versioned", [False, True])
def test_existing_rows_are_not_shuffled_after_merge(skewed, versioned):
    target_df = skewed
    source_df = skewed.selectExpr("user_id", "if(id < 5, id || '', name) AS name")
    if versioned:
        validity_exprs = (
            "date '2024-01-01' AS start_date",
            "date(NULL) AS end_date",
            "true AS is_current",
        )
        versions_df = target_df.selectExpr("*", *validity_exprs)
        merged_df = merge_scd2_membership(
            versions_df, source_df, ["name"], day("2024-02-01")
        )
    else:
        merged_df = upsert(target_df, source_df, ["name"], ["user_id"])
    ids_by_name = dict(collect_sorted_rows(merged_df, "name", "id"))
    assert (
        ids_by_name.items() > dict(collect_sorted_rows(target_df, "name", "id")).items()
    )
    assert len(set(ids_by_name.values())) == 90_005
    plan = get_physical_plan(merged_df).partition("Initial Plan")[0]
    assert "Exchange" not in plan[: plan.index("FullOuter")]
    assert plan.count("ReusedExchange") == 2


def test_running_totals_do_not_generate_intermediate_dates(spark):
    """Generating one row per entity per day would produce almost sixty billion rows."""
    entities_df = spark.range(20_000)
    dates = [day("2000-01-01"), day("9999-01-01")]
    changes_df = entities_df.selectExpr("id", "date '2024-01-01' AS day", "1 AS n")
    totals_df = (
        compute_running_totals(entities_df, changes_df, "id", dates, ["n"])
        .groupBy("full_date")
        .sum("n")
    )
    assert collect_sorted_rows(totals_df) == list(zip(dates, [0, 20_000]))


def test_sort_merge_join_uses_url_hash_as_leading_key(latest):
    files_df = latest[MEDIAFILES]
    lists_df = files_df.selectExpr(
        merges.URL, "'Trip' AS album_names", "'' AS tag_names"
    )
    resolved_df = merges.resolve_list_names(lists_df, files_df)
    assert "SortMergeJoin [_url_hash" in get_physical_plan(resolved_df)
    assert collect_sorted_rows(resolved_df, "mediafile_id") == collect_sorted_rows(
        files_df, "id"
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["user_id"], ["name"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "job",
    [
        history.diff_extracts,
        quality.check_unique,
        quality.check_foreign_keys,
        reports.user_library_profile,
        reports.upload_sessions,
        reports.upload_cohort_retention,
        reports.rolling_active_uploaders,
        reports.tag_cooccurrence,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert operator not in plan

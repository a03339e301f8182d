"""Test that surrogate keys are unique, deterministic and independent of partitioning."""

import pytest

from shutterhouse.operators.keys import (
    assign_sequential_keys,
    highest,
    assign_sparse_keys,
)
from tests.helpers import collect_sorted_rows, settings


@pytest.fixture
def pairs(spark):
    """Return skewed composite keys, half of which have the same value in the first column."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 7, id * 1000) AS a", "-id AS b"
    )


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_sequential_keys_are_contiguous_above_offset(spark, pairs, partitions):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        keyed_df = assign_sequential_keys(pairs.repartition(5), ["a", "b"], above=2**40)
    assert [key for _, _, key in collect_sorted_rows(keyed_df)] == list(
        range(2**40 + 1, 2**40 + 20_001)
    )


def test_sparse_keys_are_unique_and_deterministic(pairs):
    keyed_rows = collect_sorted_rows(assign_sparse_keys(pairs, ["a", "b"], above=100))
    keys = {key for _, _, key in keyed_rows}
    assert len(keys) == 20_000 and min(keys) > 100
    assert (
        collect_sorted_rows(
            assign_sparse_keys(pairs.repartition(3), ["a", "b"], above=100)
        )
        == keyed_rows
    )


def test_empty_input_produces_no_keys(pairs):
    assert assign_sequential_keys(pairs.filter("a < 0"), ["a", "b"]).isEmpty()
    assert highest(pairs.filter("a < 0"), "a") == 0

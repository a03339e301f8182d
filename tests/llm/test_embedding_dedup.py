"""Tests that the int8 prefilter is a valid upper bound and deduplication matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.llm import int8_tiles, jobs, sql
from shutterhouse.llm.embedding_dedup import near_duplicate_vectors
from tests.helpers import collect_sorted_rows
from tests.llm import corpora

DDL = "vec_id bigint, embedding array<double>, label int"


def cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).standard_t(5, (200, dimensions))
    batch = pa.record_batch(
        {"embedding": list(vectors), "dimensions": [dimensions] * 200}
    )
    (quantized,) = int8_tiles.quantise([batch])
    arrays = (
        np.array(quantized[name].to_pylist()) for name in ("codes", "scale", "error")
    )
    slack = int8_tiles.cosine_upper_bounds(
        *arrays, slice(None), slice(None)
    ) - cosine_similarities(vectors)
    assert slack.min() >= 0 and slack.mean() < 0.05


@pytest.mark.parametrize("block_values", [1 << 18, 2000])
def test_pairs_near_threshold_match_brute_force(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 8))[rng.integers(150, size=900)]
    vectors += rng.normal(0, 0.16, vectors.shape)
    vectors[800:] = vectors[rng.integers(5, size=100)]
    labels = (rng.random(900) < 0.1).astype(int)
    adjacency = (
        (cosine_similarities(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    component_ids = corpora.min_component_ids(900, np.argwhere(adjacency).tolist())
    df = create_local_df(
        spark, list(zip(range(900), vectors.tolist(), labels.tolist())), DDL
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(df, block_values=block_values)
    ) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(900)
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vector, 1) for vector in invalid_vectors] * 2 + [([1.0, 1.0], None)] * 2
    rows += [
        ([1.0, 1.0], 2),
        ([1.0, 1.0, 0.0], 1),
        ([1e300, 1e300], 1),
        ([1e-300, 1e-300], 1),
    ]
    result_df = near_duplicate_vectors(
        create_local_df(spark, [(i, *row) for i, row in enumerate(rows)], DDL)
    )
    singletons = [(i, 0, i, True) for i in range(16)]
    assert collect_sorted_rows(result_df) == [
        *singletons,
        (16, 1, 16, True),
        (17, 1, 16, False),
    ]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert (
        collect_sorted_rows(near_duplicate_vectors(create_local_df(spark, [], DDL)))
        == []
    )
    df = create_local_df(spark, [(7, [1.0], 1), (7, [1.0], 1), (None, [1.0], 1)], DDL)
    result_df = near_duplicate_vectors(
        corpora.with_conflicting_columns(df, "id", "kept", "block")
    )
    assert collect_sorted_rows(result_df) == [(7, 0, 7, True)]


def test_job_matches_reference_sql(spark, large_sample_dir):
    result_df = jobs.embedding_near_dedup(spark, large_sample_dir)
    corpora.assert_matches_corpus_sql(
        result_df, sql.NEAR_DUPLICATE_VECTORS_SQL, large_sample_dir
    )

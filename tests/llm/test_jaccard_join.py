"""Tests that the token-group matrix Jaccard join has no false negatives or false positives."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shutterhouse.llm import jaccard_join, jobs, sql
from shutterhouse.llm.jaccard_join import near_duplicate_classes
from tests.helpers import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def brute_force(texts, width, threshold):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        num_shingles = max(len(words) - width + 1, bool(words))
        shingle_sets.append(
            {tuple(words[start : start + width]) for start in range(num_shingles)}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            corpora.min_component_ids(len(shingle_sets), edges),
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, 0.5), (4, 0.85), (5, 0.8), (2, 1.0)]
)
def test_chained_edits_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    footer = random_words(rng, 14)
    texts = [random_words(rng, rng.choice([1, 3, 12, 60, 150])) for _ in range(25)]
    texts += [text + footer for text in texts]
    for _ in range(250):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(6)))
    rng.shuffle(texts)
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ab É",
        "aB\nÉ",
        "ab é",
        "la " * 50,
    ]
    result_df = near_duplicate_classes(
        documents(spark, texts), width, threshold, group_tokens=300
    )
    assert collect_sorted_rows(result_df) == brute_force(texts, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = [
        ("a", 85),
        ("a", 100),
        ("b", 84),
        ("b", 99),
        ("c", 85_000),
        ("c", 100_000),
    ]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in doc_specs
    ]
    result_df = near_duplicate_classes(documents(spark, texts), 1, 0.85)
    assert [component_id for *_, component_id in collect_sorted_rows(result_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_group_pairs = jaccard_join._group_pairs

    def spy_group_pairs(groups, share):
        pairs_df = original_group_pairs(groups, share)
        candidate_counts.append(
            pairs_df.selectExpr("sum(size(queries) * size(members))").first()[0] or 0
        )
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_group_pairs", spy_group_pairs)
    rng = random.Random(0)
    base_words = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(4000)]
    result_df = near_duplicate_classes(documents(spark, texts))
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert candidate_counts[0] < 0.02 * len(set(texts)) ** 2


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert collect_sorted_rows(near_duplicate_classes(documents(spark, []))) == []
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "A B"]), "id", "size", "component_id"
    )
    assert collect_sorted_rows(near_duplicate_classes(docs_df.union(docs_df))) == [
        (0, 1, 0),
        (1, 1, 0),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    report_df = jobs.ngram_jaccard_join(spark, sample_dir)
    corpora.assert_matches_corpus_sql(
        report_df, sql.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir
    )

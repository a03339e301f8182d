"""Tests that level-wise doubling finds the same duplicate word windows as brute force."""

import random
import re

import pytest

from shutterhouse.llm import jobs, sql
from shutterhouse.llm.substring_dedup import remove_repeated_passages
from shutterhouse.llm.words import WORD_PATTERN
from tests.helpers import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def brute_force(texts, window):
    seen_ngrams, results = set(), []
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, text or "")
        ngrams = [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for i in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
        seen_ngrams.update(ngrams)
    return results


def run_substring_dedup(spark, texts, *args):
    result_df = remove_repeated_passages(documents(spark, texts), *args)
    return collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")


@pytest.mark.parametrize(("window", "doublings"), [(1, 2), (9, 0), (9, 2), (21, 5)])
def test_matches_brute_force_across_window_sizes_and_depths(spark, window, doublings):
    rng = random.Random(window)
    fragments = [random_words(rng, rng.randrange(40), vocabulary=3) for _ in range(12)]
    texts = [
        rng.choice(" \n\t").join(
            apply_random_edits(rng, sum(rng.choices(fragments, k=3), []), 2)
        )
        for _ in range(50)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:5], "la " * 100, "la " * 30]
    assert run_substring_dedup(spark, texts, window, doublings) == brute_force(
        texts, window
    )


def test_removes_only_full_window_matches_from_later_documents(spark):
    long_doc = random_words(random.Random(0), 120_000)
    texts = [
        long_doc + long_doc[:80],
        long_doc[500:549],
        ["new", *long_doc[100_000:100_050], "end"],
        long_doc,
    ]
    texts = [" ".join(words) for words in texts]
    assert [row[2] for row in run_substring_dedup(spark, texts)] == [0, 0, 50, 120_000]


def test_long_words_differing_by_one_byte_are_not_duplicates(spark):
    texts = [
        f"{'x' * prefix_length}{letter}{'x' * 9}"
        for prefix_length in range(70)
        for letter in "aA\0"
    ]
    assert run_substring_dedup(spark, texts, 1) == brute_force(texts, 1)


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert run_substring_dedup(spark, []) == []
    docs_df = with_conflicting_columns(
        documents(spark, ["a  b c"]), "spans", "n_words", "probes", "hash"
    )
    result_df = remove_repeated_passages(docs_df.union(docs_df), 2)
    assert collect_sorted_rows(result_df, "hash", "n_words", "kept_text") == [
        ("in the way", 3, "a b c")
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    report_df = jobs.substring_dedup(spark, sample_dir)
    corpora.assert_matches_corpus_sql(report_df, sql.SUBSTRING_DEDUP_SQL, sample_dir)

"""Tests that the run-length index and suffix array deduplication match brute force."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterhouse.llm import jobs
from shutterhouse.llm.arrays import byte_view
from shutterhouse.llm.run_index import build_index, matching_statistics, suffix_array
from shutterhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def brute_force(texts, length):
    """Return the removed spans and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    results = []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if ngram_counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def run_suffix_dedup(spark, texts, *args, **kwargs):
    result_df = remove_repeated_bytes(documents(spark, texts), *args, **kwargs)
    return [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "spans", "kept_bytes")
    ]


def build_phrase_index(phrases, counts):
    return build_index(*byte_view(pa.array(phrases)), np.array(counts))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=80))
def test_suffixes_are_sorted(symbols):
    order, ranks = suffix_array(np.array(symbols, np.int16))
    assert list(order) == sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert list(ranks[order]) == list(range(len(symbols)))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=20), st.integers(1, 3)),
        min_size=1,
    )
)
def test_matching_statistics_return_longest_non_self_matches(phrase_counts):
    suffixes = [
        p[pos:]
        for p, count in phrase_counts
        for pos in range(len(p))
        for _ in range(count)
    ]
    expected = [
        sorted(
            [0, *(len(commonprefix([phrase[pos:], suffix])) for suffix in suffixes)]
        )[-2]
        for phrase, _ in phrase_counts
        for pos in range(len(phrase) + 1)
    ]
    assert (
        list(matching_statistics(build_phrase_index(*zip(*phrase_counts)))) == expected
    )


def test_duplicate_phrases_do_not_increase_run_count():
    unique_index, duplicated_index = (
        build_phrase_index(["banana", "bandana"], [count, 1]) for count in (1, 10**12)
    )
    assert len(unique_index.run_symbols) == len(duplicated_index.run_symbols)


@pytest.mark.parametrize("length", [1, 7, 30])
def test_repetitive_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randrange(45))) for _ in range(25)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, "q" * length, "z" * (length + 1), "xy" * 400]
    assert run_suffix_dedup(spark, texts, length) == brute_force(texts, length)


def test_frequent_passage_is_deduplicated_across_small_indexes(spark):
    rng = random.Random(1)
    passage = random_words(rng, 30)
    texts = [
        " ".join(random_words(rng, 9) + apply_random_edits(rng, passage, 1))
        for _ in range(300)
    ]
    assert run_suffix_dedup(spark, texts, 60, index_bytes=1200) == brute_force(
        texts, 60
    )


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    noise = random.Random(2).randbytes(300_000).hex()
    exact_length = noise[:200]
    too_short = noise[1000:1199]
    split_passage = noise[2000:2300]
    texts = [
        f"{noise[3000:]}<{exact_length}>{noise[70_000:70_400]}",
        exact_length,
        too_short,
        f"({too_short})",
    ]
    texts += [split_passage[:150], split_passage[150:], split_passage]
    actual = run_suffix_dedup(spark, texts)
    assert actual == brute_force(texts, 200)
    assert [len(spans) for spans, _ in actual] == [3, 1, 0, 0, 0, 0, 0]


def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeated_bytes(documents(spark, ["1é-same-é2", "3ũ-same-è4"]), 6)
    assert collect_sorted_rows(result_df, "kept_text", "kept_bytes")[0] == (
        "12",
        "1é2".encode(),
    )
    assert (
        get_physical_plan(result_df.filter("kept_text <> ''")).count("EvalPython") == 1
    )


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert run_suffix_dedup(spark, []) == []
    docs_df = with_conflicting_columns(
        documents(spark, ["one two three"]), "spans", "kept_text", "id", "copies"
    )
    result_df = remove_repeated_bytes(docs_df.union(docs_df), 4)
    assert collect_sorted_rows(result_df, "id", "spans", "kept_text") == [
        ("in the way", [], "one two three")
    ]


def test_job_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (doc_id, len(text.encode()), len(text.encode()) - len(kept_bytes), len(spans))
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force(texts, 200)
        )
    ]
    report_df = jobs.suffix_array_dedup(spark, sample_dir)
    assert (
        collect_sorted_rows(report_df, "doc_id", "n_bytes", "n_removed", "n_spans")
        == expected
    )

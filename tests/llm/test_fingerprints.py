"""Tests that Merkle root hashes identify equal texts and tree diffs locate edits."""

import random
from collections import Counter

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.llm.fingerprints import compare_trees, merkle_tree
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def compare_pairs(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = with_conflicting_columns(
        create_local_df(spark, rows, "at int, old string, new string"), "likeness"
    )
    result_df = pairs_df.select(
        "at", compare_trees(merkle_tree("old"), merkle_tree("new"))
    )
    return [diff for _, diff in collect_sorted_rows(result_df)]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\r\nb",
        "a\nb\n",
        "\na\nb",
        "z" * 2**21,
    ] * 2
    rows = collect_sorted_rows(
        documents(spark, texts).select("text", merkle_tree("text")["root"])
    )
    pairs = {(text or "", root) for text, root in rows}
    assert (
        len(pairs)
        == len({root for _, root in pairs})
        == len({text or "" for text in texts})
    )


def test_edit_is_located_and_changes_few_sections(spark):
    lines = [f"paragraph é {number}\n" for number in range(20_000)]
    old = "".join(lines)
    new = "".join([*lines[:700], "one\n", "two\n", *lines[701:]])
    (diff,) = compare_pairs(spark, [(old, new)])
    assert [old[span["start"] : span["end"]] for span in diff["removed"]] == [
        lines[700]
    ]
    assert [new[span["start"] : span["end"]] for span in diff["added"]] == [
        "one\ntwo\n"
    ]
    (sections_a,), (sections_b,) = collect_sorted_rows(
        documents(spark, [old, new]).select(merkle_tree("text").sections)
    )
    assert len(sections_a) > 1000 and len(set(sections_a) ^ set(sections_b)) <= 5


def test_locates_edited_sentence_within_paragraph(spark):
    old = "It rains. Is it cold? 冷。Stay in!"
    new = "It rains. Is it warm? 冷。Stay in!"
    (diff,) = compare_pairs(spark, [(old, new)])
    assert [old[span["start"] : span["end"]] for span in diff["removed"]] == [
        "Is it cold? "
    ]
    assert [new[span["start"] : span["end"]] for span in diff["added"]] == [
        "Is it warm? "
    ]


def test_insertion_in_unpunctuated_text_does_not_shift_chunk_boundaries(spark):
    words = random_words(random.Random(1), 5_000)
    old = " ".join(words)
    new = " ".join([*words[:100], "inserted", *words[100:]])
    (diff,) = compare_pairs(spark, [(old, new)])
    (added_span,) = diff["added"]
    assert (
        "inserted" in new[added_span["start"] : added_span["end"]]
        and diff["likeness"] > 0.98
    )


def test_similarity_is_fraction_of_text_in_matching_paragraphs(spark):
    rng, pairs, expected = random.Random(0), [], []
    for _ in range(200):
        old = random_words(rng, rng.randrange(1, 60), vocabulary=30)
        new = apply_random_edits(rng, old, rng.randrange(20))
        old, new = ([f"{word}\n" for word in words] for words in (old, new))
        shared_chars = sum(map(len, (Counter(old) & Counter(new)).elements()))
        pairs.append(("".join(old), "".join(new)))
        expected.append(2 * shared_chars / sum(map(len, old + new)))
    assert [diff["likeness"] for diff in compare_pairs(spark, pairs)] == pytest.approx(
        expected
    )


def test_handles_empty_texts_reordered_paragraphs_and_empty_input(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", None),
        ("a\nb\n", "b\na\n"),
        ("a\na\na\n", "a\n"),
    ]
    diffs = compare_pairs(spark, pairs)
    assert [diff["likeness"] for diff in diffs] == [1, 0, 0, 1, 0.5]
    assert diffs[-1]["removed"] == [{"start": 2, "end": 6}]
    assert compare_pairs(spark, []) == []

"""Tests that each corpus pipeline stage handles injected defects and preserves clean documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shutterhouse.frames import create_local_df
from shutterhouse.workspace import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import random_words, with_conflicting_columns

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOC_IDS = range(40)
COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, LONG = range(40, 45)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    *clean_texts, shared_passage = (" ".join(random_words(rng, 80)) for _ in range(43))
    quoting_texts = [
        f"{clean_texts.pop()}({shared_passage})",
        f"{clean_texts.pop()}[{shared_passage}]",
    ]
    long_text = " ".join(random_words(rng, 100_000))
    return [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        *quoting_texts,
        long_text,
        None,
        "",
        "12 34",
    ]


@pytest.fixture(scope="module")
def outputs(spark, texts):
    rows = [
        (
            n,
            text,
            "xx" if n % 5 else None,
            ["a", "b", None][n % 3],
            text and len(text) or None,
        )
        for n, text in enumerate(texts)
    ]
    docs_df = create_local_df(
        spark, [*rows, rows[7], (None, "no id", *rows[7][2:])], DDL
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = with_conflicting_columns(
            docs_df, "score", "component_id", "spans", "mix_offset", "ids"
        )
        stage_outputs[name] = docs_df = materialize(stage(spark, docs_df, ""), name)
    return stage_outputs


def test_intermediate_stages_preserve_document_schema(spark, outputs):
    *intermediate_dfs, _ = outputs.values()
    assert all(
        docs_df.dtypes == create_local_df(spark, [], DDL).dtypes
        for docs_df in intermediate_dfs
    )


def test_drops_undetermined_language_texts_and_later_duplicates(outputs):
    languages_by_id = dict(
        collect_sorted_rows(outputs["language_id"], "doc_id", "lang")
    )
    assert languages_by_id == dict.fromkeys([None, *range(LONG + 1)], "xx")
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(outputs["ngram_jaccard_join"], "doc_id")
    ]
    assert retained_ids == [
        doc_id for doc_id in range(LONG + 1) if doc_id not in (COPY, NEAR_COPY)
    ]


def test_removes_only_the_shared_passage(outputs, texts):
    deduped_texts = dict(
        collect_sorted_rows(outputs["suffix_array_dedup"], "doc_id", "text")
    )
    assert all(
        deduped_texts[doc_id] == texts[doc_id] for doc_id in (*CLEAN_DOC_IDS, LONG)
    )
    assert deduped_texts[QUOTING].endswith("()") and deduped_texts[
        ALSO_QUOTING
    ].endswith("[]")
    assert outputs["suffix_array_dedup"].filter("n_chars <> length(text)").isEmpty()


def test_every_sampled_row_is_tokenized(outputs):
    sample_counts = Counter(collect_sorted_rows(outputs["source_mixing"], "doc_id"))
    assert set(sample_counts.values()) == {1, 2}
    assert (
        Counter(
            collect_sorted_rows(
                outputs["bpe_encoding"].filter("n_tokens > 0"), "doc_id"
            )
        )
        == sample_counts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DDL).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

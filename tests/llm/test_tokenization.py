"""Tests that streaming BPE encodes and decodes like the tokenizers library, with a bounded buffer."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shutterhouse.frames import create_local_df
from shutterhouse.llm import jobs
from shutterhouse.llm.tokenization import decode, encode
from shutterhouse.llm.transducer import MergeTransducer, TextDecoder
from shutterhouse.llm.vocabulary import Vocabulary, tokenizer_path
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

PIECES = [
    *" \t\n\r\x0b\x1c\x85\xa0'sS.!1²ΣσİßǅÅe한東🙂",
    *map(chr, (0x301, 0x323, 0x1112, 0x1161, 0x2003, 0x200B, 0x212B, 0x3000)),
    *("the", "'ll", "  ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return Vocabulary(path), Tokenizer.from_file(str(path))


def apply_reference_merges(symbols, merges):
    for left, right, token in merges:
        merged = []
        for symbol in symbols:
            if merged and (merged[-1], symbol) == (left, right):
                merged[-1] = token
            else:
                merged.append(symbol)
        symbols = merged
    return symbols


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers())
def test_streaming_matches_whole_word_merging(seed):
    rng, merge_table = random.Random(seed), {}
    for _ in range(rng.randrange(12)):
        merge_table.setdefault(
            tuple(rng.choices(range(3 + len(merge_table)), k=2)), 3 + len(merge_table)
        )
    merges = [(*pair, token) for pair, token in merge_table.items()]
    word = rng.choices(range(3), k=400)
    assert list(MergeTransducer(merges).encode(word)) == apply_reference_merges(
        word, merges
    )


def test_lookahead_covers_merge_chain_where_last_symbol_determines_first_token():
    merges = [(n - 1, n, 100 + n) for n in range(30, 0, -1)]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 30
    for word in (
        [50] * prefix_length + list(range(end))
        for prefix_length in range(70)
        for end in (30, 31)
    ):
        assert list(transducer.encode(word)) == apply_reference_merges(word, merges)


def test_emits_tokens_from_unbounded_input(both):
    vocabulary, reads = both[0], []
    infinite_stream = iter(
        lambda: reads.append(1) or vocabulary.symbols[ord("a")], None
    )
    next(vocabulary.transducer.encode(infinite_stream))
    assert len(reads) == vocabulary.transducer.capacity < 400


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=3) | st.sampled_from([b"\xf0\x9f", b"\x99", b"\x82"]))
)
def test_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = TextDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.feed(b"", last=True)
    assert text == b"".join(chunks).decode(errors="replace")


def test_edge_case_texts_match_reference_tokenizer(spark, both):
    (vocabulary, reference_tokenizer), rng = both, random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        f"a{chr(code_point)}b {chr(code_point)}  {chr(code_point)}1"
        for code_point in range(0x600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("theinra", k=30_000)),
        "é" * 40_001,
        "=" * 5000,
    ]
    expected = [
        (
            doc_id,
            token_ids,
            reference_tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for doc_id, text in enumerate(texts)
        for token_ids in [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        ]
    ]
    result_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert collect_sorted_rows(result_df, "doc_id", "ids", "decoded") == expected


def test_null_and_unknown_ids_are_skipped(spark, both):
    vocabulary, reference_tokenizer = both
    token_ids_df = create_local_df(
        spark, [(None,), ([None, 127, 10**6, -1, 300],)], "ids array<int>"
    )
    result_df = decode(with_conflicting_columns(token_ids_df, "decoded"), vocabulary)
    assert collect_sorted_rows(result_df, "decoded") == [
        ("",),
        (reference_tokenizer.decode([127, 300]),),
    ]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark, both):
    vocabulary, reference_tokenizer = both
    assert encode(documents(spark, []), vocabulary).isEmpty()
    docs_df = with_conflicting_columns(documents(spark, ["hi"]), "ids")
    assert (
        collect_sorted_rows(encode(docs_df.union(docs_df), vocabulary), "ids")
        == [(reference_tokenizer.encode("hi").ids,)] * 2
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(tokenizer_path(jobs.TOKENIZER_FILE).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(tmp_path / "other.json")


def test_job_matches_reference_tokenizer_without_shuffle(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.TOKENIZER_FILE)))
    rows = [
        (
            doc_id,
            len(token_ids),
            " ".join(map(str, token_ids)),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for doc_id, text in collect_sorted_rows(
            jobs.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
        for token_ids in [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]
    ]
    expected_df = create_local_df(
        spark, rows, "id bigint, n bigint, ids string, text string"
    )
    report_df = jobs.bpe_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("both(") == 1
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        expected_df.selectExpr("id", "n", "sha2(ids, 256)", "sha2(text, 256)")
    )

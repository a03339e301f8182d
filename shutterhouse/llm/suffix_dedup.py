"""Suffix-array deduplication: remove long byte strings that occur more than once in the corpus.

A full corpus index does not fit on one machine, so it is sharded without losing any matches:

1. Split texts into overlapping phrases so that all occurrences of a string fall in phrases with
   the same anchor (see `phrases`). Only hashes and positions are shuffled.
2. Drop anchors that occur once, since they cannot contain a duplicate. Build a dictionary of the
   remaining phrases with their counts, fetching the bytes of each entry once.
3. Repartition the dictionary by anchor. Tasks build run-length indexes over bounded blocks and
   stream matching statistics (see `run_index`) to identify duplicates.
4. Join each entry's matches back to all of its occurrences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import phrases, run_index
from shutterhouse.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    null_to_empty,
    stored_result,
    with_struct_fields,
    join_results,
)
from shutterhouse.llm.spans import SPANS_DDL
from shutterhouse.workspace import materialize

_PHRASE_KEYS = ["anchor", "phrase"]
_PHRASE_KEYS_DDL = "anchor bigint, phrase bigint"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, index_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs at any other position.

    Texts are compared as UTF-8, and all occurrences are removed, within and across documents.
    Matches may overlap but never cross document boundaries. `index_bytes` caps the total size of
    the phrases that must share an index, which affects performance but not the result.

    Adds these columns to `docs` (`doc_id`, `text`), overwriting any that already exist:

    - `spans`: the maximal removed byte ranges, half-open and sorted
    - `kept_bytes`: the exact remaining bytes
    - `kept_text`: the remaining bytes as text, dropping partially removed characters

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Identical texts
    with different ids are all removed. Null and duplicate ids are handled as in
    `deduplicate_by_key`.
    """
    if not 0 < 2 * min_bytes <= index_bytes <= run_index.CAPACITY:
        raise ValueError(
            f"Need 0 < 2 * min_bytes <= index_bytes <= {run_index.CAPACITY}."
        )
    docs = deduplicate_by_key(limit_arrow_batch_size(docs))
    text = null_to_empty("text").cast("binary")
    texts = docs.select(F.col("doc_id").alias("id"), text.alias("text"))
    docs_with_spans = join_results(
        docs, _repeats_per_document(texts, min_bytes, index_bytes)
    )
    # Mark as nondeterministic so a downstream filter does not make the optimizer evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        phrases.remove_spans, f"spans {SPANS_DDL}, kept_bytes binary, kept_text string"
    ).asNondeterministic()
    return with_struct_fields(
        docs_with_spans,
        remove_spans_udf(text, "spans"),
        "spans",
        "kept_bytes",
        "kept_text",
    )


@stored_result
def _repeats_per_document(texts: DataFrame, length: int, index_bytes: int) -> DataFrame:
    texts = texts.selectExpr("CAST(id AS bigint)", "text", "1L AS copies")
    repeated_spans = _find_repeated_spans(
        texts, length, max(1, length // 3), index_bytes // (2 * length)
    )
    return repeated_spans.groupBy(F.col("id").alias("doc_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, skew_threshold: int
) -> DataFrame:
    """Return the repeated spans (`id`, `start`, `end`), counting each text `copies` times.

    An anchor with more than `skew_threshold` occurrences could overflow an index. Its distinct
    phrases are searched recursively with full windows as anchors, which distributes them evenly.
    """
    occurrences = _find_shared_anchor_phrases(texts, length, anchor_length)
    is_skewed = (F.col("places") > skew_threshold) & F.lit(anchor_length < length)
    dictionary = _build_phrase_dictionary(
        texts, occurrences.withColumn("crowded", is_skewed)
    )
    matches = (
        dictionary.filter("NOT crowded")
        .select(*_PHRASE_KEYS, "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(phrases.mark_matches, length=length),
            f"{_PHRASE_KEYS_DDL}, match_start int, match_end int",
        )
    )
    skewed_phrases = dictionary.filter("crowded")
    if not skewed_phrases.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed_phrases.select("id", "text", "copies"),
            length,
            length,
            skew_threshold,
        )
        # A phrase is shorter than twice the match length, so all of its matches overlap.
        merged_spans = skewed_spans.groupBy("id").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        keyed_spans = merged_spans.join(
            skewed_phrases.select("id", *_PHRASE_KEYS), "id"
        )
        matches = matches.union(keyed_spans.select(*_PHRASE_KEYS, "start", "end"))
    return occurrences.join(materialize(matches, "matches"), _PHRASE_KEYS).selectExpr(
        "id", "start + match_start AS start", "start + match_end AS end"
    )


def _find_shared_anchor_phrases(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return phrases whose anchor occurs more than once, with the anchor's count in `places`."""
    parsed = texts.mapInArrow(
        partial(phrases.parse, length=length, anchor_length=anchor_length),
        f"id bigint, copies bigint, start int, size int, {_PHRASE_KEYS_DDL}, recurs boolean",
    )
    parsed = materialize(parsed, "phrases")
    occurrence_count = F.expr("sum(copies) + int(bool_or(recurs)) AS places")
    anchors = materialize(
        parsed.groupBy("anchor").agg(occurrence_count).filter("places > 1"), "anchors"
    )
    return materialize(parsed.drop("recurs").join(anchors, "anchor"), "places")


def _build_phrase_dictionary(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct phrase with an `id`, its occurrence count (`copies`) and its bytes."""
    entries = occurrences.groupBy(*_PHRASE_KEYS, "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("id", "start", "size")).alias("first"),
    )
    request = F.struct(*_PHRASE_KEYS, "crowded", "copies", "first.start", "first.size")
    requests_by_text = entries.groupBy("first.id").agg(
        F.collect_list(request).alias("wanted")
    )
    fetched = texts.join(requests_by_text, "id").select("text", "wanted")
    fetched = fetched.mapInArrow(
        phrases.cut_out,
        f"{_PHRASE_KEYS_DDL}, crowded boolean, copies bigint, text binary",
    )
    return materialize(
        fetched.withColumn("id", F.monotonically_increasing_id()), "dictionary"
    )

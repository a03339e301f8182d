"""Substring deduplication by length doubling: keep only the first occurrence of long passages.

A window can only be a duplicate if its substrings are. The search therefore starts with n-grams a
quarter of the window length and doubles only those found in at least two documents, until it
reaches the full length or runs out of candidates. Adjacent windows share a short n-gram (see
`probes`), so the first level shuffles about one row per twenty words. Only text that passes all
shorter levels costs one row per word.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import probes
from shutterhouse.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_key,
    null_to_empty,
    stored_result,
    with_struct_fields,
    join_results,
)
from shutterhouse.llm.spans import SPANS_DDL
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.workspace import materialize

# An n-gram is keyed by its own 64-bit hash and the hash of the n-gram it was extended from.
_PROBE_KEYS = ["parent", "hash"]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. The search starts
    `doublings` levels below the window length, which affects performance but not the result.

    Adds these columns to `docs` (`doc_id`, `text`), overwriting any that already exist:

    - `n_words`, `n_removed`: the original word count and the number of words removed
    - `spans`: the maximal removed word ranges, half-open and sorted
    - `kept_text`: the remaining words, joined by single spaces

    Null text has no words, and nothing is removed from text shorter than the window. Repeats
    within one document are kept. Null and duplicate ids are handled as in `deduplicate_by_key`.
    """
    if window < 1 or doublings < 0:
        raise ValueError("The window must be positive and the doublings not negative.")
    docs = deduplicate_by_key(limit_arrow_batch_size(docs))
    text = null_to_empty("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    lengths = sorted({-(-window // 2**halvings) for halvings in range(doublings + 1)})
    docs_with_spans = join_results(docs, _repeated_windows(texts, lengths))
    remove_words_udf = F.arrow_udf(
        probes.remove_words,
        f"n_words bigint, n_removed bigint, spans {SPANS_DDL}, kept_text string",
    )
    return with_struct_fields(
        docs_with_spans,
        remove_words_udf(text, "spans"),
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    )


@stored_result
def _repeated_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    window = lengths[-1]
    select_probes = partial(probes.pick, length=lengths[0], window=window)
    candidates = _filter_shared_probes(
        texts.mapInArrow(select_probes, probes.PROBE_DDL), final=len(lengths) == 1
    )

    # Exact duplicates of earlier documents skip the remaining levels: all their probes would pass.
    duplicates = materialize(_find_exact_duplicates(texts), "copies")
    confirmed = candidates.join(duplicates, "doc_id", "semi")
    candidates = candidates.join(duplicates, "doc_id", "anti")

    for length, next_length in pairwise(lengths):
        texts = materialize(
            texts.select("doc_id", "text").join(candidates, "doc_id"), "candidates"
        )
        if texts.isEmpty():
            break
        extend_probes = partial(
            probes.extend, length=length, doubled=next_length, window=window
        )
        candidates = _filter_shared_probes(
            texts.mapInArrow(extend_probes, probes.PROBE_DDL),
            final=next_length == window,
        )

    span = (
        f"struct(probe.first AS start, probe.first + probe.count + {window - 1} AS end)"
    )
    return confirmed.union(candidates).selectExpr(
        "doc_id", f"transform(probes, probe -> {span}) AS spans"
    )


def _filter_shared_probes(level_probes: DataFrame, final: bool) -> DataFrame:
    """Collect the probes each document shares with another (one with a smaller id if `final`)."""
    level_probes = materialize(level_probes, "probes")
    doc_id_bounds = level_probes.groupBy(*_PROBE_KEYS).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_probes = level_probes.join(
        materialize(doc_id_bounds.filter("earliest < latest"), "repeated"), _PROBE_KEYS
    )
    if final:
        shared_probes = shared_probes.filter("doc_id > earliest")
    probes_agg = F.collect_list(F.struct("hash", "at", "first", "count")).alias(
        "probes"
    )
    return materialize(
        shared_probes.repartition("doc_id").groupBy("doc_id").agg(probes_agg),
        "survivors",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = materialize(
        texts.select("doc_id", F.sha2("text", 256).alias("digest")), "digests"
    )
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    joined = digests.join(prepare_skew_join_lookup(originals, "digest"), "digest")
    return joined.filter("doc_id > original").select("doc_id")

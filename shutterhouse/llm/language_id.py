"""Language identification with a byte-level convolutional network trained on the corpus.

The network is fitted to a bounded, class-balanced sample of labelled excerpts drawn by Spark. Its
few thousand weights are serialized with the tasks that classify every window of every text, so no
text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import arrays, byte_cnn
from shutterhouse.llm.corpus import (
    limit_arrow_batch_size,
    null_to_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_EXCERPT_CHARS = 512
_SAMPLE_MARGIN = 16


class LanguageModel(NamedTuple):
    """Language labels and network weights. `weights` is None if there are no languages."""

    languages: tuple[str, ...]
    weights: byte_cnn.Weights | None


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 20_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on up to `sample_rows` 512-character excerpts.

    The sample is roughly balanced across languages. Sampling is hash-based, so the same rows
    produce the same model. Rows with a null `lang` or no letters are ignored; if no rows remain,
    the model has no languages. Increase the filters and steps when there are many languages.
    """
    sample = _sample_excerpts(
        labelled_docs.filter("lang IS NOT NULL"), sample_rows, seed
    )
    if not sample:
        return LanguageModel((), None)
    languages = tuple(sorted({language for language, _ in sample}))
    labels = np.array([languages.index(language) for language, _ in sample])
    data, offsets = arrays.byte_view(pa.array([excerpt for _, excerpt in sample]))
    weights = byte_cnn.train(data, offsets, labels, filters_per_width, steps, seed)
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to every row, based only on its full `text`.

    The score is the fraction of the text, from 0 to 1, assigned to the predicted language. Ties
    are broken by language name. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Duplicate rows get identical results, and existing
    `lang_pred` and `score` columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        for rows in arrays.slice_texts(texts) if model.languages else ():
            scores[rows, 1:] = byte_cnn.predict_proba(
                model.weights, *arrays.byte_view(texts[rows])
            )
        scores[~np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))] = 0
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).round(6)], ["lang_pred", "score"]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a downstream filter.
    result = identify.asNondeterministic()(null_to_empty("text"))
    return with_struct_fields(
        limit_arrow_batch_size(docs), result, "lang_pred", "score"
    )


def _sample_excerpts(
    docs: DataFrame, sample_rows: int, seed: int
) -> list[tuple[str, str]]:
    """Return sorted (language, excerpt) pairs, each excerpt starting at a hash-derived offset."""
    docs = docs.select("doc_id", "lang", "text").filter(
        F.col("text").rlike(LETTER_PATTERN)
    )
    counts = docs.groupBy("lang").count().take(sample_rows + 1)
    if len(counts) > sample_rows:
        raise ValueError(f"A sample of {sample_rows} rows cannot hold every language.")
    if not counts:
        return []
    count_by_lang = F.create_map(
        *(F.lit(value) for count_row in counts for value in count_row)
    )
    row_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53))
    # Scale the hash to approximate the row's random rank within its language, avoiding a sort.
    approx_rank = row_hash / (1 << 53) * count_by_lang[F.col("lang")]
    start = row_hash % F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)) + 1
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARS)
    sampled = docs.filter(
        approx_rank < sample_rows / len(counts) + _SAMPLE_MARGIN
    ).select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
    return sorted(
        row[1:] for row in sampled.orderBy(*sampled.columns).take(sample_rows)
    )

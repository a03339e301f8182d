"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.llm.corpus import deduplicate_by_key
from shutterhouse.llm.jaccard_join import near_duplicate_classes
from shutterhouse.llm.jobs import encode_and_decode, read_table, plan_standard_mix
from shutterhouse.llm.language_id import (
    LETTER_PATTERN,
    identify_languages,
    train_language_model,
)
from shutterhouse.llm.mixing import apply_mix
from shutterhouse.llm.suffix_dedup import remove_repeated_bytes
from shutterhouse.llm.words import WORD_PATTERN
from shutterhouse.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Set below 0.5 to retain clean documents that contain long quotes in another language.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or has no dominant language.

    The model is trained on the existing `lang` labels and used to fill in null ones. If there are
    no labels to train on, every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(
            *DOCUMENT_COLUMNS
        )
    valid_df = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return valid_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    clusters = near_duplicate_classes(docs, shingle_words=5, threshold=0.8)
    duplicates = clusters.filter("doc_id <> component_id")
    return (
        deduplicate_by_key(docs)
        .select(*DOCUMENT_COLUMNS)
        .join(duplicates, "doc_id", "anti")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, then drop documents with no words left."""
    cleaned_df = remove_repeated_bytes(docs, min_bytes=200).withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    )
    return cleaned_df.filter(F.col("text").rlike(WORD_PATTERN)).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, in which each document is sampled 0, 1 or 2 times."""
    return apply_mix(docs, plan_standard_mix(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and a hash of the decoded text. Null text has no tokens."""
    return encode_and_decode(docs).select(
        *("doc_id", "lang", "source", "ids"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

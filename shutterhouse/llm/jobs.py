"""Predefined jobs that each run one corpus operator over a full table in a data directory.

Each job returns a compact report of counts and digests for comparing runs. Call the operators
directly to get the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.llm import mixing, tokenization
from shutterhouse.llm.embedding_dedup import near_duplicate_vectors
from shutterhouse.llm.html_extraction import extract_main_text
from shutterhouse.llm.jaccard_join import near_duplicate_classes
from shutterhouse.llm.language_id import identify_languages, train_language_model
from shutterhouse.llm.substring_dedup import remove_repeated_passages
from shutterhouse.llm.suffix_dedup import remove_repeated_bytes
from shutterhouse.llm.vocabulary import Vocabulary, tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset from a data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, round-robin weights 5, 2, 1 and at most two passes."""
    weights = mixing.assign_round_robin_weights(docs, (5, 2, 1))
    return mixing.plan_mix(docs, weights, budget_share=1.5, max_passes=2)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Add each text's token `ids` and their `decoded` text, using the standard tokenizer."""
    return tokenization.round_trip(docs, Vocabulary(tokenizer_path(TOKENIZER_FILE)))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the bytes covered by duplicate 200-byte substrings."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=4, threshold=0.85)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98; keep the first per cluster."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the words covered by 50-word windows seen in an earlier document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both results."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")

"""Helpers for building small synthetic corpora and comparing results against DuckDB."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterhouse.frames import create_local_df
from tests.helpers import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "größe 東京 🙂 é",
    "a\x0bb\x0cc\x1cd",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("in the way") for name in names})


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Sample `num_words` words with replacement from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def min_component_ids(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(num_nodes))
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result matches a DuckDB query over `data_dir`, on the query's columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.column_names),
        collect_sorted_rows(expected),
    )

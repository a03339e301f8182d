"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 matrix products.

Each label's vectors are hashed into blocks of bounded size. Each block pair is a unit of work, so
a large label is distributed across the cluster. Within a block pair, int8 dot products and each
vector's quantisation error give a guaranteed upper bound on cosine similarity, and only pairs whose
bound meets the threshold are verified in double precision. There are no false negatives, but cost
is quadratic in a label's distinct vectors: labels should be clusters, not a few classes of a huge
table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import int8_tiles
from shutterhouse.llm.components import with_component_id
from shutterhouse.llm.corpus import deduplicate_by_key, stored_result
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.workspace import materialize

_BLOCKING_KEYS = ["label", "dimensions"]
_VALID_EMBEDDING_FILTER = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x <> 0)"""


@stored_result
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, block_values: int = 1 << 18
) -> DataFrame:
    """Link rows with the same label whose cosine similarity is at least `threshold`.

    Reads `vec_id`, `embedding` and `label`. Returns `vec_id`, `n_links` (the number of other rows
    linked directly), `component_id` (the minimum id in the connected component) and `kept` (whether
    the row has that id). A block holds about `block_values` vector elements; larger blocks shuffle
    less data but need more memory.

    Identical vectors are compared once and are linked to each other. A row has no links if its
    label is null, or its vector is null, empty, all zeros or contains a null or non-finite value.
    Vectors of different dimensions are never linked. Other columns are ignored. Null and duplicate
    ids are handled as in `deduplicate_by_key`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    df = deduplicate_by_key(vectors, "vec_id").selectExpr(
        "bigint(vec_id)", "embedding", "label"
    )
    valid_vectors = df.filter(_VALID_EMBEDDING_FILTER)
    distinct = valid_vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.size("embedding").alias("dimensions"),
    )
    quantised_ddl = (
        f"{distinct.schema.toDDL()}, codes array<tinyint>, scale double, error double"
    )
    quantised = materialize(
        distinct.mapInArrow(int8_tiles.quantise, quantised_ddl), "codes"
    )

    matches = materialize(
        _compare_blocks(quantised, threshold, block_values), "block-links"
    )
    edges = matches.filter("id <> root").selectExpr("id AS a", "root AS b")
    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = with_component_id(quantised.join(degrees, "id", "left"), edges)
    results = valid_vectors.join(components, ["label", "embedding"]).selectExpr(
        "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    invalid = df.filter(f"({_VALID_EMBEDDING_FILTER}) IS NOT TRUE").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return results.union(invalid).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _compare_blocks(
    quantised: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    def link_blocks(block_pair: pa.Table) -> pa.Table:
        return int8_tiles.link_blocks(block_pair, threshold)

    block_counts = quantised.groupBy(*_BLOCKING_KEYS).agg(
        F.ceil(F.sum("dimensions") / block_values).alias("blocks")
    )
    return (
        quantised.join(
            prepare_skew_join_lookup(block_counts, "dimensions"), _BLOCKING_KEYS
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
        # Repartition so the groupBy does not reuse the join's partitioning by label alone.
        .repartition(*_BLOCKING_KEYS, "low", "high")
        .groupBy(*_BLOCKING_KEYS, "low", "high")
        .applyInArrow(link_blocks, "id bigint, links bigint, root bigint")
    )

"""Connected components and hop counts for undirected graphs of any size and shape.

Edges have the bigint columns `a` and `b`. Each task holds a bounded number of edges, and every
iteration is written to shared storage, which keeps query plans short and tolerates executor loss.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.operators import graph_tasks
from shutterhouse.operators.keys import assign_sequential_keys
from shutterhouse.operators.skew import with_group_totals
from shutterhouse.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

EDGES_PER_TASK = 1_000_000

_VERTEX_KEYS = ["graph", "vertex"]
_HOPS_DDL = "vertex bigint, hops int"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `vertex` with the `root` vertex that identifies its connected component.

    An optional integer column `graph` separates multiple independent graphs.

    In each iteration, tasks contract their local components, and roots that share a vertex form
    the next, smaller graph. Root priorities are rehashed every iteration, which shrinks even a
    long chain by a constant factor each time (Bögeholz, Brand and Todor, ICDE 2020).
    """
    if "graph" not in edges.columns:
        single_graph = edges.withColumn("graph", F.lit(0))
        return connected_components(single_graph, edges_per_task).drop("graph")

    root_mappings = []
    for seed in count():
        local_roots = materialize(_contract(edges, seed, edges_per_task), "local-roots")
        # A vertex has one row per chunk that contains it, regardless of its degree.
        min_root = F.min("root").over(Window.partitionBy(*_VERTEX_KEYS))
        root_edges = local_roots.select(
            "graph", F.col("root").alias("a"), min_root.alias("b")
        )
        edges = materialize(root_edges.where("a <> b").distinct(), "contracted")
        root_mappings.append(
            local_roots.groupBy(*_VERTEX_KEYS).agg(F.min("root").alias("root"))
        )
        if edges.isEmpty():
            break

    roots = materialize(root_mappings.pop(), "roots")
    for mapping in reversed(root_mappings):
        final_roots = roots.selectExpr("graph", "vertex AS root", "root AS final_root")
        resolved = mapping.join(final_roots, ["graph", "root"], "left")
        roots = materialize(
            resolved.selectExpr(*_VERTEX_KEYS, "coalesce(final_root, root) AS root"),
            "roots",
        )
    return roots


def hop_counts(
    edges: DataFrame, origins: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the shortest-path distance in `hops` to each `vertex` from its origin.

    `origins` maps every `vertex` to the `origin` of its component. Edges are partitioned into
    blocks of bounded size. In each iteration, blocks that received a shorter distance relax their
    edges to a fixed point, and only boundary vertices are exchanged. The number of iterations
    depends on how many block boundaries a shortest path crosses, not on its length.
    """
    blocks = materialize(
        _partition_edges(edges, origins, max(1, edges_per_task // 2)), "edge-blocks"
    )
    endpoints = blocks.selectExpr(
        "block", "origin", "explode(array(a, b)) AS vertex"
    ).distinct()
    # A vertex has one row per block that contains it, regardless of its degree.
    is_shared = F.count("*").over(Window.partitionBy("vertex")) > 1
    boundary = endpoints.withColumn("shared", is_shared).where(
        "shared OR vertex = origin"
    )
    boundary = materialize(boundary, "borders")

    spark = edges.sparkSession
    path = new_scratch_path(edges.sparkSession, "distances")
    state = boundary.selectExpr(
        "block",
        "vertex",
        "if(vertex = origin, 0, NULL) AS hops",
        "vertex = origin AS is_news",
    )
    for iteration in count():
        active_id = F.when(F.col("is_news"), F.col("block"))
        state, low, high = materialize_with_metrics(
            state, "known", F.min(active_id), F.max(active_id)
        )
        if iteration and low is None:
            break
        seeds = state.where("is_news")
        active = blocks.where(F.col("block").between(low, high)).join(
            seeds, "block", "left_semi"
        )
        cogrouped = active.groupBy("block").cogroup(seeds.groupBy("block"))
        cogrouped.applyInPandas(graph_tasks.relax, _HOPS_DDL).write.parquet(
            f"{path}/{iteration}"
        )
        updates = spark.read.schema(_HOPS_DDL).parquet(f"{path}/{iteration}")
        updates = updates.join(boundary, "vertex", "left_semi").groupBy("vertex")
        state = state.join(
            updates.agg(F.min("hops").alias("found")), "vertex", "left"
        ).selectExpr(
            *("block", "vertex", "least(hops, found) AS hops"),
            "least(hops, found) IS DISTINCT FROM hops AS is_news",
        )
    distances = spark.read.schema(_HOPS_DDL).parquet(path, recursiveFileLookup=True)
    return distances.groupBy("vertex").agg(F.min("hops").alias("hops"))


def _partition_edges(
    edges: DataFrame, origins: DataFrame, chunk_size: int
) -> DataFrame:
    """Split each component's edges into chunks, in vertex order, and pack the chunks into blocks.

    A block contains the chunks that start within a range of `chunk_size` edges, so it has fewer
    than `2 * chunk_size` edges.
    """
    labelled = edges.join(origins.selectExpr("vertex AS a", "origin"), "a")
    numbered = assign_sequential_keys(
        labelled, ["origin", F.least("a", "b"), F.greatest("a", "b")]
    )
    with_first_id = with_group_totals(
        numbered, ["origin"], "id", {"first": (F.min, F.col("id"))}
    )
    chunk_start = f"(id - (id - first) % {chunk_size})"
    return with_first_id.selectExpr(
        f"{chunk_start} div {chunk_size} AS block", "origin", "a", "b"
    )


def _contract(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Partition edges by their higher-priority endpoint and contract each partition."""
    a_is_higher = F.xxhash64(F.lit(seed), "a") >= F.xxhash64(F.lit(seed), "b")
    oriented = edges.select(
        F.col("graph").cast("bigint"),
        F.when(a_is_higher, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(a_is_higher, F.col("b")).otherwise(F.col("a")).alias("b"),
    )
    # Unlike a plain repartition, a rebalance splits partitions skewed by high-degree vertices.
    partitioned = oriented.hint("rebalance", "graph", "a").sortWithinPartitions(
        "graph", "a"
    )
    return partitioned.withColumn("priority", F.xxhash64(F.lit(seed), "b")).mapInPandas(
        partial(graph_tasks.contract, chunk_rows=edges_per_task),
        "graph bigint, vertex bigint, root bigint",
    )

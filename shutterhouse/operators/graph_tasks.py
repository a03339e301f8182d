"""NumPy routines that each task runs on a bounded subset of a graph's edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def contract(
    batches: Iterable[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    """Map each vertex to the root of its connected component within each chunk of edges.

    The root is the vertex with the lowest `priority`, which each edge provides for endpoint `b`.
    """
    for edges in _iter_chunks(batches, chunk_rows):
        edges = edges.sort_values(["priority", "b"])
        endpoints = pd.DataFrame(
            {
                "graph": np.tile(edges["graph"], 2),
                "vertex": np.concatenate([edges["b"], edges["a"]]),
            }
        )
        vertex_indices = (
            endpoints.groupby(["graph", "vertex"], sort=False).ngroup().to_numpy()
        )
        vertices = endpoints.drop_duplicates()
        roots = find_component_roots(*np.split(vertex_indices, 2), len(vertices))
        yield vertices.assign(root=vertices["vertex"].to_numpy()[roots])


def relax(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Run a breadth-first search on a block, adding each seed `vertex` at depth `hops`."""
    tails, vertices = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    heads = np.roll(tails, len(edges))[np.argsort(tails)]
    degrees = np.bincount(tails)
    end_offsets = np.cumsum(degrees)

    hops = np.full(len(vertices), -1, dtype=np.int32)
    seed_indices = pd.Index(vertices).get_indexer(seeds["vertex"])
    pending = sorted(seeds.groupby("hops").indices.items(), key=lambda level: -level[0])
    frontier, depth = np.empty(0, np.int64), 0
    while len(frontier) or pending:
        if pending and (pending[-1][0] == depth or not len(frontier)):
            depth, rows = pending.pop()
            frontier = np.union1d(
                frontier, seed_indices[rows][hops[seed_indices[rows]] < 0]
            )
        hops[frontier] = depth
        counts = degrees[frontier]
        arcs = np.repeat(end_offsets[frontier] - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        neighbours = heads[arcs]
        frontier = np.unique(neighbours[hops[neighbours] < 0])
        depth = depth + 1
    return pd.DataFrame({"vertex": vertices, "hops": hops})[hops >= 0]


def find_component_roots(a: np.ndarray, b: np.ndarray, vertex_count: int) -> np.ndarray:
    """Map each vertex to the smallest in its component, using union-find with path compression."""
    roots = np.arange(vertex_count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _iter_chunks(
    batches: Iterable[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        while row_count >= chunk_rows:
            combined = pd.concat(buffer)
            yield combined.iloc[:chunk_rows]
            buffer = [combined.iloc[chunk_rows:]]
            row_count = row_count - chunk_rows
    if row_count:
        yield pd.concat(buffer)

"""Executor-side helpers for embedding deduplication: int8 quantisation and block comparison."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shutterhouse.llm import arrays
from shutterhouse.operators.graph_tasks import find_component_roots

_TILE_SIZE = 512
_MAX_BATCH_VALUES = 1 << 19
# Well above the rounding error of the few double-precision operations in the upper bound.
_ROUNDING_TOLERANCE = 1e-9


def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append int8 `codes`, their `scale` and their `error` (L2 distance from the unit vector)."""
    for batch in batches:
        for row_slice in arrays.slice_by_size(
            batch["dimensions"].to_numpy(), _MAX_BATCH_VALUES
        ):
            chunk = batch[row_slice]
            sizes = chunk["dimensions"].to_numpy()
            offsets = arrays.counts_to_offsets(sizes)[:-1]
            vector_ids = arrays.counts_to_run_ids(sizes)
            values = chunk["embedding"].flatten().to_numpy().astype(np.float64)
            values = (
                values / np.maximum.reduceat(np.abs(values), offsets)[vector_ids] * 127
            )
            codes = np.rint(values)
            scales = 1 / np.sqrt(np.add.reduceat(values**2, offsets))
            errors = np.sqrt(np.add.reduceat((values - codes) ** 2, offsets)) * scales
            yield (
                chunk.append_column(
                    "codes", arrays.list_array(sizes, codes.astype(np.int8))
                )
                .append_column("scale", pa.array(scales))
                .append_column("error", pa.array(errors))
            )


def cosine_upper_bounds(
    codes: np.ndarray,
    scales: np.ndarray,
    errors: np.ndarray,
    rows: slice,
    columns: slice,
) -> np.ndarray:
    """Compute upper bounds on one tile's cosine similarities from its int8 dot products.

    For unit vectors x = p + e and y = q + f, x.y - p.q = e.y + p.f, which is at most
    |e| + (1 + |e|) |f|. The integer dot products use a floating-point dtype wide enough to
    represent every partial sum exactly.
    """
    dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    upper_bounds = (
        codes[rows].astype(dtype) @ codes[columns].astype(dtype).T
    ) * scales[columns]
    upper_bounds *= scales[rows, None]
    upper_bounds += np.outer(1 + errors[rows], 1 + errors[columns])
    return upper_bounds - (1 - _ROUNDING_TOLERANCE)


def link_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Find similar vectors between the `low` and `high` blocks, or within a single block.

    Returns one row per linked vector, with its number of `links` (including duplicates) and its
    component `root`. The output never has more rows than the input, however many pairs match.
    """
    block_pair = block_pair.sort_by("block").combine_chunks()
    ids, copies, blocks, scales, errors = (
        block_pair[name].to_numpy()
        for name in ("id", "copies", "block", "scale", "error")
    )
    codes = _to_matrix(block_pair["codes"])
    vectors = _to_matrix(block_pair["embedding"]).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow in the squared norms.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    low_end = np.searchsorted(blocks, block_pair["low"][0].as_py(), "right")
    high_start = np.searchsorted(blocks, block_pair["high"][0].as_py())
    for row_start in range(0, low_end, _TILE_SIZE):
        for col_start in range(max(row_start, high_start), len(ids), _TILE_SIZE):
            tile = slice(row_start, min(row_start + _TILE_SIZE, low_end)), slice(
                col_start, col_start + _TILE_SIZE
            )
            a, b = np.nonzero(
                cosine_upper_bounds(codes, scales, errors, *tile) >= threshold
            )
            a, b = a + row_start, b + col_start
            a, b = a[a < b], b[a < b]
            is_match = (
                _dot_products(vectors, a, b)
                / np.sqrt(squared_norms[a] * squared_norms[b])
                >= threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(degrees, a, copies[b])
            np.add.at(degrees, b, copies[a])
            roots = find_component_roots(roots[a], roots[b], len(ids))[roots]
    return pa.table({"id": ids, "links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.chunk(0).flatten().to_numpy().reshape(len(lists), -1)


def _dot_products(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = np.empty(len(a))
    batch_size = max(1, _MAX_BATCH_VALUES // vectors.shape[1])
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum("ij,ij->i", vectors[a[batch]], vectors[b[batch]])
    return products

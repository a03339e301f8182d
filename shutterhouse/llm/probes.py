"""Executor-side steps of substring deduplication: select probes, extend them and remove words.

A *probe* is a short word n-gram, starting at word index `at`, that represents `count` consecutive
full windows starting at word index `first`, all of which contain it. A window's probe depends only
on that window's own words, so equal windows have equal probes at every length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shutterhouse.llm import arrays
from shutterhouse.llm.spans import merge_spans
from shutterhouse.llm.words import is_space, split_words

PROBE_DDL = "doc_id bigint, parent bigint, hash bigint, at int, first int, count int"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def pick(
    batches: Iterable[pa.RecordBatch], length: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Select each window's probe: the leftmost n-gram of `length` words with the minimum hash."""
    for chunk in arrays.chunk_text_batches(batches):
        words = split_words(chunk["text"])
        hashes = arrays.rolling_hashes(words.hashes(), length)
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        windows_per_text = np.maximum(np.diff(words.offsets) - window + 1, 0)
        windows = arrays.ranges(words.offsets[:-1], windows_per_text)
        minimizers = arrays.rolling_min(packed_keys, window - length + 1)[windows]
        run_starts = np.flatnonzero(arrays.run_start_mask(minimizers))
        at = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        first = windows[run_starts]
        rows = np.searchsorted(words.offsets, first, "right") - 1
        base = words.offsets[rows]
        count = np.diff(run_starts, append=len(windows))
        yield _build_probe_batch(
            chunk, rows, np.zeros_like(rows), hashes[at], at - base, first - base, count
        )


def extend(
    batches: Iterable[pa.RecordBatch], length: int, doubled: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Extend each text's remaining `probes` from `length` to `doubled` words.

    A probe extends to the right for windows where it still fits, and to the left for the rest. At
    the full window length, every window is its own probe.
    """
    for chunk in arrays.chunk_text_batches(batches):
        probes = chunk["probes"].flatten()
        parent_hashes, at, first, count = (
            probes.field(name).to_numpy() for name in ("hash", "at", "first", "count")
        )
        if doubled == window:
            parent_idx = arrays.counts_to_run_ids(count)
            at = arrays.ranges(first, count)
            first, count = at, np.ones_like(at)
        else:
            left_count = np.clip(at + doubled - window - first, 0, count)
            left_probes = [np.arange(len(at)), at + length - doubled, first, left_count]
            right_probes = [
                np.arange(len(at)),
                at,
                first + left_count,
                count - left_count,
            ]
            candidates = np.hstack([left_probes, right_probes])
            parent_idx, at, first, count = candidates[:, candidates[-1] > 0]
        rows = arrays.counts_to_run_ids(chunk["probes"].value_lengths().to_numpy())[
            parent_idx
        ]
        words = split_words(chunk["text"])
        hashes = arrays.rolling_hashes(words.hashes(), doubled)[
            words.offsets[rows] + at
        ]
        yield _build_probe_batch(
            chunk, rows, parent_hashes[parent_idx], hashes, at, first, count
        )


def remove_words(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Merge and remove each text's word spans; return them with word counts and remaining text."""
    chunks = [
        _remove_words(texts[rows], lists[rows]) for rows in arrays.slice_texts(texts)
    ]
    return pa.concat_arrays(chunks)


def _remove_words(texts: pa.Array, lists: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    spans = merge_spans(lists)
    data = words.data.copy()
    keep_mask = ~is_space(words.data)
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    sizes = words.ends - words.starts + 1
    base = words.offsets[spans.rows]
    for start, end in zip(base + spans.starts, base + spans.ends):
        keep_mask[words.starts[start] : words.ends[end - 1] + 1] = False
        sizes[start:end] = 0
    offsets = arrays.counts_to_offsets(sizes)[words.offsets].astype(np.int32)
    kept_text = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])
    )
    results = {
        "n_words": np.diff(words.offsets),
        "n_removed": spans.covered(len(texts)),
        "spans": spans.to_arrow(len(texts)),
        "kept_text": pc.ascii_rtrim(kept_text, " "),
    }
    return pa.record_batch(results).to_struct_array()


def _build_probe_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    parent_hashes: np.ndarray,
    hashes: np.ndarray,
    *position_cols: np.ndarray,
) -> pa.RecordBatch:
    keys = [chunk["doc_id"].take(rows), parent_hashes, hashes.view(np.int64)]
    return pa.record_batch(
        [*keys, *(col.astype(np.int32) for col in position_cols)],
        ["doc_id", "parent", "hash", "at", "first", "count"],
    )

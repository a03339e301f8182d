"""Executor-side steps of suffix-array deduplication: parse, extract, index and remove phrases.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash
of its substrings of a fixed shorter length, so equal windows have equal anchors at any position. A
*phrase* is a run of consecutive windows with the same anchor; each window is in exactly one phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shutterhouse.llm import arrays
from shutterhouse.llm.run_index import build_index, matching_statistics
from shutterhouse.llm.spans import merge_spans

Batches = Iterable[pa.RecordBatch]

_WINDOW_BATCH_SIZE = 1 << 16
_INDEX_BYTES = 1 << 18


def parse(
    batches: Batches, length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, anchor and content hash of each phrase, without its bytes.

    A phrase can contain the same window twice only if its anchor repeats nearby (`recurs`).
    """
    for chunk in arrays.chunk_text_batches(batches):
        data, offsets = arrays.byte_view(chunk["text"])
        parsed_batches = [
            _parse_phrase_batch(batch_start, data, offsets, length, anchor_length)
            for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE)
        ]
        if not parsed_batches:
            continue
        rows, starts, ends, anchors, recurs = map(np.concatenate, zip(*parsed_batches))
        view = memoryview(data)
        contents = (
            view[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(rows)
        )
        yield pa.record_batch(
            {
                "id": chunk["id"].take(rows),
                "copies": chunk["copies"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "phrase": hashes.view(np.int64),
                "recurs": recurs,
            }
        )


def cut_out(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the phrases listed in each text's `wanted` column, with their bytes."""
    for chunk in arrays.chunk_text_batches(batches):
        data, offsets = arrays.byte_view(chunk["text"])
        requested = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        rows = arrays.counts_to_run_ids(chunk["wanted"].value_lengths().to_numpy())
        starts, buffer = offsets[rows] + requested["start"].to_numpy(), data.tobytes()
        spans = zip(starts.tolist(), requested["size"].to_numpy().tolist())
        contents = pa.array(
            [buffer[start : start + size] for start, size in spans], pa.binary()
        )
        yield requested.drop_columns(["start", "size"]).append_column("text", contents)


def mark_matches(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Index anchor-sorted phrases and yield the spans covered by matches of `length` or more."""
    for block in _rebatch_by_anchor(batches):
        index = build_index(
            *arrays.byte_view(block["text"]), block["copies"].to_numpy()
        )
        starts, ends = arrays.find_true_runs(matching_statistics(index) >= length)
        rows = np.searchsorted(index.phrase_bounds, starts, "right") - 1
        yield pa.record_batch(
            {
                "anchor": block["anchor"].take(rows),
                "phrase": block["phrase"].take(rows),
                "match_start": (starts - index.phrase_bounds[rows]).astype(np.int32),
                "match_end": (ends + length - 1 - index.phrase_bounds[rows]).astype(
                    np.int32
                ),
            }
        )


def remove_spans(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Merge and remove each text's byte spans; return them with the remaining bytes and text."""
    spans = merge_spans(lists)
    data, offsets = arrays.byte_view(texts)
    cuts = (
        np.column_stack([spans.starts, spans.ends]) + offsets[spans.rows, None]
    ).ravel()
    cut_offsets = 2 * np.searchsorted(spans.rows, np.arange(len(texts) + 1))
    view = memoryview(data)
    kept_bytes = []
    kept_text = []
    for rows in arrays.slice_texts(texts):
        segments = []
        for row in range(rows.start, rows.stop):
            bounds = [
                offsets[row],
                *cuts[cut_offsets[row] : cut_offsets[row + 1]],
                offsets[row + 1],
            ]
            segments.append(
                [view[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            )
        kept_bytes.append(pa.array(map(b"".join, segments), pa.binary()))
        kept_text.append(pa.array(map(_decode_complete_chars, segments), pa.string()))
    return pa.StructArray.from_arrays(
        [
            spans.to_arrow(len(texts)),
            pa.concat_arrays(kept_bytes),
            pa.concat_arrays(kept_text),
        ],
        ["spans", "kept_bytes", "kept_text"],
    )


def _decode_complete_chars(segments: list[memoryview]) -> str:
    return "".join(str(segment, "utf-8", "ignore") for segment in segments)


def _parse_phrase_batch(
    batch_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Parse a batch of windows into each phrase's row, start, end, anchor and recurrence flag."""
    chunk = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1]
    unit_size = min(8, anchor_length)
    units = arrays.sliding_uint64_view(chunk)[
        : len(chunk) - unit_size + 1
    ] << np.uint64(64 - 8 * unit_size)
    hashes = arrays.rolling_hashes(units, anchor_length, unit_size)
    anchors = arrays.rolling_min(hashes, length - anchor_length + 1)

    is_start = arrays.run_start_mask(anchors)
    text_bounds = np.concatenate([offsets, offsets - length + 1]) - batch_start
    is_start[text_bounds[(text_bounds >= 0) & (text_bounds < len(is_start))]] = True
    run_starts = np.flatnonzero(is_start)
    # Periodic text keeps the same anchor indefinitely, so split runs every `length` windows.
    phrases_per_run = -(-np.diff(run_starts, append=len(is_start)) // length)
    windows = (
        np.repeat(run_starts, phrases_per_run)
        + arrays.ranges(0, phrases_per_run) * length
    )

    starts = windows + batch_start
    ends = np.append(windows[1:], len(is_start)) + batch_start + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[rows + 1]
    anchors, low_hashes = anchors[windows[in_bounds]], np.sort(
        hashes[hashes <= anchors.max()]
    )
    recurs = np.isin(anchors, low_hashes[~arrays.run_start_mask(low_hashes)])
    return rows[in_bounds], starts[in_bounds], ends[in_bounds], anchors, recurs


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.flatnonzero(arrays.run_start_mask(rows["anchor"].to_numpy()))
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy() + 1, bounds)
        for anchor_slice in arrays.slice_by_size(sizes[:-1], _INDEX_BYTES):
            yield rows[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        pending = [rows[bounds[-1] :]]
    yield from pending

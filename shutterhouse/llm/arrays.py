"""NumPy views of Arrow batches and vectorized array helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunk size for text processing, small enough for temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The odd multipliers of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`; an oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        cutoff = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = max(start + 1, cutoff)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that group non-null texts into chunks of about `max_bytes` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_texts(batch["text"]))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(byte_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to boundary offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = values * _MIX_1
    values ^= values >> np.uint64(32)
    values *= _MIX_2
    return values


def rolling_hashes(hashes: np.ndarray, length: int, window_size: int = 1) -> np.ndarray:
    """Extend hashes of windows of `window_size` items to windows of `length` items by doubling."""
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = mix_hash64(hashes[:-step])
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes


def rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of `length` values."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values

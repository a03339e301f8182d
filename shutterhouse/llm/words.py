"""Vectorized word splitting and hashing for batches of text, delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shutterhouse.llm.arrays import (
    byte_view,
    sliding_uint64_view,
    mix_hash64,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words longer than this are hashed individually; the rest are vectorized, eight bytes at a time.
_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words as byte ranges of `data`. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        blocks = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        hashes = mix_hash64(first_block + mix_hash64(sizes.view(np.uint64)))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix_hash64(mix_hash64(hashes[pending]) + block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix_hash64(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words. Each text is followed by a space in the returned `data`."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, text_offsets = byte_view(pc.binary_join_element_wise(texts, empty, space))
    starts, ends = find_true_runs(~is_space(data))
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))

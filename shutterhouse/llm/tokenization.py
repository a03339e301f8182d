"""BPE encoding and decoding of a corpus as narrow transformations, with no shuffle.

Each task splits its texts on whitespace and dictionary-encodes the segments with Arrow. Only
distinct segments go through the transducer, and Arrow maps the results back to their positions.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import arrays
from shutterhouse.llm.corpus import (
    limit_arrow_batch_size,
    null_to_empty,
    with_struct_fields,
)
from shutterhouse.llm.transducer import TextDecoder
from shutterhouse.llm.vocabulary import Vocabulary
from shutterhouse.llm.words import is_space

_ENCODE_BATCH_BYTES = 1 << 21
_DECODE_BATCH_BYTES = 1 << 16
_MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_OVERHEAD = 140
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text` into an `ids` column, overwriting any existing one.

    No special tokens are inserted, but those that appear in the text map to their ids. Null or
    empty text yields no ids. Rows are encoded independently, so duplicate rows get the same ids.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary)

    return limit_arrow_batch_size(docs).withColumn(
        "ids", encode_udf(null_to_empty("text"))
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, overwriting any existing one.

    Special tokens are included in the output. Null and unknown ids are skipped, and a null list
    is treated as empty.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_list_decoder(vocabulary), batches)

    return limit_arrow_batch_size(docs).withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_lists = _make_list_decoder(vocabulary)
        for ids in _encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, decode_lists(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(
        limit_arrow_batch_size(docs),
        round_trip_udf(null_to_empty("text")),
        "ids",
        "decoded",
    )


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    added_lead_bytes = (token.encode()[0] for token in vocabulary.added)
    is_word_start = ~np.isin(
        np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
    )
    encode_segment = _make_segment_encoder(vocabulary)
    for texts in batches:
        for rows in arrays.slice_texts(texts, _ENCODE_BATCH_BYTES):
            yield _encode_texts(texts[rows], is_word_start, encode_segment)


def _make_list_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes lists of token ids to text."""
    separator = vocabulary.separator
    token_bytes = [
        b"" if data is None else separator + data
        for data in (*vocabulary.token_bytes, None)
    ]
    token_bytes = pa.array(token_bytes, pa.large_binary())

    def decode_lists(id_lists: pa.ListArray) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = []
        for rows in arrays.slice_by_size(counts, arrays.CHUNK_BYTES):
            ids = id_lists[rows].flatten().fill_null(-1).to_numpy().astype(np.uint64)
            data, offsets = arrays.byte_view(
                token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
            )
            bounds = pairwise(offsets[arrays.counts_to_offsets(counts[rows])].tolist())
            texts += (
                _decode(data[start + len(separator) : end]) for start, end in bounds
            )
        return pa.array(texts, pa.string())

    return decode_lists


class _BoundedCache(dict):
    """Memoization cache that evicts all entries once it exceeds its size limit."""

    def __init__(self, function: Callable[[Hashable], bytes]) -> None:
        self.function, self.size = function, 0

    def __missing__(self, key: Hashable) -> bytes:
        if self.size > _MAX_CACHE_BYTES:
            self.clear()
            self.size = 0
        self[key] = value = self.function(key)
        self.size += _CACHE_ENTRY_OVERHEAD + len(value)
        return value


def _make_segment_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Return a cached function that encodes a segment to token ids packed as 32-bit integers."""

    def encode_word(word: str | int) -> bytes:
        return array(
            "i", [word] if type(word) is int else vocabulary.encode_word(word)
        ).tobytes()

    encode_word_cached = _BoundedCache(encode_word).__getitem__
    return _BoundedCache(
        lambda segment: b"".join(map(encode_word_cached, vocabulary.words(segment)))
    ).__getitem__


def _encode_texts(
    texts: pa.Array, is_word_start: np.ndarray, encode_segment: Callable[[str], bytes]
) -> pa.ListArray:
    data, offsets = arrays.byte_view(texts)
    # Splitting at the last whitespace byte before a word is safe: no word, added token or Unicode
    # composition crosses that boundary.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & is_word_start[data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *buffers
    ).dictionary_encode()
    distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array(list(map(encode_segment, distinct_segments)), pa.large_binary())
    packed, packed_offsets = arrays.byte_view(encoded.take(segments.indices))
    counts = np.diff(packed_offsets[np.searchsorted(bounds, offsets)]) // 4
    return arrays.list_array(counts, packed.view(np.int32))


def _decode(data: np.ndarray) -> str:
    decoder = TextDecoder()
    starts = range(0, len(data), _DECODE_BATCH_BYTES)
    chunks = [
        decoder.feed(data[start : start + _DECODE_BATCH_BYTES].tobytes())
        for start in starts
    ]
    return "".join([*chunks, decoder.feed(b"", last=True)])

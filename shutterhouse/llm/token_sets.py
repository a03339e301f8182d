"""Executor-side functions for the Jaccard join: shingle texts and match groups of token sets.

A *token* is the 64-bit hash of a shingle. Thresholds are fractions, and all comparisons against
them use integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shutterhouse.llm import arrays
from shutterhouse.llm.words import split_words
from shutterhouse.operators.graph_tasks import find_component_roots

Batches = Iterable[pa.RecordBatch]

# A sketch covers the number of tokens a similar set may be missing, plus a margin of
# SPARE_TOKENS + size // SPARE_DIVISOR.
SPARE_TOKENS, SPARE_DIVISOR = 4, 20

_TOKEN_BATCH_SIZE = 4096


class GroupMembers(NamedTuple):
    """A group's token sets, flattened into `tokens`. `holders` gives each token's set index."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's token set and the concatenated sets, each sorted ascending."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so one with fewer than `width` words still yields a single shingle.
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded[arrays.ranges(text_starts, word_counts)] = words.hashes()
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = arrays.rolling_hashes(padded, width)[arrays.ranges(text_starts, counts)]
    tokens = arrays.mix_hash64(tokens).view(np.int64)
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_mask = arrays.run_start_mask(tokens)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return (
        np.diff(arrays.counts_to_offsets(distinct_mask)[offsets]),
        tokens[distinct_mask],
    )


def sketch(
    batches: Batches, width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size, a digest of the full set and a prefix of its smallest tokens."""
    for chunk in arrays.chunk_text_batches(batches):
        sizes, tokens = shingle_sets(chunk["text"], width)
        offsets = arrays.counts_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        max_missing = sizes * (1 - threshold).numerator // (1 - threshold).denominator
        prefix_lengths = np.minimum(
            sizes, max_missing + SPARE_TOKENS + sizes // SPARE_DIVISOR
        )
        prefixes = arrays.list_array(
            prefix_lengths, tokens[arrays.ranges(offsets[:-1], prefix_lengths)]
        )
        yield pa.record_batch(
            {"id": chunk["id"], "size": sizes, "digest": digests, "least": prefixes}
        )


def shingle(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield each text's full token set."""
    for chunk in arrays.chunk_text_batches(batches):
        token_sets = arrays.list_array(*shingle_sets(chunk["text"], width))
        yield pa.record_batch({"id": chunk["id"], "tokens": token_sets})


def match_groups(batches: Batches, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Link sets in `queries` to similar sets in `members`, whose combined tokens are in `union`.

    Yields a spanning forest for each pair of groups. It preserves the connected components of
    the similarity graph and has fewer edges than the groups have sets.
    """
    for batch in batches:
        forests = [
            _links(
                _unpack_members(queries),
                _unpack_members(members),
                union.values.to_numpy(),
                threshold,
            )
            for queries, members, union in zip(
                batch["queries"], batch["members"], batch["union"]
            )
        ]
        yield pa.record_batch(list(np.hstack(forests)), ["a", "b"])


def _links(
    queries: GroupMembers, group: GroupMembers, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Prune queries by overlap with the group's union, then compare the rest with each member."""
    in_union = (
        union.take(np.searchsorted(union, queries.tokens), mode="clip")
        == queries.tokens
    )
    max_overlaps = np.bincount(queries.holders[in_union], minlength=len(queries.ids))
    best_case_sizes = np.maximum(max_overlaps, group.sizes.min())
    is_candidate = meets_jaccard_threshold(
        max_overlaps, queries.sizes, best_case_sizes, threshold
    )
    if not is_candidate.any():
        return np.empty((2, 0), np.int64)

    shared_tokens = np.unique(queries.tokens[in_union & is_candidate[queries.holders]])
    overlaps = np.zeros((is_candidate.sum(), len(group.ids)), np.int64)
    for start in range(0, len(shared_tokens), _TOKEN_BATCH_SIZE):
        tokens = shared_tokens[start : start + _TOKEN_BATCH_SIZE]
        product = (
            _incidence_matrix(queries, tokens)[is_candidate]
            @ _incidence_matrix(group, tokens).T
        )
        overlaps += product.astype(np.int64)
    is_similar = meets_jaccard_threshold(
        overlaps, queries.sizes[is_candidate, None], group.sizes, threshold
    )

    ids, (rows, columns) = np.concatenate(
        [queries.ids[is_candidate], group.ids]
    ), np.nonzero(is_similar)
    roots = ids[find_component_roots(rows, columns + len(is_similar), len(ids))]
    return np.stack([ids, roots])[:, ids != roots]


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold. Accepts arrays or Spark columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _unpack_members(group: pa.ListScalar) -> GroupMembers:
    ids, sizes, token_sets = (
        group.values.field(name) for name in ("id", "size", "tokens")
    )
    set_indices = arrays.counts_to_run_ids(token_sets.value_lengths().to_numpy())
    return GroupMembers(
        ids.to_numpy(), sizes.to_numpy(), token_sets.flatten().to_numpy(), set_indices
    )


def _incidence_matrix(members: GroupMembers, tokens: np.ndarray) -> np.ndarray:
    """Return the binary set-by-token membership matrix. `tokens` must be sorted."""
    in_range = np.flatnonzero(
        (members.tokens >= tokens[0]) & (members.tokens <= tokens[-1])
    )
    columns = np.searchsorted(tokens, members.tokens[in_range])
    is_match = tokens[columns] == members.tokens[in_range]
    matrix = np.zeros((len(members.ids), len(tokens)), np.float32)
    matrix[members.holders[in_range][is_match], columns[is_match]] = 1
    return matrix

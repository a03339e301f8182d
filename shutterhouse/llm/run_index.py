"""A run-length compressed Burrows-Wheeler transform (BWT) index over one block of phrases.

The index stores one entry per BWT run and samples the suffix array only at the two ends of each
run (Gagie, Navarro and Prezza, JACM 2020). Duplicates of a phrase lengthen existing runs without
adding new ones, so a phrase's cost is independent of how often it occurs in the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shutterhouse.llm.arrays import run_start_mask, counts_to_offsets

# Two ranks and a position must fit into one 64-bit sort key.
_BITS = 21
CAPACITY = (1 << _BITS) - 1

_TERMINATOR = 0


class RunIndex(NamedTuple):
    """The runs of the BWT. Positions include a terminator after every phrase."""

    text: np.ndarray
    run_symbols: np.ndarray
    run_bounds: np.ndarray
    head_samples: np.ndarray
    tail_samples: np.ndarray
    phrase_bounds: np.ndarray
    terminator_rows: np.ndarray


def build_index(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> RunIndex:
    """Index the phrases in `data` delimited by `offsets`, with occurrence counts from `copies`."""
    text = np.insert(data.astype(np.int16) + 1, offsets[1:], _TERMINATOR)
    phrase_bounds = offsets + np.arange(len(offsets))
    suffixes, ranks = suffix_array(text)
    rows = counts_to_offsets(np.repeat(copies, np.diff(phrase_bounds))[suffixes])
    bwt = text[suffixes - 1]
    bounds = np.append(np.flatnonzero(run_start_mask(bwt)), len(text))
    return RunIndex(
        text,
        run_symbols=bwt[bounds[:-1]],
        run_bounds=rows[bounds],
        head_samples=suffixes[bounds[:-1]],
        tail_samples=suffixes[bounds[1:] - 1],
        phrase_bounds=phrase_bounds,
        terminator_rows=rows[ranks[phrase_bounds[1:] - 1]],
    )


def matching_statistics(index: RunIndex) -> np.ndarray:
    """Return, for each position, the length of the longest match starting at any other position.

    All phrases are traversed backwards through the index in lockstep. The longest match is always
    with the row above or below. While that row is in the same run, it is preceded by the same byte
    and the match grows by one. At a run boundary the neighbour becomes the nearest run of the same
    byte, and the two suffix array samples give the new length (Boucher et al., DCC 2021).
    """
    by_symbol = np.argsort(index.run_symbols, kind="stable")
    heads = index.run_bounds[:-1]
    tails = index.run_bounds[1:] - 1
    lf_shift, head_lcp, tail_lcp = np.zeros((3, len(by_symbol)), np.int64)
    lf_shift[by_symbol] = (
        counts_to_offsets(np.diff(index.run_bounds)[by_symbol])[:-1] - heads[by_symbol]
    )
    prev_runs = by_symbol[:-1]
    next_runs = by_symbol[1:]
    tail_lcp[prev_runs] = head_lcp[next_runs] = _common_prefix_lengths(
        index.text, index.tail_samples[prev_runs] - 1, index.head_samples[next_runs] - 1
    )

    sizes = np.diff(index.phrase_bounds) - 1
    longest_first = np.argsort(-sizes)
    rows = index.terminator_rows[longest_first]
    ends = index.phrase_bounds[1:][longest_first] - 1
    lcp_above = lcp_below = np.zeros(len(rows), np.int64)
    lengths = np.zeros(len(index.text), np.int32)
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    for step, n_active in enumerate(active_counts, start=1):
        rows = rows[:n_active]
        runs = np.searchsorted(tails, rows)
        lcp_above = np.where(
            rows == heads[runs], head_lcp[runs], lcp_above[:n_active] + 1
        )
        lcp_below = np.where(
            rows == tails[runs], tail_lcp[runs], lcp_below[:n_active] + 1
        )
        lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        rows = rows + lf_shift[runs]
    return lengths


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of 9-bit symbols by prefix doubling; return it and its inverse."""
    size = len(text)
    if size > CAPACITY:
        raise ValueError(f"An index holds {CAPACITY} symbols at most, not {size}.")
    padded = np.concatenate([text + 1, np.zeros(3, np.int64)])
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    tied = slots = np.arange(size)
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    prefix_length = 4
    while len(tied):
        packed = np.sort(keys << _BITS | tied)
        tied = packed & CAPACITY
        is_start = run_start_mask(packed >> _BITS)
        suffixes[slots] = tied
        ranks[tied] = group_ranks = np.maximum.accumulate(slots * is_start) + 1
        unresolved = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        tied, slots = tied[unresolved], slots[unresolved]
        keys = group_ranks[unresolved] << _BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffixes, ranks[:-1] - 1


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length per position pair, stopping at a terminator."""
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    length = 0
    while len(pairs):
        lengths[pairs] = length
        symbols = text[left]
        equal = np.flatnonzero((symbols == text[right]) & (symbols != _TERMINATOR))
        pairs = pairs[equal]
        left = left[equal] + 1
        right = right[equal] + 1
        length = length + 1
    return lengths

"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

The end of a word can only affect tokens within a bounded lookahead, which depends only on the
merge list (Berglund and van der Merwe, NCMA 2023). Earlier tokens are final, so a word of any
length can be encoded with a buffer of twice that lookahead.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]


class MergeTransducer:
    """Encodes a stream of single-byte symbols as tokens by applying merges in rank order."""

    def __init__(self, merges: Sequence[Merge]) -> None:
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.made = [token for _, _, token in merges]
        self.sizes = token_sizes(merges)
        self.lookahead = lookahead_bound(merges, self.sizes)
        self.capacity = 2 * max(self.lookahead, *self.sizes.values(), 1)

    def encode(self, symbols: Iterable[int]) -> Iterator[int]:
        """Consume the symbols of one word and yield each token once it is final."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.capacity))
        while len(buffer) == self.capacity:
            consumed = 0
            for token in self._merge(buffer.copy()):
                end = consumed + self.sizes.get(token, 1)
                if end > self.capacity - self.lookahead:
                    break
                consumed = end
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merge(buffer)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self.ranks.get
        merged_tokens = self.made
        sentinel_rank = len(self.made)
        ranks = [*map(get_rank, pairwise(tokens), repeat(sentinel_rank)), sentinel_rank]
        while (min_rank := min(ranks)) < sentinel_rank:
            pos = ranks.index(min_rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = token = merged_tokens[min_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), sentinel_rank)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((token, tokens[pos + 1]), sentinel_rank)
        return tokens


class TextDecoder:
    """Incremental UTF-8 decoder that buffers only the bytes of an incomplete character."""

    def __init__(self) -> None:
        self.unfinished = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        """Return the characters completed by `data`, replacing invalid UTF-8 with U+FFFD."""
        data = self.unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self.unfinished = data[consumed:]
        return text


def token_sizes(merges: Sequence[Merge]) -> dict[int, int]:
    """Count the symbols in each merged token. Each must be produced exactly once, before use."""
    sizes = {}
    pending = {token for _, _, token in merges}
    for left, right, token in merges:
        if token not in pending or left in pending or right in pending:
            raise ValueError(
                "Every token must be made by one merge, ahead of those that use it."
            )
        pending.remove(token)
        sizes[token] = sizes.get(left, 1) + sizes.get(right, 1)
    return sizes


def lookahead_bound(merges: Sequence[Merge], sizes: dict[int, int]) -> int:
    """Return an upper bound on the number of trailing symbols whose tokens can still change.

    Changes propagate left one token at a time, and only through merges of increasing rank: if a
    merge's right token is unstable, so are its left token and its result. `max_distance` tracks
    how far from the end of the input each token can start and still be unstable.
    """
    max_distance: dict[int, int] = {}
    for left, right, token in merges:
        distance = max_distance.get(right, 0) + sizes.get(left, 1)
        max_distance[left] = max_distance[token] = max(
            max_distance.get(left, 0), distance
        )
    return max(max_distance.values(), default=0)

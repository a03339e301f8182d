"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or at a boundary
chosen by paragraph hash (content-defined chunking), and long sentences are split by word hash in
the same way. An insertion therefore changes only its own branch and shifts no others. Root hashes
are equal if and only if the texts are. Trees are compared without the original texts, descending
only into branches that differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shutterhouse.llm import arrays
from shutterhouse.llm.corpus import null_to_empty
from shutterhouse.llm.spans import SPANS_DDL

PARAGRAPHS_PER_SECTION = 8
LONG_SENTENCE_CHARS, WORDS_PER_PIECE = 200, 8

_SENTENCE = re.compile(
    r"(?=.)[^.!?。！？\r\n]*+[.!?。！？]*+[ \t]*+[\r\n]*+", re.DOTALL
)
_WORD = re.compile(r"\S+\s*|\s+")
# Domain separation: a prefix per level prevents a leaf from hashing like an internal node.
_LEAF = b"\x00"
_PARAGRAPH = b"\x01"
_SECTION = b"\x02"
_ROOT = b"\x03"
_TREE_DDL = """
    root string, sections array<bigint>, section_ends array<int>,
    paragraphs array<bigint>, paragraph_ends array<int>,
    sentences array<bigint>, sentence_ends array<int>"""
_TREE_BATCH_SIZE = 512

_Ranges = list[tuple[int, int]]


class _MerkleTree(NamedTuple):
    """64-bit node hashes and their end offsets: child indices, or code points for sentences."""

    root: str
    sections: list[int]
    section_ends: list[int]
    paragraphs: list[int]
    paragraph_ends: list[int]
    sentences: list[int]
    sentence_ends: list[int]

    def levels(self) -> Iterator[tuple[list[int], list[int]]]:
        """Yield the hashes and end offsets of each level below the root, from the top down."""
        return zip(self[1::2], self[2::2])


def merkle_tree(text: str | Column) -> Column:
    """Build the Merkle tree of a text. Its `root` field, a hex SHA-256, is the fingerprint.

    Null is treated as empty text, whose tree has no sections. Text without whitespace or sentence
    terminators is a single leaf, regardless of length. The tree depends only on the text.
    """
    return F.arrow_udf(_build_trees, _TREE_DDL)(null_to_empty(text))


def compare_trees(old: str | Column, new: str | Column) -> Column:
    """Diff two Merkle trees to locate the edits between the old and new text.

    Returns a struct with these fields:

    - `removed`, `added`: half-open code point ranges of the sentences found only in the old or only
      in the new text, with adjacent ranges merged
    - `likeness`: similarity from 0 to 1, the fraction of both texts outside those ranges

    Moving a paragraph or sentence does not count as an edit. Duplicates are matched one to one,
    earliest first. Two empty texts have similarity 1, and a null tree is treated as empty text.
    """
    ddl = f"likeness double, removed {SPANS_DDL}, added {SPANS_DDL}"
    return F.arrow_udf(_compare_trees, ddl)(old, new)


def _build_trees(texts: pa.Array) -> pa.Array:
    hashes_type = pa.list_(pa.int64())
    ends_type = pa.list_(pa.int32())
    tree_type = pa.struct(
        zip(_MerkleTree._fields, (pa.string(), *(hashes_type, ends_type) * 3))
    )
    chunks = (texts[row_slice].to_pylist() for row_slice in arrays.slice_texts(texts))
    return pa.concat_arrays(
        [pa.array(list(map(_build_tree, chunk)), tree_type) for chunk in chunks]
    )


def _build_tree(text: str) -> _MerkleTree:
    sentences = list(_split_sentences(text))
    leaves = [sha256(_LEAF + sentence.encode()).digest() for sentence in sentences]
    paragraph_ends = _group_end_offsets(
        [sentence[-1] in "\r\n" for sentence in sentences]
    )
    paragraphs = _hash_parent_nodes(_PARAGRAPH, leaves, paragraph_ends)
    is_section_end = [
        digest[-1] % PARAGRAPHS_PER_SECTION == 0
        or sentences[end - 1].endswith(("\n\n", "\n\r\n"))
        for digest, end in zip(paragraphs, paragraph_ends)
    ]
    section_ends = _group_end_offsets(is_section_end)
    sections = _hash_parent_nodes(_SECTION, paragraphs, section_ends)
    return _MerkleTree(
        sha256(b"".join([_ROOT, *sections])).hexdigest(),
        *(_truncate_digests(sections), section_ends),
        *(_truncate_digests(paragraphs), paragraph_ends),
        *(_truncate_digests(leaves), list(accumulate(map(len, sentences)))),
    )


def _split_sentences(text: str) -> Iterator[str]:
    for sentence in _SENTENCE.findall(text):
        if len(sentence) <= LONG_SENTENCE_CHARS:
            yield sentence
        else:
            words = _WORD.findall(sentence)
            ends = _group_end_offsets(
                [crc32(word.encode()) % WORDS_PER_PIECE == 0 for word in words]
            )
            yield from (
                "".join(words[start:end]) for start, end in pairwise([0, *ends])
            )


def _group_end_offsets(end_flags: list[bool]) -> list[int]:
    """Convert end-of-group flags to exclusive end offsets. The last item always ends a group."""
    return [
        end
        for end, is_end in enumerate(end_flags, start=1)
        if is_end or end == len(end_flags)
    ]


def _hash_parent_nodes(
    prefix: bytes, children: list[bytes], ends: list[int]
) -> list[bytes]:
    branches = (b"".join(children[start:end]) for start, end in pairwise([0, *ends]))
    return [sha256(prefix + branch).digest() for branch in branches]


def _truncate_digests(digests: list[bytes]) -> list[int]:
    return np.frombuffer(b"".join(digests), ">i8")[::4].tolist()


def _compare_trees(old: pa.Array, new: pa.Array) -> pa.Array:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    diff_type = pa.struct(
        [("likeness", pa.float64()), ("removed", spans_type), ("added", spans_type)]
    )
    return pa.array(list(map(_compare_tree_pair, _read(old), _read(new))), diff_type)


def _read(trees: pa.StructArray) -> Iterator[_MerkleTree]:
    for start in range(0, len(trees), _TREE_BATCH_SIZE):
        roots, *levels = trees[start : start + _TREE_BATCH_SIZE].flatten()
        yield from map(_MerkleTree, roots.to_pylist(), *map(_to_python_lists, levels))


def _to_python_lists(lists: pa.ListArray) -> list[list[int]]:
    values = lists.flatten().to_numpy().tolist()
    offsets = arrays.counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _compare_tree_pair(
    old: _MerkleTree, new: _MerkleTree
) -> tuple[float, _Ranges, _Ranges]:
    total_chars = sum(old.sentence_ends[-1:] + new.sentence_ends[-1:])
    if old.root == new.root or not total_chars:
        return 1.0, [], []
    removed, added = [(0, len(old.sections))], [(0, len(new.sections))]
    for (old_hashes, old_ends), (new_hashes, new_ends) in zip(
        old.levels(), new.levels()
    ):
        removed, added = (
            _unmatched_ranges(
                old_hashes, old_ends, removed, _count_hashes(new_hashes, added)
            ),
            _unmatched_ranges(
                new_hashes, new_ends, added, _count_hashes(old_hashes, removed)
            ),
        )
    return (
        1 - sum(end - start for start, end in removed + added) / total_chars,
        removed,
        added,
    )


def _count_hashes(hashes: list[int], node_ranges: _Ranges) -> Counter[int]:
    return Counter(chain.from_iterable(hashes[start:end] for start, end in node_ranges))


def _unmatched_ranges(
    hashes: list[int],
    ends: list[int],
    node_ranges: _Ranges,
    other_hash_counts: Counter[int],
) -> _Ranges:
    """Return the child ranges of unmatched nodes in `node_ranges`, merging adjacent ranges."""
    child_ranges: _Ranges = []
    for node in chain.from_iterable(range(*bounds) for bounds in node_ranges):
        if other_hash_counts.get(hashes[node]):
            other_hash_counts[hashes[node]] -= 1
            continue
        start = ends[node - 1] if node else 0
        if child_ranges and child_ranges[-1][1] == start:
            start, _ = child_ranges.pop()
        child_ranges.append((start, ends[node]))
    return child_ranges

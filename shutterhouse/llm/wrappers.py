"""Wrapper induction: infer union-free regular expressions over block tokens by alignment.

Each page starts as a literal wrapper that matches only itself. Aligning two wrappers generalises
them to one that matches the pages of both (Crescenzi, Mecca and Merialdo, VLDB 2001):

- A text mismatch turns constant text into a *slot*.
- An unmatched sequence that repeats an adjacent one (a tandem repeat) becomes a *repeated* group.
- Any other unmatched sequence becomes *optional*.

Terms accumulate statistics on the text they match, used later to identify the main content.
"""

from __future__ import annotations

import json
import operator
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import wraps
from typing import NamedTuple

from shutterhouse.llm.html_tokens import CLOSE, CONTAINER_TAGS, TEXT

GROUP = "("
VARIES = -1

_MAX_REPEAT_LENGTH = 4
# Sibling lists longer than this are indexed by label instead of scanned linearly.
_MAX_SCANNED_SIBLINGS = 64

RepeatPattern = tuple[str, ...]
PageCountCombiner = Callable[[int, int], int]
LabelTree = dict[str, "LabelTree"]


class TextStats(NamedTuple):
    """Statistics for a text term. `constant` is the checksum of its fixed text, or `VARIES`."""

    count: int
    chars: int
    link_chars: int
    constant: int

    def plus(self, other: TextStats) -> TextStats:
        """Return the combined statistics of `self` and `other`."""
        return TextStats(
            self.count + other.count,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.constant if self.constant == other.constant else VARIES,
        )


class Term(NamedTuple):
    """A text, element or group node. `blocks` indexes its texts on the page being extracted."""

    label: str
    parts: Sequence[Term]
    pages: int
    optional: bool = False
    repeated: bool = False
    text: TextStats | None = None
    blocks: tuple[int, ...] = ()


def any_depth(function: Callable) -> Callable:
    """Lift the recursion limit while the decorated function runs, to handle deeply nested pages.

    This only works for direct calls between Python functions, which use no C stack. The recursion
    must therefore not pass through `map`, `reduce` or a generator.
    """

    @wraps(function)
    def wrapped(*args, **kwargs):
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(2**31 - 1)
        try:
            return function(*args, **kwargs)
        finally:
            sys.setrecursionlimit(original_limit)

    return wrapped


def build_literal_wrapper(
    tokens: Iterable[str],
    text_stats: Iterable[TextStats],
    page_count: int,
    numbered: bool,
) -> Term:
    """Build the wrapper for `page_count` pages that have exactly this token sequence."""
    stack: list[tuple[str, list[Term]]] = [("", [])]
    blocks = enumerate(text_stats)
    for token in tokens:
        if token == TEXT:
            block_index, stats = next(blocks)
            stack[-1][1].append(
                Term(
                    TEXT, (), page_count, False, False, stats, (block_index,) * numbered
                )
            )
        elif token == CLOSE:
            label, parts = stack.pop()
            # Disambiguate unnamed containers by the label of their first child.
            if label.endswith("//") and label[:-2] in CONTAINER_TAGS:
                label += "/" + parts[0].label[:24]
            stack[-1][1].append(Term(label, parts, page_count))
        else:
            stack.append((token, []))
    return Term("", stack[0][1], page_count)


@any_depth
def align(
    term: Term, other: Term, combine_page_counts: PageCountCombiner = operator.add
) -> Term:
    """Merge two terms with the same label into one that matches everything either matches."""
    return _align(term, other, combine_page_counts)


def _align(term: Term, other: Term, combine_page_counts: PageCountCombiner) -> Term:
    return Term(
        term.label,
        (
            _align_parts(term.parts, other.parts, combine_page_counts)
            if term.text is None
            else ()
        ),
        combine_page_counts(term.pages, other.pages),
        term.optional or other.optional,
        term.repeated or other.repeated,
        term.text and term.text.plus(other.text),
        term.blocks + other.blocks,
    )


def walk(term: Term) -> Iterator[Term]:
    """Yield a term and all of its descendants."""
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack.extend(term.parts)


class WrapperMatcher:
    """Aligns pages with a wrapper, using a label index to skip terms that only other pages use."""

    def __init__(self, wrapper: Term) -> None:
        self._wrapper = wrapper
        wide_terms = (
            term for term in walk(wrapper) if len(term.parts) > _MAX_SCANNED_SIBLINGS
        )
        self._places = {id(term): _label_positions(term.parts) for term in wide_terms}

    @any_depth
    def match(self, page: Term) -> Term:
        """Align a page with every term that it could match."""
        terms = (
            self._near(self._wrapper, _label_tree(page))
            if self._places
            else self._wrapper
        )
        return align(terms, page)

    def _near(self, term: Term, page_labels: LabelTree) -> Term:
        """Select children with a label in `page_labels` and any that may form a repeat with one."""
        parts, selected = term.parts, []
        if positions := self._places.get(id(term)):
            offsets = range(-2 * _MAX_REPEAT_LENGTH, 2 * _MAX_REPEAT_LENGTH + 1)
            nearby = {
                pos + offset
                for label in page_labels
                for pos in positions.get(label, ())
                for offset in offsets
            }
            parts = [parts[pos] for pos in sorted(nearby) if 0 <= pos < len(parts)]
        for part in parts:
            subtree = (
                page_labels
                if part.label.startswith(GROUP)
                else page_labels.get(part.label)
            )
            selected.append(self._near(part, subtree) if subtree else part)
        return term._replace(parts=selected)


@any_depth
def expression(term: Term) -> str:
    """Write a wrapper for people to read, as in `<ul>(<li>#slot</li>)+</ul>(<p>#fixed</p>)?`."""
    return _format_expression(term)


def _format_expression(term: Term) -> str:
    inner = "".join([_format_expression(part) for part in term.parts])
    tag = term.label.partition("/")[0]
    if term.text:
        inner = "#slot" if term.text.constant == VARIES else "#fixed"
    elif tag and not tag.startswith(GROUP):
        inner = f"<{tag}>{inner}</{tag}>"
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper as a flat list of terms to avoid JSON nesting limits."""
    terms = [(term.label, len(term.parts), *term[2:-1]) for term in walk(wrapper)]
    return json.dumps(terms, separators=(",", ":"))


def from_json(serialized: str) -> Term:
    """Deserialize a wrapper from the flat `to_json` format or from nested lists."""

    def parse_nested(fields: list) -> Term:
        label, parts, pages, optional, repeated, text, _ = fields
        return Term(
            label,
            [*map(parse_nested, parts)],
            pages,
            optional,
            repeated,
            text and TextStats(*text),
        )

    rows, terms = json.loads(serialized), []
    if isinstance(rows[0], str):
        return parse_nested(rows)
    for label, size, pages, optional, repeated, text in reversed(rows):
        start = len(terms) - size
        terms[start:] = [
            Term(
                label,
                terms[start:],
                pages,
                optional,
                repeated,
                text and TextStats(*text),
            )
        ]
    return terms[0]


def _align_parts(
    left: Sequence[Term], right: Sequence[Term], combine_page_counts: PageCountCombiner
) -> list[Term]:
    """Collapse known repeats, then those found at mismatches; mark unmatched terms optional."""
    known_patterns = list(dict.fromkeys(_known_repeats((*left, *right))))
    while True:
        left, right = _collapse_repeats(left, known_patterns), _collapse_repeats(
            right, known_patterns
        )
        left_labels, right_labels = _labels(left), _labels(right)
        if left_labels == right_labels:
            return [
                _align(term, other, combine_page_counts)
                for term, other in zip(left, right)
            ]
        opcodes = SequenceMatcher(None, left_labels, right_labels).get_opcodes()
        candidates = (
            pattern
            for op, i1, i2, j1, j2 in opcodes
            if op != "equal"
            for pattern in (
                *_candidate_repeats(left_labels, i1, i2),
                *_candidate_repeats(right_labels, j1, j2),
            )
        )
        shortest = min(
            (pattern for pattern in candidates if pattern not in known_patterns),
            key=len,
            default=(),
        )
        if not shortest:
            break
        known_patterns.append(shortest)

    # difflib's autojunk heuristic skips frequent labels in long sequences. If left unmatched,
    # they would be added again for every page.
    replaced = (
        (left_labels[i1:i2], right_labels[j1:j2])
        for op, i1, i2, j1, j2 in opcodes
        if op == "replace"
    )
    if any(set(left_slice) & set(right_slice) for left_slice, right_slice in replaced):
        opcodes = SequenceMatcher(
            None, left_labels, right_labels, autojunk=False
        ).get_opcodes()

    parts = []
    for op, i1, i2, j1, j2 in opcodes:
        if op == "equal":
            parts += [
                _align(term, other, combine_page_counts)
                for term, other in zip(left[i1:i2], right[j1:j2])
            ]
        else:
            parts += (
                term._replace(optional=True) for term in (*left[i1:i2], *right[j1:j2])
            )
    return parts


def _labels(terms: Iterable[Term]) -> RepeatPattern:
    return tuple([term.label for term in terms])


def _label_tree(page: Term) -> LabelTree:
    """Return a trie of the distinct label paths on a page."""
    stack = [(page, tree := {})]
    while stack:
        term, subtree = stack.pop()
        stack += [(part, subtree.setdefault(part.label, {})) for part in term.parts]
    return tree


def _label_positions(terms: Sequence[Term]) -> dict[str, list[int]]:
    """Map each label to the sibling positions where it occurs, directly or within a group."""
    positions = defaultdict(list)
    stack = list(enumerate(terms))
    while stack:
        pos, term = stack.pop()
        if term.label.startswith(GROUP):
            stack += [(pos, part) for part in term.parts]
        else:
            positions[term.label].append(pos)
    return positions


def _known_repeats(terms: Iterable[Term]) -> Iterator[RepeatPattern]:
    """Yield the patterns of siblings already marked as repeated, innermost first."""
    for term in terms:
        if term.repeated and term.label.startswith(GROUP):
            yield from _known_repeats(term.parts)
            yield _labels(term.parts)
        elif term.repeated:
            yield (term.label,)


def _candidate_repeats(
    labels: RepeatPattern, start: int, end: int
) -> Iterator[RepeatPattern]:
    """Yield patterns that repeat consecutively, with an occurrence starting in the mismatch."""
    for size in range(1, _MAX_REPEAT_LENGTH + 1):
        for pos in range(max(0, start - size), min(end, len(labels) - 2 * size + 1)):
            if labels[pos : pos + size] == labels[pos + size : pos + 2 * size]:
                while pos and labels[pos - 1] == labels[pos - 1 + size]:
                    pos -= 1
                yield labels[pos : pos + size]
                break


def _collapse_repeats(
    terms: Sequence[Term], patterns: Iterable[RepeatPattern]
) -> Sequence[Term]:
    """Collapse each pattern in order, skipping the scan when it would be a no-op."""
    counts = None
    for pattern in patterns:
        if counts is None:
            counts = Counter(_labels(terms))
            already_collapsed = {
                (term.label,)
                for term in terms
                if term.repeated and counts[term.label] == 1
            }
        if pattern not in already_collapsed and all(
            label in counts for label in pattern
        ):
            terms, counts = _collapse_repeat(terms, pattern), None
    return terms


def _collapse_repeat(terms: Sequence[Term], pattern: RepeatPattern) -> list[Term]:
    """Replace each run of consecutive occurrences of `pattern` with one repeated term."""
    labels = _labels(terms)
    size = len(pattern)
    collapsed = []
    pos = 0
    while pos < len(terms):
        occurrences = []
        while labels[pos : pos + size] == pattern:
            group = Term(
                GROUP + " ".join(pattern), terms[pos : pos + size], terms[pos].pages
            )
            occurrences.append(group if size > 1 else terms[pos])
            pos += size
        if occurrences:
            collapsed.append(_generalise(occurrences)._replace(repeated=True))
        else:
            collapsed.append(terms[pos])
            pos += 1
    return collapsed


def _generalise(occurrences: list[Term]) -> Term:
    """Merge occurrences from the same pages, using divide and conquer to keep long runs cheap."""
    if len(occurrences) > 16:
        occurrences = [
            _generalise(occurrences[: len(occurrences) // 2]),
            _generalise(occurrences[len(occurrences) // 2 :]),
        ]
    merged = occurrences[0]
    for term in occurrences[1:]:
        merged = _align(merged, term, max)
    return merged._replace(optional=all(term.optional for term in occurrences))

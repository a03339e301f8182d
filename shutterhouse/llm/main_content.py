"""Identify which slots of a wrapper contain the main article.

The heuristics use statistics from the wrapper's matches across all pages of a host. Constant text
is template boilerplate, link-heavy text is navigation, and lists of small records are comments or
teasers. The article is the region with the most remaining text per page, so a page with a short
article and a long sidebar is handled like the host's other pages. Semantic markup is trusted when
present, which also covers hosts with a single page. A class name hint is overridden only if it
would exclude the page's only article, as `content-sidebar-wrap` or `post tag-social` would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from shutterhouse.llm import html_tokens as markup
from shutterhouse.llm.wrappers import GROUP, VARIES, Term, any_depth

# Text unchanged across this many pages is template text. The current page counts twice.
_TEMPLATE_PAGES = 4
_TEMPLATE_WEIGHT = 0.01
_CAPTION_CHARS = 40


class _Region(NamedTuple):
    """A term matched on the page, with aggregate text statistics. `weight` is its prose per page.

    `titled` is true if the region is or contains a top-level heading that is not template text.
    """

    term: Term
    tag: str
    role: str
    parts: list[_Region]
    count: int
    chars: int
    link_chars: int
    weight: float
    varies: bool
    titled: bool = False


@any_depth
def main_blocks(wrapper: Term) -> list[int]:
    """Return the indices of the article's blocks, given a wrapper aligned with one page."""
    page = _build_region(wrapper, doubt_names=False)
    if page is None or not _has_article(page):
        page = _build_region(wrapper, doubt_names=True)
    if page is None:
        return []
    region, path = page, []
    for role in (markup.MAIN, markup.ARTICLE):
        candidate = max(
            _find_by_role(region, role), key=lambda part: part.weight, default=region
        )
        if candidate.weight >= 0.1 * region.weight or candidate.titled:
            path += [(candidate, region)] if region is not page else ()
            region = candidate
    while region.role != markup.ARTICLE and (inner := _find_dominant_container(region)):
        path.append((inner, region))
        region = inner
    preceding_titles = (
        _find_titles_before(inner, outer)
        for inner, outer in reversed(path)
        if outer.titled
    )
    titles = [] if region.titled else next(filter(None, preceding_titles), [])[-1:]
    return sorted(
        block
        for part in (*titles, region)
        for block in _iter_content_blocks(part, part.varies)
    )


def _build_region(term: Term, doubt_names: bool) -> _Region | None:
    if term.text:
        count, chars, link_chars, constant = term.text
        varies = constant == VARIES or term.pages < _TEMPLATE_PAGES
        weight = (chars - link_chars) / term.pages * (1 if varies else _TEMPLATE_WEIGHT)
        region = _Region(
            term, markup.TEXT, "", [], count, chars, link_chars, weight, varies
        )
        return region if term.blocks else None

    tag, role = (
        (GROUP, "")
        if term.label.startswith(GROUP)
        else markup.parse_tag_and_role(term.label)
    )
    # Descend into forms, because some frameworks wrap the whole page in one.
    if (role == markup.FURNITURE and tag != "form") or (
        role == markup.SUSPECT and not doubt_names
    ):
        return None
    parts = [
        region for part in term.parts if (region := _build_region(part, doubt_names))
    ]
    if not parts:
        return None
    *totals, varies, titled = map(sum, zip(*(part[4:] for part in parts)))
    titled = titled or (tag == "h1" and varies)
    region = _Region(term, tag, role, parts, *totals, bool(varies), bool(titled))
    if role == markup.FURNITURE and not region.titled:
        return None
    if role == markup.SUSPECT:
        region = region._replace(role=markup.ARTICLE if tag == markup.ARTICLE else "")
        return region if _contains_titled_article(region) else None
    return None if _is_record_list(region) else region


def _has_article(page: _Region) -> bool:
    return any(_find_by_role(page, markup.ARTICLE)) or page.titled


def _contains_titled_article(region: _Region) -> bool:
    """Return whether a region is or contains a non-repeated article with a top-level heading."""
    roles = (markup.MAIN, markup.ARTICLE)
    candidates = _find_outermost(
        [region], lambda part: part.term.repeated or part.role in roles
    )
    return any(part.titled and not part.term.repeated for part in candidates)


def _is_record_list(region: _Region) -> bool:
    """Detect a repeated div that starts with a short non-heading caption, such as an author."""
    first = region.parts[0]
    return (
        region.term.repeated
        and region.tag == "div"
        and len(region.parts) > 1
        and first.tag not in markup.PROSE_TAGS
        and first.chars < _CAPTION_CHARS * first.count
    )


def _find_dominant_container(region: _Region) -> _Region | None:
    """Return the child container that holds the article, if the region merely encloses it."""
    containers = [part for part in region.parts if part.tag in markup.CONTAINER_TAGS]
    direct_weight = sum(
        part.weight for part in region.parts if part.tag in ("p", markup.TEXT)
    )
    if not containers or direct_weight > 0.15 * region.weight:
        return None
    for container in containers:
        if (
            container.weight >= 0.3 * region.weight
            and container.titled
            and container.parts[1:]
        ):
            return container
    best = max(containers, key=lambda container: container.weight)
    has_duplicate_label = (
        sum(part.term.label == best.term.label for part in containers) > 1
    )
    is_standalone = not (
        has_duplicate_label or best.term.repeated or best.tag == "section"
    )
    return (
        best
        if best.weight >= (0.5 if is_standalone else 0.95) * region.weight
        else None
    )


def _find_outermost(
    regions: list[_Region], predicate: Callable[[_Region], bool]
) -> Iterator[_Region]:
    """Yield the outermost regions that match `predicate`, in document order."""
    stack = regions[::-1]
    while stack:
        if predicate(region := stack.pop()):
            yield region
        else:
            stack += reversed(region.parts)


def _find_by_role(region: _Region, role: str) -> Iterator[_Region]:
    return _find_outermost(region.parts, lambda part: part.role == role)


def _find_headings(
    region: _Region, tags: set[str], drop_template: bool = True
) -> Iterator[_Region]:
    return _find_outermost(
        [region], lambda part: part.tag in tags and (part.varies or not drop_template)
    )


def _find_titles_before(inner: _Region, region: _Region) -> list[_Region]:
    start = min(_iter_content_blocks(inner, False), default=0)
    return [
        t
        for t in _find_headings(region, {"h1"})
        if max(_iter_content_blocks(t, False), default=start) < start
    ]


def _iter_content_blocks(region: _Region, drop_template: bool) -> Iterator[int]:
    """Yield a region's content blocks. Its prose is kept even if it repeats in every article."""
    stack = [(region, drop_template, False)]
    while stack:
        region, drop_template, in_article = stack.pop()
        yield from region.term.blocks
        in_article = in_article or region.role == markup.ARTICLE
        for part in region.parts:
            if part.role == markup.HEADER:
                for heading in _find_headings(part, markup.HEADING_TAGS, drop_template):
                    stack.append((heading, False, False))
            elif part.tag in markup.PROSE_TAGS or part.tag == markup.TEXT:
                stack.append((part, False, False))
            elif not (
                (in_article and part.role == markup.ARTICLE)
                or (drop_template and not part.varies)
                or 2 * part.link_chars > part.chars
            ):
                stack.append((part, drop_template, in_article))

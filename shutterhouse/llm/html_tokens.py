"""Tokenize possibly malformed HTML into a well-nested stream of block tokens and their text.

An element starts with its *label* `tag/role/name` and ends with `CLOSE`; a text block is `TEXT`.
Inline markup is flattened into its enclosing block and elements without text emit no tokens, so
pages from the same template differ in few places. Nesting depth is unlimited.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#", ">"
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
# The role of an element that looks like boilerplate based only on its class, id or ARIA role.
SUSPECT = "suspect"

# HTML tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_OTHER_BLOCK_TAGS = (
    "address caption dd details dl dt fieldset figcaption figure header hgroup li ol"
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | {*_OTHER_BLOCK_TAGS.split(), "summary", "th", "ul"}
)
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies foot footer masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share side
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LAYOUT_MODIFIER = re.compile(r"(?:has|with|no)[-_]\S+")
# Python refuses to parse integers with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")


class TokenizedPage(NamedTuple):
    """A token stream, plus the text and link character count of each `TEXT` token."""

    tokens: list[str]
    texts: list[str]
    link_chars: list[int]


def tokenize(html: str) -> TokenizedPage:
    """Tokenize a page, skipping scripts, styles and comments and inferring missing end tags."""
    tokenizer, parts = _HtmlTokenizer(), _MARKUP.split(
        _OVERSIZED_CHAR_REF.sub("&#0", html)
    )
    tokenizer.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if tag and closing_slash:
            tokenizer.end_tag(tag.lower())
        elif tag:
            tokenizer.start_tag(tag.lower(), attributes)
        if text:
            tokenizer.add_text(text)
    tokenizer.close_down_to(0)
    return tokenizer.page


def parse_tag_and_role(label: str) -> tuple[str, str]:
    """Return the tag and role from an element label. The role may be empty."""
    tag, _, rest = label.partition("/")
    return tag, rest.partition("/")[0]


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.page = TokenizedPage([], [], [])
        self.open_tags: list[str] = []
        self.open_depths: dict[str, list[int]] = defaultdict(list)
        self.block: list[str] = []
        self.in_link, self.link_chars = False, 0

    def add_text(self, text: str) -> None:
        self.block.append(text := unescape(text))
        if self.in_link:
            self.link_chars += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag in ("br", "hr"):
            self.block.append(" ")
        elif tag not in _NON_NESTING_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            role, name = _classify_element(tag, attributes.lower())
            if tag in _BLOCK_TAGS or role or tag in self.open_tags[-1:]:
                self._open(tag, f"{tag}/{role}/{name}")

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif depths := self.open_depths.get(tag):
            self.close_down_to(depths[-1])
            self.in_link = False
        elif tag in _BLOCK_TAGS or tag == "br":
            self.block.append(" ")

    def close_down_to(self, depth: int) -> None:
        """Flush the current text block and close all but the outermost `depth` elements."""
        tokens = self.page.tokens
        if self.block:
            if text := " ".join("".join(self.block).split()):
                tokens.append(TEXT)
                self.page.texts.append(text)
                self.page.link_chars.append(min(self.link_chars, len(text)))
            self.block, self.link_chars = [], 0
        while len(self.open_tags) > depth:
            self.open_depths[self.open_tags.pop()].pop()
            if tokens[-1] in (TEXT, CLOSE):
                tokens.append(CLOSE)
            else:
                tokens.pop()

    def _open(self, tag: str, label: str) -> None:
        depth = len(self.open_tags)
        tags_to_close = (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while depth and self.open_tags[depth - 1] in tags_to_close:
            depth -= 1
        self.close_down_to(depth)
        self.open_depths[tag].append(depth)
        self.open_tags.append(tag)
        self.page.tokens.append(label)


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's role and a name that distinguishes it from others with the same tag."""
    role = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else tag if tag in (ARTICLE, MAIN, HEADER) else ""
    )
    if not attributes:
        return role, ""
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = [name for key in name_attributes for name in values.get(key, "").split()]
    names = [name for name in names if not _LAYOUT_MODIFIER.match(name)]
    words = set(re.findall("[a-z]+", " ".join(names)))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden:
        role = FURNITURE
    elif role != MAIN and words & _BOILERPLATE_KEYWORDS:
        role = role if role == FURNITURE else SUSPECT
    elif values.get("role") in (ARTICLE, MAIN):
        role = values["role"]
    elif HEADER in words and not role:
        role = HEADER
    return role, (
        "" if tag in PROSE_TAGS or not names else re.sub(r"\d{2,}", "", names[0])[:40]
    )

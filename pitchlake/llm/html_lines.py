"""Extract the visible text of an HTML page as one line per block, classified by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Line kinds inferred from the markup: boilerplate, undecided, or prose inside an <article>.
FURNITURE, UNDECIDED, PROSE = range(3)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|iframe|noscript)(?=[\s>]){_ATTRIBUTES}.*?(?:</\1[^>]*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# Tags grouped by their HTML semantics.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figure footer form"
    " header hgroup hr html legend main menu nav ol section summary table tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template"
    " video".split()
)
# Tokens in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe".split()
)
# Names qualified by one of these describe a layout or topic, as in "has-sidebar", and are ignored.
_QUALIFIERS = frozenset("category has no tag with".split())

_IN_FURNITURE = 1
_IN_MAIN = 2
_IN_ARTICLE = 4
_IN_PROSE = 8


class Line(NamedTuple):
    """A block's text and kind. Entities in the text are decoded and whitespace is collapsed."""

    text: str
    kind: int


def visible_lines(page: str) -> list[Line]:
    """Return the non-empty blocks in document order, tolerating any malformed markup.

    If the page has an ``<article>`` or, failing that, a ``<main>`` element, everything outside it
    is classified as boilerplate (`FURNITURE`).
    """
    blocks = _extract_blocks(page)
    content_zones = [zone for _, zone in blocks if not zone & _IN_FURNITURE]
    required_flag = next(
        (
            flag
            for flag in (_IN_ARTICLE, _IN_MAIN)
            if any(z & flag for z in content_zones)
        ),
        0,
    )

    def classify_zone(zone: int) -> int:
        if zone & (_IN_FURNITURE | required_flag) != required_flag:
            return FURNITURE
        return PROSE if zone & _IN_ARTICLE and zone & _IN_PROSE else UNDECIDED

    return [Line(text, classify_zone(zone)) for text, zone in blocks]


def _extract_blocks(page: str) -> list[tuple[str, int]]:
    elements = _OpenElements()
    blocks = [([], 0)]
    position = 0

    def append_text(text: str) -> None:
        fragments, zone = blocks[-1]
        if text and not elements.zone & ~zone & _IN_FURNITURE:
            fragments.append(
                html.unescape(_OVERSIZED_CHAR_REF.sub("&#0;", text))
                if "&" in text
                else text
            )

    for match in _MARKUP.finditer(page):
        append_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            if closing_slash:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
            if tag in _BLOCK_TAGS or blocks[-1][1] & ~elements.zone & _IN_FURNITURE:
                blocks.append(([], elements.zone))
            elif tag == "br":
                append_text(" ")
    append_text(page[position:])
    return [
        (text, zone)
        for fragments, zone in blocks
        if (text := " ".join("".join(fragments).split()))
    ]


class _OpenElements:
    """The stack of open elements, each stored with the flags of its enclosing zones."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, int]] = []
        self._open: Counter[str] = Counter()
        self.zone = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if (
                tag in _PROSE_TAGS
                and self._stack
                and self._stack[-1][0] == tag != "blockquote"
            ):
                self.close(tag)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._stack.append((tag, self.zone))
            self._open[tag] += 1
            self.zone = _zone_flags(tag, attributes, self.zone)

    def close(self, tag: str) -> None:
        closed_tag = None if self._open.get(tag) else tag
        while closed_tag != tag:
            closed_tag, self.zone = self._stack.pop()
            self._open[closed_tag] -= 1


def _zone_flags(tag: str, attributes: str, parent_flags: int) -> int:
    if tag == "main":
        return (parent_flags & ~_IN_FURNITURE) | _IN_MAIN
    if parent_flags & _IN_FURNITURE or tag in ("html", "body"):
        return parent_flags
    tokens = _attribute_tokens(attributes) if attributes else set()
    is_header = (tag == "header" or "header" in tokens) and not parent_flags & (
        _IN_ARTICLE | _IN_MAIN
    )
    if (
        is_header
        or tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_WORDS
        or "hidden=" in tokens
    ):
        return parent_flags | _IN_FURNITURE
    return (
        parent_flags
        | _IN_ARTICLE * (tag == "article")
        | _IN_PROSE * (tag in _PROSE_TAGS)
    )


def _attribute_tokens(attributes: str) -> set[str]:
    """Return the tokens in an element's class, id and role, plus "hidden=" if it is hidden."""
    tokens = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            for parts in (re.findall("[a-z]+", label) for label in value.split()):
                if _QUALIFIERS.isdisjoint(parts[:-1]):
                    tokens.update(parts)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            tokens.add("hidden=")
    return tokens

"""Parse possibly malformed HTML into leaf text blocks, each with its ancestor tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing behaviour.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
LANDMARK_TAGS = frozenset({"article", "main"})
OUTER_PREFIX = "^"
# Open elements that each start tag implicitly closes. Every block element also closes a <p>.
IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# CSS classes such as "has-sidebar" that describe an element's state or topic rather than its role.
MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|without|tag|category)[-_][\w-]*|[\w-]*-(?:open|closed)(?![\w-]))"
)
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric references to stay under Python's int conversion limit. This is safe because
# no valid code point has eight digits.
OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Block(NamedTuple):
    """A text block. ``path`` holds ancestor tags and their dot-prefixed class, id and role tokens."""

    text: str
    tag: str
    path: frozenset[str]
    link_share: float


def nested(path: frozenset[str], own: Collection[str]) -> frozenset[str]:
    """Extend ``path`` with a child element's ``own`` tag and attribute tokens.

    A landmark's ancestors get ``OUTER_PREFIX``, so a form around an article can be distinguished
    from a form inside it.
    """
    if not LANDMARK_TAGS.isdisjoint(own):
        path = frozenset(
            OUTER_PREFIX + token.removeprefix(OUTER_PREFIX) for token in path
        )
    return path if path.issuperset(own) else path.union(own)


class _BlockParser:
    """Track the stack of open block elements and buffer text until the next block boundary."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.in_link = False
        self._open = [("", frozenset())]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        text = unescape(OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        self._linked += len(text) * self.in_link

    def boundary(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, *self._open[-1], min(1.0, self._linked / len(text)))
                )
            self._parts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
            self.end(innermost)
        # Ignore attributes on <html> and <body>, since they do not help distinguish blocks.
        tokens = (
            {tag, *_attribute_tokens(attributes)}
            if attributes and tag not in ("html", "body")
            else {tag}
        )
        self._open.append((tag, nested(self._open[-1][1], tokens)))
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the non-blank text blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, name, attributes = markup.groups("")
        if (tag := name.lower()) == "a":
            parser.in_link = not is_end_tag
        elif tag in RAW_TEXT_TAGS and not is_end_tag:
            position = RAW_TEXT_END[tag].search(html, position).end()
        elif tag and tag not in INLINE_TAGS:
            parser.boundary()
            if is_end_tag:
                parser.end(tag)
                parser.in_link = False
            elif tag not in VOID_TAGS and not attributes.endswith("/"):
                parser.start(tag, attributes)
    parser.text(html[position:])
    parser.boundary()
    return parser.blocks


def _attribute_tokens(attributes: str) -> list[str]:
    tokens = []
    for name, value in ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            tokens += NAME_WORD.findall(MODIFIER_CLASS.sub("", value))
        elif name == "hidden" or name == "style" and INVISIBLE_STYLE.search(value):
            tokens.append("hidden")
    return [f".{token.lower()}" for token in tokens]

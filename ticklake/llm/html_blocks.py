"""Parse an HTML page into leaf blocks: the runs of text between block-level tags.

Malformed markup is tolerated, as in browsers. Parsing takes a single pass, even with unclosed tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![a-z/!?]))++)" r"|<!--(?:-?>|.*?(?:-->|\Z))"
    # Elements whose content is excluded from the page text.
    r"|<(?P<unseen>script|style|title|template|noscript|textarea|select|svg|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=unseen)\s*+>|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the blocks in the index range [`first`, `end`)."""

    tag: str
    attributes: str
    parent: Element | None
    depth: int
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A leaf block of text.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_share: float
    element: Element
    shared_depth: int


class Page:
    """A parsed page, with `blocks` and `elements` in document order, starting from the root.

    Character references are decoded and whitespace is collapsed to single spaces. One `<br>`
    becomes a space; two in a row end a block.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, depth=0, first=0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._link_in = None
        self._after_break = False
        self._shared_depth = 0
        for token in _TOKEN.finditer(
            _OVERLONG_REFERENCE.sub("\ufffd", html.lstrip("\ufeff"))
        ):
            text, _, closing, tag, attributes = token.groups()
            if text:
                self._add(unescape(text))
            elif tag:
                self._tag(tag.lower(), bool(closing), attributes)
        self._end_block()
        while self._current:
            self._close()

    def _add(self, text: str) -> None:
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._link_in:
            self._n_linked += len(" ".join(text.split()))

    def _tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._link_in = self._current if "href" in attributes.lower() else None
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS or "-" in tag:
            self._end_block()
            if not is_closing:
                self._start(tag, attributes)
            elif self._open[tag]:
                while self._close() != tag:
                    pass

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag != "hr":
            parent = self._current
            self._current = Element(
                tag, attributes, parent, parent.depth + 1, len(self.blocks)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end, self._shared_depth = len(self.blocks), min(
            self._shared_depth, closed.depth - 1
        )
        self._open[closed.tag] -= 1
        if self._link_in is closed:
            self._link_in = None
        return closed.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(1.0, self._n_linked / len(text))
            self.blocks.append(
                Block(text, link_density, self._current, self._shared_depth)
            )
            self._shared_depth = self._current.depth
        self._pieces, self._n_linked = [], 0

"""Parse HTML into text blocks, each with its position in the element tree. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that mark an element as boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo rail recommended related replies reply respond share
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
MAIN_CONTENT_KEYWORDS = frozenset({"article", "entry", "main", "post", "story"})

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*>?""",
    re.DOTALL,
)
# Truncates numeric character references to eight digits. That is already out of the Unicode range, and Python
# raises on integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element itself.
MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A node in the element tree. ``furniture`` is its nearest boilerplate ancestor (possibly itself), or None.

    The element spans the page's blocks in the index range ``[first, end)``.
    """

    def __init__(
        self,
        tag: str,
        attributes: str = "",
        parent: Element | None = None,
        first: int = 0,
    ):
        keywords, hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ((), False)
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            keywords
        )
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.is_main = (
            tag in BLOCK_TAGS
            and not is_boilerplate
            and (
                tag in MAIN_CONTENT_TAGS
                or not MAIN_CONTENT_KEYWORDS.isdisjoint(keywords)
            )
        )
        if parent is None:
            self.container, self.furniture = self, None
            self.in_main = self.in_link = self.in_code = self.hidden = False
            return
        self.container = self if tag in BLOCK_TAGS else parent.container
        self.in_main = parent.in_main or self.is_main
        self.in_link = parent.in_link or tag == "a"
        self.in_code = parent.in_code or tag in ("pre", "code")
        self.hidden = parent.hidden or hidden or tag in NON_TEXT_TAGS
        self.furniture = (
            self if is_boilerplate and not self.in_code else parent.furniture
        )

    def holds(self, block_idx: int | None) -> bool:
        """Return whether this element contains the block at ``block_idx``."""
        return block_idx is not None and self.first <= block_idx < self.end


class Block(NamedTuple):
    """The text between two block-level tags, with its link density and containing element."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed page: its text ``blocks`` in document order, and the elements marked as main content (``mains``)."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.mains: list[Element] = []
        self._top = Element("html")
        self._open = Counter()
        self._parts = []
        self._linked = 0
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                closing_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = closing_tag.end() if closing_tag else len(html)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._top:
            self._top.end, self._top = len(self.blocks), self._top.parent

    def _add_text(self, raw_text: str) -> None:
        """Append text to the current block, skipping hidden text and inline boilerplate such as share links."""
        element = self._top
        if (
            raw_text
            and not element.hidden
            and element.furniture is element.container.furniture
        ):
            self._parts.append(unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text)))
            self._linked += len(self._parts[-1].strip()) if element.in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._top.container.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a" and self._top.tag == "a":
            self._end(tag)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._top = Element(tag, attributes, self._top, len(self.blocks))
            self._open[tag] += 1
            if self._top.is_main and not self._top.hidden:
                self.mains.append(self._top)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._top.tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._open[closed_tag] -= 1
            self._top.end, self._top = len(self.blocks), self._top.parent

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._top.container)
                )
            self._parts, self._linked = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role attributes, and whether the element is hidden."""
    keywords, hidden = [], False
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            keywords += [
                part.lower()
                for part in NAME_PART_PATTERN.findall(MODIFIER_PATTERN.sub("", value))
            ]
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
    return keywords, hidden

"""Assign a page's text blocks to layout regions based on its markup and structure."""

from __future__ import annotations

import re
from collections import Counter

from reelrank.llm.html_blocks import HEADING_TAGS, Element, Page

FURNITURE, ELSEWHERE, UNMARKED, IN_WRAPPER, IN_ARTICLE = range(5)

COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*(\d+ |reader )?(comments?|responses|replies)[\W\d]*|leave a \w+", re.IGNORECASE
)
MIN_PROSE_CHARS = 25
LEAD_BONUS = 4
SECTION_FRACTION = 0.2


class Layout:
    """Per-block layout labels: the markup-derived ``regions`` and the ``in_core`` flags.

    The core is the element with the most prose in sibling blocks, with a bonus for containing the lead paragraph
    (the first prose after the title). It also includes the title and any further sections under that title. Core
    detection does not require semantic markup, so it also works on pages that have none.
    """

    def __init__(self, html: str):
        page = Page(html)
        self.blocks = page.blocks
        allowed_ancestors = {None, *_find_page_wrappers(page)}
        self._furniture = [
            _find_boilerplate_ancestor(block.element) not in allowed_ancestors
            for block in page.blocks
        ]
        self._mark_comments()
        title_indices = [
            idx for idx in self._open_places() if page.blocks[idx].element.tag == "h1"
        ]
        self._title = max(title_indices, key=self._title_rank, default=None)
        self.in_core = self._find_core()
        self.regions = self._find_regions(
            [main for main in page.mains if main.furniture in allowed_ancestors]
        )

    def _open_places(self) -> list[int]:
        return [
            idx
            for idx, is_boilerplate in enumerate(self._furniture)
            if not is_boilerplate
        ]

    def _title_rank(self, block_idx: int) -> tuple[bool, int]:
        return self.blocks[block_idx].element.in_main, len(self.blocks[block_idx].text)

    def _mark_comments(self) -> None:
        """Mark blocks as boilerplate from a heading such as "3 comments" to the end of its parent element."""
        for idx, (text, _, element) in enumerate(self.blocks):
            if (
                element.tag in HEADING_TAGS
                and element.tag != "h1"
                and COMMENTS_HEADING_PATTERN.fullmatch(text)
            ):
                self._furniture[idx : element.parent.end] = [True] * (
                    element.parent.end - idx
                )

    def _find_core(self) -> list[bool]:
        direct_scores, nested_scores, lead_idx = Counter(), Counter(), None
        for idx in self._open_places():
            text, link_density, element = self.blocks[idx]
            if len(text) >= MIN_PROSE_CHARS and element.tag not in HEADING_TAGS:
                container = (
                    element.parent
                    if element.parent and element.end - element.first == 1
                    else element
                )
                direct_scores[container] += len(text) * (1 - link_density)
                nested_scores[container.parent or container] += (
                    len(text) * (1 - link_density) / 2
                )
                if lead_idx is None and self._title is not None and idx > self._title:
                    lead_idx = idx
        if not (scores := direct_scores + nested_scores):
            return [True] * len(self.blocks)

        core = max(
            scores,
            key=lambda element: scores[element] * LEAD_BONUS ** element.holds(lead_idx),
        )
        sections, parent = [core], core.parent
        if (
            parent
            and parent.tag not in ("html", "body")
            and parent.holds(self._title)
            and not core.holds(self._title)
        ):
            sections += [
                section
                for section in direct_scores
                if section.parent is parent
                and direct_scores[section] >= SECTION_FRACTION * scores[core]
            ]
        in_core = [idx == self._title for idx in range(len(self.blocks))]
        for section in sections:
            in_core[section.first : section.end] = [True] * (
                section.end - section.first
            )
        return in_core

    def _find_regions(self, main_elements: list[Element]) -> list[int]:
        """Return the region of each block.

        If an ``<article>`` contains the title, other articles are boilerplate: teasers or, if nested in it, comments.
        Any other main-content element may contain more than the article, so only its core is labelled ``IN_ARTICLE``.
        """
        articles = [main for main in main_elements if main.tag == "article"]
        titled_articles = [
            article for article in articles if article.holds(self._title)
        ][-1:]
        regions = [ELSEWHERE if main_elements else UNMARKED] * len(self.blocks)
        for main in titled_articles or articles or main_elements:
            regions[main.first : main.end] = [
                IN_ARTICLE if articles else IN_WRAPPER
            ] * (main.end - main.first)
        for other in articles if titled_articles else []:
            if not other.holds(self._title):
                regions[other.first : other.end] = [FURNITURE] * (
                    other.end - other.first
                )
        regions = [
            IN_ARTICLE if region == IN_WRAPPER and in_core else region
            for region, in_core in zip(regions, self.in_core)
        ]
        if (
            self._title is not None
            and IN_ARTICLE in regions[self._title : self._title + 2]
        ):
            regions[self._title] = IN_ARTICLE
        return [
            FURNITURE if is_boilerplate else region
            for is_boilerplate, region in zip(self._furniture, regions)
        ]


def _find_boilerplate_ancestor(element: Element) -> Element | None:
    """Return the nearest boilerplate ancestor, treating an ``<h1>`` in an article's own header as content."""
    ancestor = element.furniture
    return (
        ancestor.parent.furniture
        if ancestor and element.tag == "h1" and ancestor.in_main
        else ancestor
    )


def _find_page_wrappers(page: Page) -> list[Element]:
    """Return boilerplate-marked elements that wrap a heading and most of the text, such as a page-wide form."""
    if not all(main.furniture for main in page.mains):
        return []
    char_counts, wrappers = Counter(), []
    for block in page.blocks:
        char_counts[block.element.furniture] += len(block.text)
    anchors = [
        *(block.element for block in page.blocks if block.element.tag == "h1"),
        *page.mains,
    ]
    wrapper = max(
        (anchor.furniture for anchor in anchors),
        key=char_counts.__getitem__,
        default=None,
    )
    if 2 * char_counts[wrapper] > char_counts.total():
        while wrapper:
            wrappers.append(wrapper)
            wrapper = wrapper.parent.furniture
    return wrappers

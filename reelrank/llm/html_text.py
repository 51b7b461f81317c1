"""Extract the main text of web pages, removing boilerplate with a minimum graph cut.

A logistic classifier scores each block from its text and position, and the page's markup adjusts that score. The
resulting log odds are the capacity of the block's source or sink edge. Smoothness edges connect blocks that are
adjacent or close in the element tree, so an ambiguous block gets the same label as its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.boosting import sigmoid
from reelrank.llm.frames import (
    annotate,
    bounded_sample,
    map_blocks,
    sample_by_hash,
    sanitize_text,
)
from reelrank.llm.html_blocks import HEADING_TAGS, Block, Element
from reelrank.llm.html_layout import (
    ELSEWHERE,
    FURNITURE,
    IN_ARTICLE,
    IN_WRAPPER,
    UNMARKED,
    Layout,
)
from reelrank.llm.mincut import minimum_cut
from reelrank.session import stage

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BLOCKS = 50_000

# Initial weights and L2 regularisation target, in feature order.
PRIOR_WEIGHTS = (-6.0, 0.7, -4.0, 1.0, 0.5, 1.5, 6.0)
PRIOR_STRENGTH = 20.0

# Log odds: the clipping bound for classifier scores, and the markup-based adjustments.
MAX_LOG_ODDS = 3.0
REGION_LOG_ODDS = {
    FURNITURE: -20.0,
    ELSEWHERE: -4.5,
    UNMARKED: 0.0,
    IN_WRAPPER: 1.0,
    IN_ARTICLE: 4.5,
}
LINK_HEAVY_LOG_ODDS = -4.5
# Cut costs for adjacent blocks, blocks with a nearby common ancestor, and siblings with the same tag.
ADJACENCY_WEIGHT = 0.4
PROXIMITY_WEIGHT = 1.2
SIBLING_WEIGHT = 0.6
CAPACITY_UNIT = 0.001


def train_block_classifier(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> np.ndarray:
    """Fit logistic weights on at most ``max_blocks`` blocks from about ``max_pages`` distinct, hash-sampled pages.

    Pages with article markup provide the labels, and the classifier generalises to pages without it.
    Returns ``PRIOR_WEIGHTS`` if no sampled page has article markup.
    """

    def build_examples(block: pa.RecordBatch) -> list:
        features, labels = [], []
        for layout in map(Layout, block["text"].to_pylist()):
            if IN_ARTICLE in layout.regions:
                features += map(_extract_block_features, layout.blocks, layout.in_core)
                labels += [region == IN_ARTICLE for region in layout.regions]
        return [features, labels]

    sampled_pages = sample_by_hash(
        pages.select(sanitize_text("html").alias("text")), max_pages, "text"
    ).distinct()
    examples = stage(
        map_blocks(
            sampled_pages, build_examples, "features array<double>, label boolean"
        )
    )
    sample = bounded_sample(
        examples.groupBy("features", "label").count(), max_blocks, "features"
    ).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    return _fit_logistic(
        features, sample["label"].to_numpy(), sample["count"].to_numpy()
    )


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = PRIOR_WEIGHTS,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` of each row's ``html``, and its length ``n_chars`` in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with a blank line. Null, empty and all-boilerplate pages produce an empty string.
    """

    def extract_batch(htmls: pa.Array) -> list:
        texts = [extract_page_text(html, weights) for html in htmls.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return annotate(
        pages, extract_batch, "text string, n_chars long", keep, source="html"
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return one page's main text by joining the blocks on the content side of the minimum cut."""
    layout = Layout(html)
    if not layout.blocks:
        return ""
    model_log_odds = (
        np.array(list(map(_extract_block_features, layout.blocks, layout.in_core)))
        @ weights
    ).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
    link_log_odds = [
        LINK_HEAVY_LOG_ODDS * (block.link_share > 0.8 and block.element.tag != "h1")
        for block in layout.blocks
    ]
    region_log_odds = [REGION_LOG_ODDS[region] for region in layout.regions]
    terminal_capacities = (
        ((model_log_odds + link_log_odds + region_log_odds) / CAPACITY_UNIT)
        .astype(int)
        .tolist()
    )
    edges = (
        (u, v, round(cost / CAPACITY_UNIT))
        for u, v, cost in _build_smoothness_edges(layout.blocks)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(
            layout.blocks, minimum_cut(terminal_capacities, edges)
        )
        if is_content
    )


def _extract_block_features(block: Block, in_core: bool) -> list[float]:
    """Return the intercept, log length, link density, and the sentence, paragraph, heading and core indicators."""
    tag = block.element.tag
    log_length = math.log1p(len(block.text) // 6)
    flags = (
        block.text[-1] in '.!?…。"”',
        tag in ("p", "blockquote", "pre"),
        tag in HEADING_TAGS,
        in_core,
    )
    return [1.0, log_length, block.link_share, *map(float, flags)]


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_sibling_idx: dict[tuple, int] = {}
    for idx, (_, _, element) in enumerate(blocks):
        if idx:
            yield idx - 1, idx, ADJACENCY_WEIGHT + PROXIMITY_WEIGHT * _tree_proximity(
                blocks[idx - 1].element, element
            )
        sibling_key = (element.parent, element.tag)
        if sibling_key in last_sibling_idx:
            yield last_sibling_idx[sibling_key], idx, SIBLING_WEIGHT
        last_sibling_idx[sibling_key] = idx


def _tree_proximity(left: Element, right: Element) -> float:
    """Return 1, 0.5 or 0.25 if the elements have a common ancestor within one, two or three levels, otherwise 0."""
    left_ancestors, right_ancestors = {left}, {right}
    for level in range(3):
        left = left.parent or left
        right = right.parent or right
        left_ancestors.add(left)
        right_ancestors.add(right)
        if left in right_ancestors or right in left_ancestors:
            return 0.5**level
    return 0.0


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 300
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton steps.

    Uses a fixed upper bound on the Hessian, so steps cannot overshoot (Böhning and Lindsay, 1988).
    """
    weights = prior = np.array(PRIOR_WEIGHTS)
    inv_hessian_bound = np.linalg.inv(
        0.25 * (features.T * counts) @ features + PRIOR_STRENGTH * np.eye(len(prior))
    )
    for _ in range(steps):
        gradient = features.T @ (
            counts * (sigmoid(features @ weights) - labels)
        ) + PRIOR_STRENGTH * (weights - prior)
        weights = weights - inv_hessian_bound @ gradient
    return weights

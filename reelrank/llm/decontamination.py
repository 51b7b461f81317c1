"""Find documents that contain a benchmark item, verbatim or paraphrased.

Candidates are generated by cosine similarity between corpus and item passages in a latent semantic space. Each
is verified using the longest common subsequence (LCS) with the item and the presence of the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from reelrank.llm.frames import (
    map_blocks,
    repartition_texts,
    sanitize_text,
    anti_join_ids,
)
from reelrank.llm.latent import (
    PASSAGE_TERMS,
    DEFAULT_RANK,
    LatentSpace,
    Passages,
    fit_latent_space,
    tokenize_lowercase,
)
from reelrank.llm.subsequence import LcsMatcher
from reelrank.session import stage

BLOCK_BYTES = 2 * 2**20
MAX_SCORES_PER_BATCH = 2**20
FINDINGS_SCHEMA = "cosine double, lcs_share double, answer_found boolean, first_term long, end_term long"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    A candidate has a cosine similarity of at least ``min_cosine`` with an item passage, and its projection onto
    that passage's vector is at least ``min_cover`` of the vector's length. It is a leak if a window of up to
    ``stretch`` times the item's length contains ``min_share`` of the item's terms in order, or
    ``min_share_with_answer`` of them with the answer nearby. If an item has no answer, its last ``closing_terms``
    terms are used instead.

    Items longer than ``section_terms`` terms are matched on a section of that length around each passage, so a
    partial copy of a long item is also a leak: by default, any 50 consecutive terms.
    """

    min_cosine: float = 0.35
    min_cover: float = 0.3
    stretch: float = 1.5
    min_share: float = 0.65
    min_share_with_answer: float = 0.5
    closing_terms: int = 3
    section_terms: int = 75


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = DEFAULT_RANK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``docs`` row and ``benchmark`` item (``item_id``, ``text``, optional ``answer``) it contains.

    The result has ``doc_id``, ``item_id``, the candidate's ``cosine``, ``lcs_share`` (the fraction of the item's or
    section's terms found in order), ``answer_found``, and the term offsets of the best match in the document. Terms
    are case-insensitive alphanumeric tokens, so null and empty texts never match. Items are deduplicated.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, and each block is compared with all rows.
    Each block's results are staged to the shared directory before the next block is collected.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = stage(
        benchmark.select(
            "item_id", sanitize_text().alias("text"), answer.alias("answer")
        ).distinct()
    )
    texts = repartition_texts(docs)
    space = fit_latent_space(texts, items, rank)

    (n_bytes,) = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + 16)
    ).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, {FINDINGS_SCHEMA}"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        )
        return map_blocks(
            texts, BenchmarkIndex(block_items.toArrow(), space, criteria).search, schema
        )

    return (
        search_block(0)
        if n_blocks == 1
        else reduce(DataFrame.union, map(stage, map(search_block, range(n_blocks))))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows sharing a ``doc_id``, including null, are dropped together."""
    return anti_join_ids(docs, find_leaks(docs, benchmark, criteria))


class BenchmarkIndex:
    """Search index over one block of benchmark items, queried with blocks of documents."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._criteria = criteria
        self._vocabulary = space.vocabulary
        self._projection = space.projection()
        self._item_ids = items["item_id"].to_pylist()
        self._items = Passages(items["text"].combine_chunks(), space.vocabulary)
        answers = tokenize_lowercase(items["answer"].combine_chunks())
        self._answers = answers.hashes()
        self._answer_bounds = answers.bounds
        vectors = self._items.times(self._projection)
        self._norms = np.linalg.norm(vectors, axis=1)
        self._duals = (vectors / np.maximum(self._norms**2, 1e-20)[:, None]).T.copy()
        self._patterns: dict[tuple[int, int], LcsMatcher] = {}

    def search(self, block: pa.RecordBatch) -> list:
        """Return the leaks in a block of documents as a list of columns."""
        passages = Passages(block["text"], self._vocabulary)
        best_matches = {}
        ranked_alignments = sorted(
            self._alignments(passages).items(), key=lambda entry: -entry[1]
        )
        for (row, item, section_start, doc_offset), cosine in ranked_alignments:
            best = best_matches.get((row, item))
            if best is None or best[1] < 1:
                terms = passages.hashes[passages.bounds[row] : passages.bounds[row + 1]]
                match = self._verify(terms, item, section_start, doc_offset)
                if match and (best is None or match[0] > best[1]):
                    best_matches[row, item] = (cosine, *match)
        leaks = [
            (block["doc_id"][row].as_py(), self._item_ids[item], *match)
            for (row, item), match in best_matches.items()
        ]
        return [
            [leak[i] for leak in leaks] for i in range(3 + FINDINGS_SCHEMA.count(","))
        ]

    def _alignments(self, passages: Passages) -> dict[tuple[int, ...], float]:
        """Return the highest cosine per (document row, item, section start, aligned offset in the document)."""
        cosines: dict[tuple[int, ...], float] = {}
        section_length = self._criteria.section_terms
        max_section_starts = (np.diff(self._items.bounds) - section_length).clip(min=0)
        for passage, query, cosine in self.candidates(passages):
            item = self._items.owner[query]
            start = self._items.start[query]
            section_start = (start - (section_length - PASSAGE_TERMS) // 2).clip(
                0, max_section_starts[item]
            )
            keys = (
                passages.owner[passage],
                item,
                section_start,
                passages.start[passage] - start + section_start,
            )
            for key, value in zip(
                zip(*(column.tolist() for column in keys)), cosine.tolist()
            ):
                cosines[key] = max(min(value, 1.0), cosines.get(key, 0.0))
        return cosines

    def candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document passage indices, item passage indices and cosines for pairs that meet the thresholds."""
        vectors = passages.times(self._projection)
        batch_size = max(1, MAX_SCORES_PER_BATCH // max(len(self._norms), 1))
        for start in range(0, len(vectors) if len(self._norms) else 0, batch_size):
            coverage = (vectors[start : start + batch_size] @ self._duals).ravel()
            pair_indices = np.flatnonzero(coverage >= self._criteria.min_cover)
            passage = start + pair_indices // len(self._norms)
            query = pair_indices % len(self._norms)
            cosine = (
                coverage[pair_indices]
                * self._norms[query]
                / np.linalg.norm(vectors[passage], axis=1)
            )
            is_similar = cosine >= self._criteria.min_cosine
            yield passage[is_similar], query[is_similar], cosine[is_similar]

    def _verify(
        self, terms: np.ndarray, item: int, section_start: int, doc_offset: int
    ) -> tuple[float, bool, int, int] | None:
        criteria = self._criteria
        item_terms = self._items.hashes[
            self._items.bounds[item] : self._items.bounds[item + 1]
        ]
        section = item_terms[section_start : section_start + criteria.section_terms]
        if (item, section_start) not in self._patterns:
            self._patterns[item, section_start] = LcsMatcher(section.tolist())
        max_span = math.ceil(criteria.stretch * len(section))
        region_start = max(0, doc_offset - PASSAGE_TERMS - (max_span - len(section)))
        region = terms[
            region_start : max(0, doc_offset + PASSAGE_TERMS + max_span)
        ].tolist()
        min_length = math.ceil(
            min(criteria.min_share, criteria.min_share_with_answer) * len(section)
        )
        overlap = self._patterns[item, section_start].best_overlap(
            region, max_span, max(min_length, 1)
        )
        if overlap is None:
            return None
        start = region_start + overlap.start
        end = region_start + overlap.end
        lcs_share = overlap.length / len(section)
        answer = self._answers[
            self._answer_bounds[item] : self._answer_bounds[item + 1]
        ]
        answer = answer if len(answer) else item_terms[-criteria.closing_terms :]
        margin = PASSAGE_TERMS + len(answer)
        answer_found = (
            answer.tobytes() in terms[max(0, start - margin) : end + margin].tobytes()
        )
        return (
            (lcs_share, answer_found, start, end)
            if answer_found or lcs_share >= criteria.min_share
            else None
        )

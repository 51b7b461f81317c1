"""Sparse term-vector product for one tile, emitting only the top matches for each query."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import (
    SCORE_SCALE,
    lengths_to_offsets,
    flatten,
    quantize_scores,
    offsets_to_parent_indices,
    to_recs,
)

# Terms that occur in more than this fraction of movies are faster to accumulate as dense rows.
DENSITY_THRESHOLD = 1 / 8
NUM_GROUPS = 512
CHAMPIONS_AT_ONCE = 500_000

ScoredColumns = tuple[np.ndarray, np.ndarray]
RankedLists = tuple[np.ndarray, np.ndarray, np.ndarray]


class QueryBatch(NamedTuple):
    """A batch of queries. ``bounds`` holds each query's offsets into ``terms`` and ``idfs``."""

    terms: np.ndarray
    idfs: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    needed: np.ndarray
    nums: np.ndarray


def match_terms(
    queries: pa.Table, postings: pa.Table, depth: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield ``query_id, recs`` with each query's top ``num`` other movies that match at least ``needed`` terms.

    Queries with no match are omitted. If ``depth`` is set, the search is restricted to champion lists and
    vectorised across queries (see :meth:`~TermMatrix.among_champions`).
    """
    encoded_terms = pc.list_flatten(
        queries["terms"].combine_chunks()
    ).dictionary_encode()
    matrix = TermMatrix(postings, encoded_terms.dictionary)
    terms, (idfs, offsets) = np.asarray(encoded_terms.indices), flatten(queries["idfs"])
    batch_size = 1 + CHAMPIONS_AT_ONCE // (
        (depth or 1) * int(np.diff(offsets).max(initial=1))
    )
    for start in range(0, len(queries), batch_size):
        chunk, bounds = (
            queries.slice(start, batch_size),
            offsets[start : start + batch_size + 1],
        )
        query_params = (
            np.asarray(chunk[name]) for name in ("query_id", "needed", "num")
        )
        batch = QueryBatch(
            terms[bounds[0] : bounds[-1]].astype(np.int64),
            idfs[bounds[0] : bounds[-1]],
            bounds - bounds[0],
            *query_params,
        )
        columns, scores, lengths = (
            matrix.among_all(batch)
            if depth is None
            else matrix.among_champions(batch, depth)
        )
        results = pa.table(
            {
                "query_id": chunk["query_id"],
                "recs": to_recs(matrix.mids[columns], scores, lengths),
            }
        )
        yield from results.filter(pa.array(lengths > 0)).to_batches()


class TermMatrix:
    """Sparse weight matrix with one row per ``vocabulary`` term and one column per movie, sorted by movie id."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        rows = np.asarray(pc.index_in(postings["term"], vocabulary).fill_null(-1))
        mids = np.asarray(postings["mid"])
        in_vocab = np.flatnonzero(rows >= 0)
        self.mids, columns = np.unique(mids[in_vocab], return_inverse=True)
        order = np.argsort(rows[in_vocab].astype(np.int64) * len(self.mids) + columns)
        self.columns = columns[order]
        self.weights = np.asarray(postings["weight"])[in_vocab[order]]
        lengths = np.bincount(rows[in_vocab], minlength=len(vocabulary))
        self.bounds = lengths_to_offsets(lengths)
        self.width = (len(self.mids) // NUM_GROUPS + 1) * NUM_GROUPS
        self.sums, self.products = np.zeros(self.width), np.zeros(self.width)
        self.dense = {}
        for term in np.flatnonzero(lengths > DENSITY_THRESHOLD * self.width).tolist():
            columns, weights = self._row(term)
            row = np.bincount(columns, weights, self.width)
            self.dense[term] = row, (row > 0).astype(np.uint8)

    def among_all(self, queries: QueryBatch) -> RankedLists:
        """Score all movies and return the columns, scores and list lengths of the exact top matches."""
        terms, idfs, offsets, *query_params = (values.tolist() for values in queries)
        results = [
            _top_n(
                *self.contenders(
                    list(zip(terms[start:stop], idfs[start:stop])), seed, needed, num
                ),
                num,
            )
            for start, stop, seed, needed, num in zip(
                offsets, offsets[1:], *query_params
            )
        ]
        columns, scores = zip(*results)
        return (
            np.concatenate(columns),
            np.concatenate(scores),
            np.array([len(query_columns) for query_columns in columns]),
        )

    def contenders(
        self, clauses: list[tuple[int, float]], seed: int, needed: int, num: int
    ) -> ScoredColumns:
        """Return the columns and scores of a superset of the top ``num`` matches for the ``term, idf`` pairs."""
        sums = self.sums
        match_counts = np.zeros(self.width, np.min_scalar_type(len(clauses)))
        sums.fill(0)
        for term, idf in clauses:
            if term in self.dense:
                weights, has_term = self.dense[term]
                sums += np.multiply(weights, idf, out=self.products)
                match_counts += has_term
            else:
                columns, weights = self._row(term)
                sums[columns] += weights * idf
                match_counts[columns] += 1
        match_counts[
            self.mids.searchsorted(seed) : self.mids.searchsorted(seed, "right")
        ] = 0
        matches = match_counts >= needed
        if num <= NUM_GROUPS:
            # Group maxima come from distinct movies, so the ``num``-th largest is a lower bound on the cutoff score.
            maxima = (
                np.multiply(sums, matches, out=self.products)
                .reshape(-1, NUM_GROUPS)
                .max(axis=0)
            )
            matches &= sums >= np.partition(maxima, -num)[-num] - 2 / SCORE_SCALE
        columns = np.flatnonzero(matches)
        return columns, sums[columns]

    def among_champions(self, queries: QueryBatch, depth: int) -> RankedLists:
        """Rank movies using each term's ``depth`` largest weights, then rescore the top ``depth`` movies exactly."""
        terms, idfs, offsets, seeds, needed, nums = queries
        clauses, positions = _spans(
            self.bounds[terms],
            np.minimum(self.bounds[terms + 1] - self.bounds[terms], depth),
        )
        cells = self._heaviest_first[positions]
        pairs, pair_indices = np.unique(
            offsets_to_parent_indices(offsets)[clauses] * self.width
            + self.columns[cells],
            return_inverse=True,
        )
        partial_scores = np.bincount(pair_indices, self.weights[cells] * idfs[clauses])
        rows, columns = np.divmod(pairs, self.width)
        not_seed = self.mids[columns] != seeds[rows]
        rows, columns = rows[not_seed], columns[not_seed]
        candidates = np.sort(_top_n_per_row(rows, partial_scores[not_seed], depth))
        rows = rows[candidates]
        columns = columns[candidates]

        pair_indices, clauses = _spans(offsets[rows], np.diff(offsets)[rows])
        lookup_keys = terms[clauses] * self.width + columns[pair_indices]
        cells = self._keys[:-1].searchsorted(lookup_keys)
        has_term = self._keys[cells] == lookup_keys
        scores = np.bincount(
            pair_indices, has_term * self.weights[cells] * idfs[clauses]
        ).astype(float)
        matches = np.flatnonzero(np.bincount(pair_indices, has_term) >= needed[rows])
        best = matches[
            _top_n_per_row(rows[matches], scores[matches], nums[rows[matches]])
        ]
        return (
            columns[best],
            scores[best],
            np.bincount(rows[best], minlength=len(seeds)),
        )

    @cached_property
    def _heaviest_first(self) -> np.ndarray:
        return np.lexsort((-self.weights, offsets_to_parent_indices(self.bounds)))

    @cached_property
    def _keys(self) -> np.ndarray:
        return offsets_to_parent_indices(self.bounds) * self.width + self.columns

    def _row(self, term: int) -> ScoredColumns:
        cells = slice(self.bounds[term], self.bounds[term + 1])
        return self.columns[cells], self.weights[cells]


def _top_n(columns: np.ndarray, scores: np.ndarray, n: int) -> ScoredColumns:
    """Return the top ``n`` columns and scores, highest first. ``columns`` must be sorted ascending."""
    order = np.argsort(-quantize_scores(scores), kind="stable")[:n]
    return columns[order], scores[order]


def _top_n_per_row(
    rows: np.ndarray, scores: np.ndarray, n: int | np.ndarray
) -> np.ndarray:
    """Return the indices of the top ``n`` scores per row, highest first, ties by index. ``rows`` must be ascending."""
    return np.lexsort((-quantize_scores(scores), rows))[
        np.arange(len(rows)) - rows.searchsorted(rows) < n
    ]


def _spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into the span index and absolute position of every element."""
    offsets = lengths_to_offsets(lengths)
    span_indices = offsets_to_parent_indices(offsets)
    return (
        span_indices,
        np.arange(len(span_indices)) + (starts - offsets[:-1])[span_indices],
    )

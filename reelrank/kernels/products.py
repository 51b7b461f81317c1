"""Top-k similarity search within one tile. Only the best matches are materialized as rows.

Each query vector (``seekers``) is scored against the target vectors using blocked matrix multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import (
    SCORE_SCALE,
    flatten,
    quantize_scores,
    offsets_to_parent_indices,
    to_matrix,
    to_recs,
    normalize_rows,
)

# A SLAB_SIZE x SLAB_SIZE block fits in the CPU cache, and a panel of query vectors fits in L1.
SLAB_SIZE = 256
PANEL_SIZE = 64
MAX_ENTRIES_PER_BATCH = 4_000_000
MAX_SCORES_PER_BATCH = 2_000_000
MIRRORED_AT_ONCE = 500_000

# Targets are prefiltered in groups, which only pays off if a small fraction of the groups needs rescoring.
GROUP = 16
CANDIDATE_FRACTION = 0.1
FLOAT32_SAFE_RANGE = 1e15

# The top-k cutoff is estimated from the maxima of runs of consecutive groups, if that leaves this many runs per entry.
RUNS_PER_ENTRY = 6

CellIndices = tuple[np.ndarray, np.ndarray]


class MatchRule(NamedTuple):
    """Match criteria: keep the top ``limit`` targets (all if None) whose rounded score exceeds ``threshold``.

    The score is the dot product, or cosine similarity if ``cosine`` is set. ``round_scores`` also rounds the output.
    """

    threshold: float
    limit: int | None = None
    cosine: bool = False
    round_scores: bool = False


class CandidateCells(NamedTuple):
    """Top-k candidates from a score matrix, ordered by row, with the total weight of all matches per row."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray
    n_matches: np.ndarray


def match_vectors(
    tile: pa.Table, rule: MatchRule, at_once: int = SLAB_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield ``owner, recs, n_matches`` for each query with a match. Tile rows with a non-null ``mid`` are the targets."""
    queries = tile.select(["owner", "features", "banned"]).filter(
        pc.is_null(tile["mid"])
    )
    if 0 < len(queries) < len(tile):
        targets = Targets(
            tile.select(["mid", "features", "weight"]).filter(pc.is_valid(tile["mid"])),
            rule,
        )
        yield from compute_top_matches(queries, targets, at_once)


def match_mutually(tile: pa.Table, rule: MatchRule) -> Iterator[pa.RecordBatch]:
    """Run :func:`match_vectors` with movies as queries. For a ``mirrored`` tile, also yield the targets' lists.

    Matches are transposed in bounded batches, so a target may get several partial lists.
    """
    if not tile["mirrored"][0].as_py():
        yield from match_vectors(tile, rule)
        return
    buffer, n_entries = [], 0
    for batch in match_vectors(tile, rule, PANEL_SIZE):
        yield batch
        buffer.append(batch.filter(pc.is_valid(batch["owner"].field("mid"))))
        n_entries += len(pc.list_flatten(batch["recs"]))
        if n_entries >= MIRRORED_AT_ONCE:
            yield from _transpose_matches(pa.Table.from_batches(buffer))
            buffer, n_entries = [], 0
    if n_entries:
        yield from _transpose_matches(pa.Table.from_batches(buffer))


def match_cells(
    seekers: pa.Table, targets: pa.Table, rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    """Run :func:`compute_top_matches` per target ``cell``, using the queries that list it in their ``cells``."""
    probes, offsets = flatten(seekers["cells"])
    cell_order = np.argsort(probes, kind="stable")
    target_cells = np.asarray(targets["cell"])
    probes = probes[cell_order]
    query_indices = offsets_to_parent_indices(offsets)[cell_order]
    seekers = seekers.select(["owner", "features", "banned"]).combine_chunks()
    targets = targets.combine_chunks()
    for cell in np.unique(target_cells):
        rows = query_indices[
            probes.searchsorted(cell) : probes.searchsorted(cell, "right")
        ]
        if len(rows):
            yield from compute_top_matches(
                seekers.take(rows),
                Targets(targets.take(np.flatnonzero(target_cells == cell)), rule),
            )


def compute_top_matches(
    seekers: pa.Table, targets: "Targets", at_once: int = SLAB_SIZE
) -> Iterator[pa.RecordBatch]:
    """Like :func:`match_vectors`, but with separate query and target inputs. Scores up to ``at_once`` queries per batch."""
    rule = targets.rule
    max_list_length = min(rule.limit or len(targets.mids), len(targets.mids))
    for batch in seekers.combine_chunks().to_batches(
        min(at_once, 1 + MAX_ENTRIES_PER_BATCH // max_list_length)
    ):
        rows, columns, scores, n_matches = targets.contenders(
            batch["features"], batch["banned"]
        )
        order = _argsort_by_row_and_score(rows, quantize_scores(scores))
        if rule.limit is not None:
            order = order[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < rule.limit
            ]
        output_scores = (
            quantize_scores(scores[order]) / SCORE_SCALE
            if rule.round_scores
            else scores[order]
        )
        lengths = np.bincount(rows[order], minlength=len(batch))
        recs = to_recs(targets.mids[columns[order]], output_scores, lengths)
        yield pa.record_batch(
            {"owner": batch["owner"], "recs": recs, "n_matches": n_matches}
        ).filter(lengths > 0)


class Targets:
    """The target movie vectors of a tile, sorted by movie id, which is the tie-breaking order."""

    def __init__(self, table: pa.Table, rule: MatchRule):
        self.rule = rule
        self.lowest = max(
            (quantize_scores(rule.threshold) + 0.5) / SCORE_SCALE, np.finfo(float).min
        )
        id_order = np.argsort(np.asarray(table["mid"]))
        self.mids = np.asarray(table["mid"])[id_order]
        self.weights = np.asarray(table["weight"])[id_order]
        self.vectors = self._padded(table["features"], np.argsort(id_order))

        has_enough_targets = len(table) * CANDIDATE_FRACTION > GROUP * (
            rule.limit or GROUP
        )
        fits_float32 = max(self.vectors.max(), -self.vectors.min()) < FLOAT32_SAFE_RANGE
        self.screens = (
            has_enough_targets
            and fits_float32
            and rule.threshold >= 0
            and not self.weights.any()
        )
        if self.screens:
            # Interleave the groups in each slab so that their maxima reduce over a few long contiguous score slices.
            rank = self.vectors.shape[1]
            interleaved = self.vectors.reshape(
                -1, SLAB_SIZE // GROUP, GROUP, rank
            ).swapaxes(1, 2)
            self.slabs = interleaved.astype(np.float32, order="C").reshape(
                -1, SLAB_SIZE, rank
            )
            self.longest = np.sqrt(np.vecdot(self.vectors, self.vectors).max())

    def contenders(self, features: pa.Array, banned: pa.Array) -> CandidateCells:
        """Return a superset of each query's top-k matches, excluding its ``banned`` movies."""
        queries, (banned_mids, offsets) = self._matrix(features), flatten(banned)
        columns = np.searchsorted(self.mids, banned_mids).clip(max=len(self.mids) - 1)
        is_present = self.mids[columns] == banned_mids
        banned_cells = (
            offsets_to_parent_indices(offsets)[is_present],
            columns[is_present],
        )
        use_prefilter = self.screens and np.abs(queries).max() < FLOAT32_SAFE_RANGE
        return (
            self._screened(queries, banned_cells) if use_prefilter else None
        ) or self._complete(queries, banned_cells)

    def _complete(self, seekers: np.ndarray, banned: CellIndices) -> CandidateCells:
        """Compute exact scores for all query-target pairs, in bounded batches."""
        results = []
        batch_size = 1 + MAX_SCORES_PER_BATCH // len(self.mids)
        weighted_columns = np.flatnonzero(self.weights)
        for start in range(0, len(seekers), batch_size):
            scores = (
                seekers[start : start + batch_size] @ self.vectors[: len(self.mids)].T
            )
            in_batch = (start <= banned[0]) & (banned[0] < start + batch_size)
            scores[banned[0][in_batch] - start, banned[1][in_batch]] = -np.inf
            n_matches = (scores[:, weighted_columns] >= self.lowest) @ self.weights[
                weighted_columns
            ]
            flat_indices = np.flatnonzero(
                scores >= self._floors(scores, 1 / SCORE_SCALE)
            )
            rows, columns = np.divmod(flat_indices, len(self.mids))
            results.append(
                (rows + start, columns, scores.take(flat_indices), n_matches)
            )
        return CandidateCells(*map(np.concatenate, zip(*results)))

    def _screened(
        self, seekers: np.ndarray, banned: CellIndices
    ) -> CandidateCells | None:
        """Prefilter groups by their maximum float32 score, then compute exact scores for the remaining groups.

        ``margin`` exceeds the worst-case rounding error, so no match is lost. Returns None if too many groups remain.
        """
        group_maxima, (n_queries, rank) = (
            self._group_maxima(seekers, banned),
            seekers.shape,
        )
        norms = np.linalg.norm(seekers, axis=1, keepdims=True)
        margin = (rank + 4) * np.finfo(
            np.float32
        ).eps * norms * self.longest + 1 / SCORE_SCALE
        run_length = SLAB_SIZE // GROUP
        while run_length > 1 and len(group_maxima) < run_length * RUNS_PER_ENTRY * (
            self.rule.limit or 0
        ):
            run_length //= 2
        runs = group_maxima.reshape(-1, run_length, n_queries)
        run_maxima = np.ascontiguousarray(runs.max(axis=1).T)
        cutoffs = self._floors(run_maxima, margin)
        rows, run_indices = np.divmod(
            np.flatnonzero(run_maxima >= cutoffs - margin), len(runs)
        )
        hits, offsets = np.divmod(
            np.flatnonzero(runs[run_indices, :, rows] >= (cutoffs - margin)[rows]),
            run_length,
        )
        rows, groups = rows[hits], run_indices[hits] * run_length + offsets
        if len(rows) > CANDIDATE_FRACTION * group_maxima.size:
            return None

        grouped_vectors = self.vectors.reshape(-1, GROUP, rank)
        scores = np.empty((len(rows), GROUP))
        for batch in (
            slice(start, start + SLAB_SIZE // 4)
            for start in range(0, len(rows), SLAB_SIZE // 4)
        ):
            scores[batch] = (
                grouped_vectors[groups[batch]] @ seekers[rows[batch], :, None]
            )[:, :, 0]
        hits, offsets = np.divmod(np.flatnonzero(scores >= cutoffs[rows]), GROUP)
        rows, columns = rows[hits], groups[hits] * GROUP + offsets
        is_allowed = ~np.isin(
            columns * n_queries + rows, banned[1] * n_queries + banned[0]
        )
        return CandidateCells(
            rows[is_allowed],
            columns[is_allowed],
            scores[hits, offsets][is_allowed],
            np.zeros(n_queries, np.int64),
        )

    def _group_maxima(self, seekers: np.ndarray, banned: CellIndices) -> np.ndarray:
        """Return the maximum float32 score per target group and query, excluding banned targets."""
        n_queries = len(seekers)
        panel_width = min(len(seekers), PANEL_SIZE)
        n_groups = SLAB_SIZE // GROUP
        padded = np.pad(seekers, ((0, -n_queries % panel_width), (0, 0)))
        panels = (
            padded.reshape(-1, panel_width, seekers.shape[1])
            .swapaxes(1, 2)
            .astype(np.float32, order="C")
        )
        scores = np.empty((len(panels), SLAB_SIZE, panel_width), np.float32)
        flat_scores = scores.ravel()
        grouped_scores = scores.reshape(len(panels), GROUP, -1)

        column_order = np.argsort(banned[1])
        rows = banned[0][column_order]
        columns = banned[1][column_order]
        slab_positions = columns % GROUP * n_groups + columns % SLAB_SIZE // GROUP
        banned_indices = np.ravel_multi_index(
            (rows // panel_width, slab_positions, rows % panel_width), scores.shape
        )
        offsets = np.searchsorted(
            columns, np.arange(len(self.slabs) + 1) * SLAB_SIZE
        ).tolist()

        maxima = np.empty(
            (len(self.slabs), len(panels), n_groups * panel_width), np.float32
        )
        for slab, slab_maxima, start, stop in zip(
            self.slabs, maxima, offsets, offsets[1:]
        ):
            np.matmul(slab, panels, out=scores)
            if start < stop:
                flat_scores[banned_indices[start:stop]] = -np.inf
            np.maximum.reduce(grouped_scores, axis=1, out=slab_maxima)
        maxima_by_group = maxima.reshape(
            -1, len(panels), n_groups, panel_width
        ).swapaxes(1, 2)
        return maxima_by_group.reshape(-1, len(padded))[:, :n_queries]

    def _floors(self, scores: np.ndarray, margin: float | np.ndarray) -> np.ndarray:
        """Return a lower bound on each row's top-k cutoff score, given a subset of that row's scores."""
        limit = self.rule.limit
        if limit is None or limit > scores.shape[1]:
            return np.full((len(scores), 1), self.lowest)
        return np.maximum(
            np.partition(scores, -limit)[:, [-limit]] - margin, self.lowest
        )

    def _padded(self, features: pa.ChunkedArray, positions: np.ndarray) -> np.ndarray:
        """Copy the vectors in batches to rows ``positions`` of a matrix zero-padded to a multiple of ``SLAB_SIZE`` rows."""
        lengths = np.asarray(pc.list_value_length(features).fill_null(0))
        if np.ptp(lengths):
            raise ValueError("all vectors must have the same length")
        vectors = np.zeros((len(positions) + -len(positions) % SLAB_SIZE, lengths[0]))
        batch_size = SLAB_SIZE * GROUP
        for start in range(0, len(positions), batch_size):
            vectors[positions[start : start + batch_size]] = self._matrix(
                features.slice(start, batch_size)
            )
        return vectors

    def _matrix(self, features) -> np.ndarray:
        matrix = to_matrix(features).astype(float, copy=False)
        return normalize_rows(matrix) if self.rule.cosine else matrix


def _transpose_matches(matches: pa.Table) -> Iterator[pa.RecordBatch]:
    """Regroup matches into one list per target movie, sorted by descending score, one shard of targets at a time."""
    entries = pc.list_flatten(matches["recs"])
    owner_mids = np.asarray(pc.struct_field(matches["owner"], "mid"))
    target_mids, scores = (
        np.asarray(pc.struct_field(entries, name)) for name in ("mid", "score")
    )
    end_offsets = np.cumsum(np.asarray(pc.list_value_length(matches["recs"])))
    n_shards = 1 + len(target_mids) // MIRRORED_AT_ONCE
    for shard in range(n_shards):
        indices = np.flatnonzero(target_mids % n_shards == shard)
        query_mids = owner_mids[end_offsets.searchsorted(indices, "right")]
        order = np.lexsort(
            (query_mids, -quantize_scores(scores[indices]), target_mids[indices])
        )
        mids, lengths = np.unique(target_mids[indices], return_counts=True)
        owner = pa.StructArray.from_arrays([mids], ["mid"]).cast(matches["owner"].type)
        recs = to_recs(
            query_mids[order].astype(np.int64), scores[indices[order]], lengths
        )
        yield pa.record_batch(
            {"owner": owner, "recs": recs, "n_matches": np.zeros(len(mids), np.int64)}
        )


def _argsort_by_row_and_score(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the indices that sort by row, descending quantized score (``steps``) and original position.

    Packs all three into one int64 sort key when they fit, which is much faster than ``np.lexsort``.
    """
    n_cells = len(rows)
    score_gaps = steps.max(initial=0) - steps
    score_range = score_gaps.max(initial=0) + 1
    if not 0 < score_range * SLAB_SIZE * n_cells < 2**62:
        return np.lexsort((-steps, rows))
    return (
        np.sort(
            (rows * int(score_range) + score_gaps.astype(np.int64)) * n_cells
            + np.arange(n_cells)
        )
        % n_cells
    )

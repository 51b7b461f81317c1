"""Select the first similarity-list entries that each user in a tile had not yet seen."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import lengths_to_offsets

MAX_ENTRIES_PER_BATCH = 200_000


def first_unseen(
    triggers: pa.Table, lists: pa.Table, seen: pa.Table, n: int
) -> Iterator[pa.RecordBatch]:
    """Inner join triggers to lists on ``mid``, keeping the array entries of the first ``n`` unseen ``cands``."""
    list_offsets = lengths_to_offsets(
        np.asarray(pc.list_value_length(lists["cands"]).fill_null(0))
    )
    n = min(n, int(np.diff(list_offsets).max(initial=0)))
    if n < 1:
        return
    entries = {
        name: pc.list_flatten(lists[name]).combine_chunks()
        for name in lists.column_names
        if name != "mid"
    }
    list_mids = lists["mid"].combine_chunks()
    history = _SeenHistory(seen, entries["cands"])
    matched_triggers = triggers.filter(
        pc.is_in(triggers["mid"], list_mids)
    ).combine_chunks()
    for batch in matched_triggers.to_batches(1 + MAX_ENTRIES_PER_BATCH // n):
        rows = _encode_ids(batch["mid"], list_mids)
        indices, lengths = history.first_unseen(
            batch, list_offsets[rows], list_offsets[rows + 1], n
        )
        offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
        unseen_arrays = [
            pa.ListArray.from_arrays(offsets, values.take(indices))
            for values in entries.values()
        ]
        yield pa.record_batch(
            [*batch.columns, *unseen_arrays], [*batch.column_names, *entries]
        )


class _SeenHistory:
    """Index of when each user first saw each movie in the flattened list ``entries``."""

    def __init__(self, seen: pa.Table, entries: pa.Array):
        self.users = pc.unique(seen["uid"])
        movies = pc.unique(seen["mid"])
        self.width = len(movies) + 1
        self.entries = _encode_ids(entries, movies)
        pairs = _encode_ids(seen["uid"], self.users) * self.width + _encode_ids(
            seen["mid"], movies
        )
        order = np.argsort(pairs)
        # Append a sentinel so that searchsorted always returns a valid index.
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.since = np.append(np.asarray(seen["since"])[order], 0)

    def first_unseen(
        self, triggers: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of up to ``n`` unseen entries in each trigger's range, and the count per trigger."""
        user_keys = _encode_ids(triggers["uid"], self.users) * self.width
        seqs = np.asarray(triggers["seq"])
        selected = np.empty((len(triggers), n), np.int64)
        lengths = np.zeros(len(triggers), np.int64)
        pending = np.flatnonzero(starts < stops)
        n_read = 0
        while len(pending):
            step = min(max(n, n_read), selected.size // len(pending))
            indices = starts[pending, None] + np.arange(n_read, n_read + step)
            lookup_keys = user_keys[pending, None] + self.entries.take(
                indices, mode="clip"
            )
            pair_indices = self.pairs.searchsorted(lookup_keys)
            seen = (self.pairs[pair_indices] == lookup_keys) & (
                self.since[pair_indices] <= seqs[pending, None]
            )
            unseen = (indices < stops[pending, None]) & ~seen
            ranks = lengths[pending, None] + unseen.cumsum(axis=1)
            cells = np.nonzero(unseen & (ranks <= n))
            selected[pending[cells[0]], ranks[cells] - 1] = indices[cells]
            lengths[pending], n_read = np.minimum(ranks[:, -1], n), n_read + step
            pending = pending[
                (lengths[pending] < n) & (starts[pending] + n_read < stops[pending])
            ]
        return selected[np.arange(n) < lengths[:, None]], lengths


def _encode_ids(ids, known_ids: pa.Array) -> np.ndarray:
    """Return the index of each id in ``known_ids``, or ``len(known_ids)`` if it is not found."""
    return np.asarray(pc.index_in(ids, known_ids).fill_null(len(known_ids))).astype(
        np.int64
    )

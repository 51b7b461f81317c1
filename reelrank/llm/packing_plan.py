"""Plan how to bin-pack chunks into sequences, using only the histogram of chunk lengths.

Identical sequences are planned together, so time and memory depend on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A group of ``copies`` sequences that each hold ``lengths[n]`` chunks of length ``n``."""

    lengths: dict[int, int]
    copies: int


class ComplementIndex:
    """Finds one, two or three chunks in ``remaining_counts`` whose lengths sum to a given gap.

    Pairs are cached by their sum on first lookup and evicted once either length is exhausted. Triples are
    found by fixing one length and looking up a pair for the remainder.
    """

    def __init__(self, remaining_counts: np.ndarray):
        self._stock = remaining_counts
        self._shorter_halves: dict[int, np.ndarray] = {}

    def complete(self, length: int, gap: int) -> Counter | None:
        """Return counts by length for one chunk of ``length`` plus the fewest that fill ``gap`` exactly, or None."""
        if gap == 0:
            return Counter([length])
        if self._stock[gap] > (gap == length):
            return Counter([length, gap])
        if combination := self._with_pair([length], gap):
            return combination
        for third_length in np.flatnonzero(self._stock[:gap])[::-1].tolist():
            if 3 * third_length >= gap and (
                combination := self._with_pair(
                    [length, third_length], gap - third_length
                )
            ):
                return combination
        return None

    def _with_pair(
        self, selected_lengths: list[int], target_sum: int
    ) -> Counter | None:
        """Extend ``selected_lengths`` with an available pair that adds up to ``target_sum``, or return None.

        Prefers the most frequent pair, which saves rare lengths for gaps that have no alternative.
        """
        shorter_lengths = self._shorter_halves.get(
            target_sum, np.arange(1, target_sum // 2 + 1)
        )
        pair_counts = np.minimum(
            self._stock[shorter_lengths], self._stock[target_sum - shorter_lengths]
        ) // (1 + (2 * shorter_lengths == target_sum))
        shorter_lengths = self._shorter_halves[target_sum] = shorter_lengths[
            pair_counts > 0
        ]
        for shorter_length in shorter_lengths[
            np.argsort(pair_counts[pair_counts > 0], kind="stable")[::-1]
        ].tolist():
            lengths = Counter(
                [*selected_lengths, target_sum - shorter_length, shorter_length]
            )
            if all(self._stock[length] >= n for length, n in lengths.items()):
                return lengths
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` chunks of each length ``n``, using exact fits first, then best fit."""
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(counts)] = list(counts.values())
    index = ComplementIndex(remaining_counts)
    patterns = []
    for length in range(capacity, 0, -1):
        while remaining_counts[length] and (
            lengths := index.complete(length, capacity - length)
        ):
            copies = min(
                int(remaining_counts[chunk_length]) // n
                for chunk_length, n in lengths.items()
            )
            for chunk_length, n in lengths.items():
                remaining_counts[chunk_length] -= copies * n
            patterns.append(PackingPattern(dict(lengths), copies))
    return patterns + best_fit_decreasing(
        {length: int(n) for length, n in enumerate(remaining_counts) if n}, capacity
    )


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack chunks longest first, placing each in the fullest sequence that can still hold it."""

    def free_capacity(pattern: PackingPattern) -> int:
        return capacity - sum(length * n for length, n in pattern.lengths.items())

    sorted_patterns = [PackingPattern({}, sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = sorted_patterns.pop(
                bisect_left(sorted_patterns, length, key=free_capacity)
            )
            per_sequence = min(free_capacity(best_fit) // length, remaining)
            n_sequences = min(best_fit.copies, remaining // per_sequence)
            remaining -= n_sequences * per_sequence
            insort(
                sorted_patterns,
                PackingPattern({**best_fit.lengths, length: per_sequence}, n_sequences),
                key=free_capacity,
            )
            if n_sequences < best_fit.copies:
                insort(
                    sorted_patterns,
                    PackingPattern(best_fit.lengths, best_fit.copies - n_sequences),
                    key=free_capacity,
                )
    return [pattern for pattern in sorted_patterns if pattern.lengths]

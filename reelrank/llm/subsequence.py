"""Bit-parallel longest common subsequence (LCS) of two term sequences (Hyyrö, 2004)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Overlap(NamedTuple):
    """A common subsequence of ``length`` terms within ``text[start:end]``."""

    length: int
    start: int
    end: int


class LcsMatcher:
    """Matches one pattern against many texts."""

    def __init__(self, pattern: Sequence[Hashable]):
        self.size = len(pattern)
        self._forward = _index_pattern_positions(pattern)
        self._backward = _index_pattern_positions(pattern[::-1])

    def best_overlap(
        self, text: Sequence[Hashable], window_size: int, min_length: int = 1
    ) -> Overlap | None:
        """Return the LCS within any ``window_size`` consecutive terms, or None if it is shorter than ``min_length``."""
        best = self._overlap(text, 0, len(text), min_length)
        if best is None or best.end - best.start <= window_size:
            return best
        best = None
        for start, term in enumerate(text):
            if term in self._forward:
                best = (
                    self._overlap(
                        text,
                        start,
                        start + window_size,
                        best.length + 1 if best else min_length,
                    )
                    or best
                )
        return best

    def _overlap(
        self, text: Sequence[Hashable], start: int, end: int, min_length: int
    ) -> Overlap | None:
        length, prefix_length = self._scan(self._forward, text[start:end])
        if length < min_length:
            return None
        _, span_length = self._scan(
            self._backward, text[start : start + prefix_length][::-1]
        )
        return Overlap(
            length, start + prefix_length - span_length, start + prefix_length
        )

    def _scan(
        self, position_masks: dict[Hashable, int], text: Sequence[Hashable]
    ) -> tuple[int, int]:
        """Return the LCS length and the length of the shortest prefix of ``text`` that achieves it."""
        full_mask = row = (1 << self.size) - 1
        length = prefix_length = 0
        for position, match_mask in enumerate(map(position_masks.get, text)):
            if match_mask:
                row = (row + (row & match_mask)) | (row & ~match_mask)
                if row > full_mask:
                    row = row & full_mask
                    length = length + 1
                    prefix_length = position + 1
        return length, prefix_length


def _index_pattern_positions(pattern: Sequence[Hashable]) -> dict[Hashable, int]:
    position_masks: dict[Hashable, int] = {}
    for position, term in enumerate(pattern):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    return position_masks

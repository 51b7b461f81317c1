"""Shingle sets and their parity sketches.

Each shingle is XORed into one block of a sketch. Shared shingles cancel out, so the number of blocks in which two
sketches differ is at most the size of the sets' symmetric difference. Two layouts are used: 64-bit blocks, wide
enough to serve as join keys, and 1-bit blocks, whose Hamming distance is a cheap prefilter for the exact check.

Sets whose sizes have the same bit length form a band and share a sketch layout. Each pair is matched in the band
of its smaller set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.text import (
    TextBlock,
    counts_to_offsets,
    splitmix64,
    owners,
    concat_ranges,
    window_hashes,
)

NUM_BANDS = 32
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityCriteria:
    """Two sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def allowed_difference(self, size):
        """Return the maximum size of the symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def spare_keys(self, band):
        """Return how many extra keys a set emits beyond those the pigeonhole principle requires for one shared key."""
        return self.allowed_difference(_max_size_in_band(band)) // 4 + 2


class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes. A non-empty text shorter than one shingle yields one."""

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = TextBlock(pc.ascii_lower(texts)).words()
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, shingle_size)
        self.sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= shingle_size:
                sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
                self.sets.append(
                    np.concatenate(
                        [
                            sorted_hashes[:1],
                            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                        ]
                    )
                )
            else:
                self.sets.append(
                    window_hashes(word_hashes[start:end], max(end - start, 1))
                )
        self.sizes = np.array([len(shingle_set) for shingle_set in self.sets], np.int64)
        self.shingles, self.bounds = np.concatenate(self.sets), counts_to_offsets(
            self.sizes
        )

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit fingerprints that together identify each set."""
        prefix_sums = [
            np.insert(np.cumsum(values), 0, 0)
            for values in (self.shingles, splitmix64(self.shingles))
        ]
        return [
            np.diff(prefix_sum[self.bounds]).view(np.int64)
            for prefix_sum in prefix_sums
        ]

    def block_keys(self, criteria: SimilarityCriteria) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and join keys such that matching sets share more than ``spare_keys`` keys in some band.

        Sets that differ in ``d`` shingles differ in at most ``d`` blocks. With blocks in a common order, the first
        ``d + spare + 1`` blocks of each set therefore include ``spare + 1`` equal ones. Blocks with the most shingles
        come first, as they are the least likely to collide by chance. A key modulo ``NUM_BANDS`` is its band.
        """
        min_band = _size_to_band(-(-self.sizes * criteria.percent // 100))
        n_bands = np.where(self.sizes > 0, _size_to_band(self.sizes) - min_band + 1, 0)
        set_idx = owners(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = self.sizes[set_idx]
        min_shared_keys = criteria.spare_keys(band) + 1
        n_blocks = (
            (criteria.allowed_difference(_max_size_in_band(band)) + min_shared_keys)
            * 9
            // 8
        )
        n_keys = (
            criteria.allowed_difference(np.minimum(size, _max_size_in_band(band)))
            + min_shared_keys
        )

        shingles = self.shingles[concat_ranges(self.bounds[set_idx], size)]
        block_idx = np.repeat(counts_to_offsets(n_blocks)[:-1], size) + _scale_hashes(
            shingles, np.repeat(n_blocks, size)
        )
        sketch_idx = owners(n_blocks)
        position = concat_ranges(0, n_blocks)
        parity = np.zeros(len(sketch_idx), np.uint64)
        np.bitwise_xor.at(parity, block_idx, shingles)
        occupancy_rank = 15 - np.bincount(block_idx, minlength=len(sketch_idx)).clip(
            max=15
        )
        block_order = np.sort(
            sketch_idx << 40 | occupancy_rank << 36 | np.arange(len(sketch_idx))
        ) & (2**36 - 1)
        key_blocks = block_order[position < n_keys[sketch_idx]]
        keys = (
            splitmix64(parity[key_blocks] ^ splitmix64(position[key_blocks])).view(
                np.int64
            )
            & -NUM_BANDS
            | band[sketch_idx[key_blocks]]
        )
        return set_idx[sketch_idx[key_blocks]], keys

    def bit_sketches(self) -> np.ndarray:
        """Return one row of 64-bit words per set, in which each shingle toggles one bit."""
        n_words = int(self.sizes.mean()) * BITS_PER_SHINGLE // 64 + 1
        sketches = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_idx = owners(self.sizes) * n_words + _scale_hashes(self.shingles, n_words)
        np.bitwise_xor.at(
            sketches, word_idx, np.uint64(1) << (self.shingles & np.uint64(63))
        )
        return sketches.reshape(-1, n_words)

    def merge_linked(
        self, groups: np.ndarray, n_probes: int, percent: int
    ) -> np.ndarray:
        """Merge the ``groups`` of every matching pair that includes one of the first ``n_probes`` sets.

        The exact intersection is computed only for pairs in different groups that pass the Hamming distance filter.
        """
        groups = groups.copy()
        sketches = self.bit_sketches()
        for probe in range(n_probes):
            candidates = probe + np.flatnonzero(groups[probe:] != groups[probe])
            size_sums = self.sizes[candidates] + self.sizes[probe]
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            for candidate in candidates[
                distances * (100 + percent) <= size_sums * (100 - percent)
            ].tolist():
                if groups[candidate] != groups[probe] and self._are_linked(
                    probe, candidate, percent
                ):
                    min_group, max_group = sorted((groups[probe], groups[candidate]))
                    groups[groups == max_group] = min_group
        return groups

    def _are_linked(self, left: int, right: int, percent: int) -> bool:
        n_common = len(
            np.intersect1d(self.sets[left], self.sets[right], assume_unique=True)
        )
        return n_common > 0 and 100 * n_common >= percent * (
            self.sizes[left] + self.sizes[right] - n_common
        )


def _size_to_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_size_in_band(band):
    return (1 << band) - 1


def _scale_hashes(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map hashes to the range ``[0, n_buckets)`` using their high bits."""
    return (hashes >> np.uint64(34)).view(np.int64) * n_buckets >> 30

"""Represent a batch of texts as flat NumPy arrays for vectorized tokenization and hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LETTER, UPPER, DIGIT = 1, 2, 4


class Tokens(NamedTuple):
    """Dictionary-encoded token spans in a block. Text ``i`` contains tokens ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return owners(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across blocks."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]


class TextBlock:
    """A contiguous buffer of newline-terminated UTF-8 texts. Text ``i`` starts at byte offset ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(""), empty, newline
        )
        self.bytes, self.bounds = flatten_to_bytes(terminated)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.bytes == 0x20) | ((self.bytes >= 0x09) & (self.bytes <= 0x0D))

    def is_any(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        mask = np.zeros(len(self.bytes), bool)
        for byte in characters.encode("ascii"):
            mask |= self.bytes == byte
        return mask

    def is_first_byte(self) -> np.ndarray:
        """Return a mask of the first byte of each code point."""
        return (self.bytes & 0xC0) != 0x80

    def classes(self) -> np.ndarray:
        """Return, for each byte, the ``LETTER``, ``UPPER`` and ``DIGIT`` flags of the character it belongs to."""
        lookup_table = np.pad(_classify_code_points(np.arange(128)), (0, 128)).tobytes()
        flags = np.frombuffer(bytearray(self.bytes).translate(lookup_table), np.uint8)
        lead_offsets = np.flatnonzero(self.bytes >= 0xC0)
        widths = (
            2 + (self.bytes[lead_offsets] >= 0xE0) + (self.bytes[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = self.bytes[starts].astype(np.uint32) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | self.bytes[starts + offset] & 0x3F
            flags[starts + np.arange(width)[:, None]] = _classify_code_points(
                code_points
            )
        return flags

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.bounds[:-1], dtype=np.uint32
        ).astype(np.int64)

    def runs(self, mask: np.ndarray) -> Tokens:
        """Tokenize into maximal runs of the bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        runs_and_gaps = split_at_offsets(self.bytes, np.append(edges, len(self.bytes)))
        encoded = runs_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        token_offsets = np.searchsorted(starts, self.bounds)
        return Tokens(
            starts, ends, token_offsets, encoded.indices.to_numpy(), encoded.dictionary
        )

    def words(self) -> Tokens:
        """Tokenize on ASCII whitespace."""
        return self.runs(~self.is_space())

    def terms(self) -> Tokens:
        """Tokenize into runs of Unicode letters and digits."""
        return self.runs((self.classes() & (LETTER | DIGIT)) != 0)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their start offsets, ending with the total length. Nulls are unsupported."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive byte offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, ending with the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``counts[i]`` that begin at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``window_size`` values."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = code_points.astype(np.uint32).view("U1")
    predicates = {
        LETTER: np.strings.isalpha,
        UPPER: np.strings.isupper,
        DIGIT: np.strings.isdecimal,
    }
    return sum(
        predicate(characters) * np.uint8(flag) for flag, predicate in predicates.items()
    )

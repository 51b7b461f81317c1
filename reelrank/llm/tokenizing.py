"""Encode batches of texts as token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelrank.llm.text import (
    counts_to_offsets,
    split_at_offsets,
    flatten_to_bytes,
    concat_ranges,
)

EOS_TOKEN_ID = 2
CACHED_WORDS = 400_000
WORDS_PER_CHUNK = 500

# Pipeline steps of public tokenizers that never cross a word boundary, as serialized in tokenizer files.
WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_LEVEL_PRE_TOKENIZERS = (
    [{**BYTE_LEVEL_PRE_TOKENIZER, "use_regex": True}],
    [WORD_SPLIT_PRE_TOKENIZER, BYTE_LEVEL_PRE_TOKENIZER],
)

# Matches a word of Latin-1 letters, which the steps above may lowercase but never split.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest sequentially from U+0100.
NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_CODE_POINT = [
    0x100 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Batch encoder that matches the tokenizer's whole-text output, without special tokens, and appends an EOS id.

    Most words in a corpus are repeats. If the tokenizer is known to encode words independently, texts are
    split at word boundaries and only words missing from the task's cache are tokenized. Plain words need
    no pre-tokenization, so they are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str, end_id: int = EOS_TOKEN_ID):
        self.definition, self.end_id = definition, end_id
        config = json.loads(definition)
        normalizers = _steps(config["normalizer"], "normalizers")
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        self.wordwise = _supports_word_level_encoding(
            normalizers, pre_tokenizers, config["added_tokens"]
        )
        self._lowers = {"type": "Lowercase"} in normalizers
        self._drops_spaces = BYTE_LEVEL_PRE_TOKENIZER in pre_tokenizers
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, ending with the total token count."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._bounds[slots][codes]
        counts = (self._bounds[slots + 1] - self._bounds[slots])[codes]
        token_offsets = counts_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(
            self._ids[concat_ranges(starts, counts)], token_offsets[1:], self.end_id
        )
        return ids, token_offsets + np.arange(len(token_offsets))

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._known) > CACHED_WORDS or len(self._ids) > 10 * CACHED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        is_plain = self.wordwise & pc.match_substring_regex(
            words.take(misses), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        ids, counts = [self._ids], [np.zeros(0, np.int64)]
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            for start in range(0, len(indices), WORDS_PER_CHUNK):
                chunk = words.take(indices[start : start + WORDS_PER_CHUNK])
                chunk_ids, chunk_counts = encode(
                    chunk.to_numpy(zero_copy_only=False).tolist()
                )
                ids.append(np.fromiter(chunk_ids, "<u4"))
                counts.append(chunk_counts)
        added_indices = np.concatenate([misses[is_plain], misses[~is_plain]])
        slots[added_indices] = len(self._known) + np.arange(len(added_indices))
        self._known = pa.chunked_array([*self._known.chunks, words.take(added_indices)])
        self._ids = np.concatenate(ids)
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(counts))]
        )
        return slots

    def _encode_any(self, words: list[str]) -> tuple[Iterable[int], Sequence[int]]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _encode_plain(self, words: list[str]) -> tuple[Iterable[int], Sequence[int]]:
        joined = ",".join(words).lower() if self._lowers else ",".join(words)
        joined = joined.replace(" ", "") if self._drops_spaces else joined
        byte_encoded = joined.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        ids = [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, byte_encoded.split(","))
        ]
        return chain.from_iterable(ids), list(map(len, ids))

    def _forget(self) -> None:
        self._known = pa.chunked_array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _supports_word_level_encoding(
    normalizers: list[dict], pre_tokenizers: list[dict], added_tokens: list[dict]
) -> bool:
    def is_context_independent(token: dict) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            uses_context
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
        )

    is_supported = (
        all(step in WORD_LEVEL_NORMALIZERS for step in normalizers)
        and pre_tokenizers in WORD_LEVEL_PRE_TOKENIZERS
    )
    return is_supported and all(map(is_context_independent, added_tokens))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that no token can span.

    A boundary falls before a space or newline that follows a known non-whitespace character, before an ASCII
    letter that follows such a newline, and before a period or comma that follows an ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_space = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 < 0xE0))
        | (prev3 >= 0xE4)
    )
    is_letter = ((padded | 0x20) >= ord("a")) & ((padded | 0x20) <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    is_boundary = (is_space & after_non_space) | (is_punct & is_letter[2:-1])
    is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n")) & is_letter[4:]
    return is_boundary

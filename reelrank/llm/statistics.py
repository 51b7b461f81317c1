"""Language-independent counts and ratios that describe the structure of a text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from reelrank.llm.frames import annotate
from reelrank.llm.text import (
    DIGIT,
    LETTER,
    UPPER,
    TextBlock,
    Tokens,
    splitmix64,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_plain_words",
    "n_short_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)

# Maps each ratio name to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "plain_words": ("n_plain_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
}


def document_statistics(
    docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``COUNT_COLUMNS`` for each row. All counts are 0 for null or blank text.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code points.
    Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. A plain word starts
    with a letter and ends with a non-uppercase letter; a short word is a plain word of at most three bytes.
    """
    return annotate(
        docs_df,
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        keep,
    )


def ratio(name: str) -> Column:
    """Return the column expression for the named entry in ``RATIOS``; 0 when the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    block = TextBlock(texts)
    in_word = ~block.is_space()
    is_first_byte = block.is_first_byte()
    char_classes = block.classes()
    words = block.runs(in_word)
    text_idx = words.owners()
    is_plain = (char_classes[words.starts] & LETTER != 0) & (
        char_classes[words.ends - 1] == LETTER
    )
    n_distinct_words, n_top_word = _count_distinct_and_max_frequency(
        text_idx, words.codes, len(block)
    )

    lines = block.runs(~block.is_any("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_idx = lines.owners()[has_word]
    n_lines = np.bincount(line_text_idx, minlength=len(block))

    counts = {
        "n_words": words.counts(),
        "word_chars": block.count(in_word & is_first_byte),
        "n_symbols": block.count(block.is_any(SYMBOLS)),
        "n_dup_lines": n_lines
        - _count_distinct_and_max_frequency(
            line_text_idx, lines.codes[has_word], len(block)
        )[0],
        "n_repeat_words": np.bincount(
            text_idx[_mask_repeated_windows(words, text_idx)], minlength=len(block)
        ),
        "n_lines": n_lines,
        "n_distinct_words": n_distinct_words,
        "n_top_word": n_top_word,
        "n_plain_words": np.bincount(text_idx[is_plain], minlength=len(block)),
        "n_short_words": np.bincount(
            text_idx[is_plain & (words.ends - words.starts <= 3)], minlength=len(block)
        ),
        "n_letters": block.count(is_first_byte & (char_classes & LETTER != 0)),
        "n_capitals": block.count(is_first_byte & (char_classes & UPPER != 0)),
        "n_digits": block.count(is_first_byte & (char_classes & DIGIT != 0)),
        "n_stops": block.count(block.is_any(".,;:")),
        "n_exclamations": block.count(block.is_any("!")),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def _count_distinct_and_max_frequency(
    text_idx: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes in each text and the frequency of its most common code."""
    keys, frequencies = np.unique(text_idx << 32 | codes, return_counts=True)
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequency, keys >> 32, frequencies)
    return np.bincount(keys >> 32, minlength=n_texts), max_frequency


def _mask_repeated_windows(words: Tokens, text_idx: np.ndarray) -> np.ndarray:
    """Mark words in repeated n-grams. Hashes include the text index, so n-grams match only within a single text."""
    ngram_hashes = window_hashes(
        splitmix64(text_idx << 32 | words.codes), REPEAT_WINDOW
    )
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    mask = np.zeros(len(text_idx), bool)
    mask[
        order[np.concatenate([duplicates, duplicates + 1])]
        + np.arange(REPEAT_WINDOW)[:, None]
    ] = True
    return mask

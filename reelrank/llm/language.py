"""Language identification with a byte-level bidirectional GRU."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from reelrank.llm.frames import HASH_RANGE, annotate, sanitize_text
from reelrank.llm.gru import GruNetwork, train_gru
from reelrank.llm.text import LETTER, TextBlock, owners, concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 500
ROWS_PER_LANGUAGE = 2_000
MAX_EXCERPT_CHARS = 256
TRAINING_WINDOW_SIZE = 40
INFERENCE_WINDOW_SIZE = 128
BATCH_SIZE = 1024


class LanguageModel(NamedTuple):
    """A trained language classifier and its labels. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: GruNetwork | None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, averaged over the text's letter bytes."""
        prob_sums = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, is_letter, text_idx = _build_windows(texts, INFERENCE_WINDOW_SIZE)
            for start in range(0, len(text_idx), BATCH_SIZE):
                batch_slice = slice(start, start + BATCH_SIZE)
                probabilities = self.network.probabilities(windows[:, batch_slice])
                probabilities *= is_letter[:, batch_slice].astype(np.float32, order="C")
                np.add.at(
                    prob_sums[:, 1:], text_idx[batch_slice], probabilities.sum(axis=1).T
                )
        labels = pa.array([UNDETERMINED, *self.languages])
        return labels.take(prob_sums.argmax(axis=1)), prob_sums.max(
            axis=1
        ) / prob_sums.sum(axis=1).clip(min=1e-9)


def train_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    hidden_size: int | None = None,
    steps: int | None = None,
) -> LanguageModel:
    """Train on at most ``rows_per_language`` hash-sampled rows per ``lang``, using one excerpt from each row.

    Rows with a null language and excerpts with no letters are ignored. By default, ``hidden_size`` and ``steps``
    scale with the number of languages.
    """
    sample = _sample_excerpts(
        labelled_docs.filter(col("lang").isNotNull()), rows_per_language
    )
    windows, is_letter, text_idx = _build_windows(
        sample["excerpt"].combine_chunks(), TRAINING_WINDOW_SIZE
    )
    has_letters = is_letter.any(axis=0)
    languages, class_ids = np.unique(
        sample["lang"].to_numpy()[text_idx[has_letters]], return_inverse=True
    )
    if not len(languages):
        return LanguageModel((), None)
    hidden_size = hidden_size or min(64, max(8, 2 * len(languages)))
    steps = steps or 120 + 20 * len(languages)
    network = train_gru(
        windows[:, has_letters],
        is_letter[:, has_letters],
        class_ids,
        hidden_size,
        steps,
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and its ``score`` in [0, 1] for each row, based only on its text.

    The full text is scored as a batch of consecutive windows. Text that is null or has no letters gets ``und``
    with score 0, as does all text if the model has no languages.
    """
    return annotate(docs, model.predict, "lang_pred string, score double", keep)


def _sample_excerpts(labelled_docs: DataFrame, rows_per_language: int) -> pa.Table:
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_fractions = create_map(
        *(
            lit(item)
            for lang, n in lang_counts
            for item in (lang, 1.2 * rows_per_language / n)
        )
    )
    start = pmod("lot", greatest(length("text") - MAX_EXCERPT_CHARS + 1, lit(1))) + 1
    return (
        labelled_docs.select("lang", sanitize_text().alias("text"))
        .withColumn("lot", pmod(xxhash64("text"), lit(HASH_RANGE)))
        .filter(
            col("lot") / HASH_RANGE
            < sample_fractions.cast("map<string, double>")[col("lang")]
        )
        .select(
            "lang",
            "lot",
            substring("text", start.cast("int"), lit(MAX_EXCERPT_CHARS)).alias(
                "excerpt"
            ),
        )
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt")),
        )
        .filter(col("place") <= rows_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _build_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower-cased bytes with shape (time step, window), their letter mask, and each window's text index."""
    block = TextBlock(pc.utf8_lower(texts))
    byte_lengths = np.diff(block.bounds)
    n_windows = -(-byte_lengths // window_size)
    text_idx = owners(n_windows)
    valid_mask = (
        np.arange(window_size)
        < (byte_lengths[text_idx] - window_size * concat_ranges(0, n_windows))[:, None]
    )
    windows = np.full(valid_mask.shape, ord(" "), np.uint8)
    is_letter = np.zeros(valid_mask.shape, bool)
    windows[valid_mask], is_letter[valid_mask] = (
        block.bytes,
        block.classes() & LETTER != 0,
    )
    return windows.T, is_letter.T, text_idx

"""Latent semantic analysis of passages via distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix ``A`` has one row per corpus or query passage and is never materialised. Its columns are limited
to query terms, since no other term can increase a passage's similarity to a query. The first pass aggregates
document frequencies and a random sketch of the rows, with orthonormal basis ``Q``. The second aggregates the small
Gram matrix of ``A Q``, whose eigenvectors rotate ``Q`` into singular vectors. Tasks return only these aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from reelrank.llm.frames import map_blocks, sum_over_blocks
from reelrank.llm.text import TextBlock, Tokens, splitmix64, owners, concat_ranges

STRIDE = 16
PASSAGE_TERMS = 2 * STRIDE
DEFAULT_RANK = 128
OVERSAMPLING = 8
SKETCH_ENTRIES = 2
QUERY_ENERGY_FRACTION = 0.95
HASH_SLOTS = 2**22
MAX_COLUMNS = 2**15 - 1
STRIDES_PER_BATCH = 256


def tokenize_lowercase(texts: pa.Array) -> Tokens:
    """Split texts into lower-cased alphanumeric tokens."""
    return TextBlock(pc.utf8_lower(texts)).terms()


class Vocabulary:
    """Maps terms to 1-based column indices, and unknown terms to 0. Beyond ``MAX_COLUMNS``, terms share columns."""

    def __init__(self, slots: np.ndarray):
        self._slots = np.sort(slots).astype(np.int32)
        self._table = None
        self.size = min(len(slots), MAX_COLUMNS) + 1

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index for each term hash."""
        if self._table is None:
            self._table = np.zeros(HASH_SLOTS, np.uint16)
            self._table[self._slots] = 1 + np.arange(len(self._slots)) % MAX_COLUMNS
        return self._table[_slots_of(hashes)]

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_table": None}


class Passages:
    """Sliding windows of ``PASSAGE_TERMS`` terms with step ``STRIDE``. A shorter text forms a single passage."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        terms = tokenize_lowercase(texts)
        self.hashes = terms.hashes()
        self.bounds = terms.bounds
        counts = terms.counts()
        n_strides = np.where(counts > 0, np.maximum(-(-counts // STRIDE), 2), 0)
        text_idx = owners(n_strides)
        start = STRIDE * concat_ranges(0, n_strides)
        self._strides = np.zeros((len(text_idx), STRIDE), np.int32)
        self._strides[np.arange(STRIDE) < (counts[text_idx] - start)[:, None]] = (
            vocabulary.columns(self.hashes)
        )
        self._first = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        self.owner, self.start = text_idx[self._first], start[self._first]

    def columns(self) -> np.ndarray:
        """Return the column index of each term, with one row per passage."""
        return np.hstack([self._strides[self._first], self._strides[self._first + 1]])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term-count matrix by ``matrix``, which has one row per vocabulary column."""
        stride_sums = np.zeros((len(self._strides), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(stride_sums), STRIDES_PER_BATCH):
            batch_sums = stride_sums[start : start + STRIDES_PER_BATCH]
            for columns in self._strides[start : start + STRIDES_PER_BATCH].T:
                batch_sums += matrix.take(columns, axis=0)
        return (stride_sums[:-1] + stride_sums[1:])[self._first]


class LatentSpace(NamedTuple):
    """A fitted LSA model: IDF weights, right singular vectors, singular values and damping for dominant directions."""

    vocabulary: Vocabulary
    idf: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    damping: float

    def projection(self) -> np.ndarray:
        """Return the matrix that projects term counts into the latent space.

        Directions common to most passages, such as their language, are down-weighted.
        """
        return (
            self.idf[:, None] * self.vectors / np.sqrt(self.values**2 + self.damping)
        ).astype(np.float32)


def fit_latent_space(
    texts: DataFrame, queries: DataFrame, rank: int = DEFAULT_RANK
) -> LatentSpace:
    """Fit the latent space on all passages in the ``text`` column of both DataFrames.

    Corpus rows are scaled so that queries account for ``QUERY_ENERGY_FRACTION`` of the matrix's energy regardless
    of corpus size. The sketch's random signs are seeded by a hash of the whole row, so duplicate texts do not
    reinforce each other in the sketch.
    """
    vocabulary = _build_vocabulary(queries)
    sketch_width = rank + OVERSAMPLING
    corpus_rows, query_rows = (
        df.select("text", xxhash64(*df.columns).alias("seed"))
        for df in (texts, queries)
    )
    all_rows = corpus_rows.withColumn("side", lit(0)).union(
        query_rows.withColumn("side", lit(1))
    )

    def accumulate_sketch(acc: np.ndarray, block: pa.RecordBatch) -> None:
        """Accumulate the sketch, followed by the document frequency, for each side and vocabulary column.

        The document frequency entry of column 0 stores the passage count.
        """
        passages = Passages(block["text"], vocabulary)
        columns = np.sort(passages.columns(), axis=1)
        sides = block["side"].to_numpy()[passages.owner]
        offsets = (columns + vocabulary.size * sides[:, None]) * (sketch_width + 1)
        flat_acc = acc.reshape(-1)
        np.add.at(
            flat_acc, offsets[np.diff(columns, prepend=0) > 0] + sketch_width, 1.0
        )
        acc[:, 0, sketch_width] += np.bincount(sides, minlength=2)
        hashes = block["seed"].to_numpy()[passages.owner] ^ passages.start
        for _ in range(SKETCH_ENTRIES):
            hashes = splitmix64(hashes)
            bucket, sign_bit = np.divmod(
                (hashes % np.uint64(2 * sketch_width)).astype(np.int64), 2
            )
            np.add.at(
                flat_acc,
                (offsets + bucket[:, None]).ravel(),
                np.repeat(2.0 * sign_bit - 1, PASSAGE_TERMS),
            )

    sums = sum_over_blocks(
        all_rows, accumulate_sketch, (2, vocabulary.size, sketch_width + 1)
    )
    doc_freqs = sums[:, :, sketch_width]
    n_passages = sums[:, 0, sketch_width]
    idf = np.log((n_passages.sum() + 1) / (doc_freqs.sum(axis=0) + 0.5))
    idf[0] = 0
    energy = np.maximum(doc_freqs @ idf**2, 1e-9)
    scales = np.array(
        [
            (1 - QUERY_ENERGY_FRACTION) / QUERY_ENERGY_FRACTION * energy[1] / energy[0],
            1.0,
        ]
    )
    basis, _ = np.linalg.qr(
        idf[:, None] * np.tensordot(np.sqrt(scales), sums[:, :, :sketch_width], 1)
    )
    weighted_basis = (idf[:, None] * basis).astype(np.float32)

    def accumulate_gram(acc: np.ndarray, block: pa.RecordBatch) -> None:
        passages = Passages(block["text"], vocabulary)
        projected = passages.times(weighted_basis)
        sides = block["side"].to_numpy()[passages.owner]
        for side in np.unique(sides):
            side_rows = projected[sides == side]
            acc[side] += side_rows.T @ side_rows

    gram_matrices = sum_over_blocks(
        all_rows, accumulate_gram, (2, basis.shape[1], basis.shape[1])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.tensordot(scales, gram_matrices, 1))
    singular_vectors = basis @ eigenvectors[:, ::-1][:, :rank]
    singular_values = np.sqrt(eigenvalues[::-1][:rank].clip(min=0))
    return LatentSpace(
        vocabulary,
        idf,
        singular_vectors,
        singular_values,
        float(energy[1] / max(n_passages[1], 1)),
    )


def _build_vocabulary(queries: DataFrame) -> Vocabulary:
    def get_unique_slots(block: pa.RecordBatch) -> list:
        return [np.unique(_slots_of(tokenize_lowercase(block["text"]).hashes()))]

    return Vocabulary(
        map_blocks(queries.select("text"), get_unique_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )


def _slots_of(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (HASH_SLOTS - 1)

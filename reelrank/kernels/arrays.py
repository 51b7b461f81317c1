"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.lists import SCORE_DECIMALS

SCORE_SCALE = 10.0**SCORE_DECIMALS


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def flatten(list_array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric list column. Null lists are treated as empty."""
    lengths = np.asarray(pc.list_value_length(list_array).fill_null(0))
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_matrix(vectors) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    values, offsets = flatten(vectors)
    if np.ptp(np.diff(offsets)):
        raise ValueError("all vectors must have the same length")
    return values.reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(matrix.ravel())
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to bytes, which Spark copies in bulk rather than element by element."""
    row_type = pa.binary(matrix[0].nbytes)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_vectors(vectors: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize the output of :func:`pack_vectors` into a matrix of ``dtype``."""
    data = bytearray()
    for chunk in vectors.chunks:
        data += b"".join(chunk.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, dtype).reshape(len(vectors), -1)


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize each vector to int16 mantissas followed by their shared base-2 exponent.

    The error per element is at most ``2**-15`` times the vector's largest absolute value.
    """
    exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1] - 15
    mantissas = np.rint(np.ldexp(vectors, -exponents)).clip(max=2**15 - 1)
    return np.concatenate(
        [mantissas.astype(np.int16), exponents.astype(np.int16)], axis=-1
    )


def dequantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Reconstruct float32 vectors from the output of :func:`quantize_vectors`."""
    return vectors[..., :-1] * np.ldexp(np.float32(1), vectors[..., -1:])


def to_recs(mids: np.ndarray, scores: np.ndarray, lengths) -> pa.ListArray:
    """Build recommendation lists of the given lengths from flat arrays of movie ids and scores."""
    entries = pa.StructArray.from_arrays([mids, scores], ["mid", "score"])
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), entries
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows, which must be non-zero. Rows are rescaled first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_scores(scores):
    """Round scores to whole units of ``1 / SCORE_SCALE`` for comparison."""
    return np.floor(scores * SCORE_SCALE + 0.5)

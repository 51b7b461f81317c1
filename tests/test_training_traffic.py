"""Tests that large training jobs limit vector replication and size in shuffles without changing the model."""

import numpy as np
import pytest

from reelrank import tables
from reelrank.kernels.arrays import dequantize_vectors, quantize_vectors
from reelrank.session import get_parallelism

RATINGS = [
    (uid, mid, 1.0 + (uid * mid + uid) % 5, 0)
    for uid in range(60)
    for mid in range(40)
    if (uid + mid) % 3
]


def test_quantization_preserves_15_bit_precision_at_any_scale():
    vectors = (
        np.random.default_rng(3).normal(size=(4, 200)) * [[0], [1e-20], [1], [1e20]]
    ).astype(np.float32)
    vectors[2, 0] = np.nextafter(np.float32(8), 0)
    quantized = quantize_vectors(vectors)
    assert quantized[0].nbytes == 402
    assert (
        np.abs(dequantize_vectors(quantized) - vectors)
        <= np.abs(vectors).max(axis=1, keepdims=True) / 2**15
    ).all()

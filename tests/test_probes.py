"""Tests that multi-probe search shuffles each query vector once per shard of cells."""

import numpy as np
import pytest

from reelrank.kernels.products import MatchRule
from reelrank.operators import tiles
from tests import brute_force
from tests.support import assert_same_rows, record_tile_input_sizes, make_vector_df


@pytest.mark.parametrize(
    "probed_bytes, shards",
    [(2**20, 2), (4_000, 3)],
    ids=["roomy", "with a crowded cell"],
)
def test_multi_probe_shuffles_query_once_per_shard_and_finds_all_pairs(
    spark, monkeypatch, probed_bytes, shards
):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(120, 4))))
    movies_df = make_vector_df(spark, vectors)
    queries_df = movies_df.selectExpr(
        "*", "array(mid) AS banned", "sequence(0, 11) AS cells"
    )
    targets_df = movies_df.selectExpr("*", "int(if(mid < 50, 3, mid % 16)) AS cell")
    monkeypatch.setattr(tiles, "PROBED_BYTES", probed_bytes)
    input_sizes = record_tile_input_sizes(monkeypatch, tiles)
    matches_df = tiles.top_matches_multi_probe(
        queries_df, targets_df, MatchRule(0.6, cosine=True)
    )

    pairs = [
        (mid, *entry)
        for mid, recs in brute_force.neighbours(vectors).items()
        for entry in recs
    ]
    expected = [pair for pair in pairs if pair[1] < 50 or pair[1] % 16 < 12]
    assert_same_rows(matches_df.selectExpr("mid AS seeker", "inline(recs)"), expected)
    assert input_sizes[0][0] == shards * len(vectors)

"""Tests for full similarity lists over a catalog that spans multiple shards."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.kernels import products
from reelrank.operators import similarity, tiles
from tests.support import assert_same_rows, make_df, plain, collect_rows

SCHEMA = "mid bigint, features array<double>"
MATCH_RULE = products.MatchRule(similarity.SIMILARITY_THRESHOLD, cosine=True)
# Small integer components produce many ties in cosine similarity.
VECTORS = list(
    enumerate(
        np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 2.0], (120, 4)).tolist(), -20
    )
)


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 30)


def full_grid_matches(movies_df):
    return tiles.top_matches(
        movies_df.selectExpr("*", "array(mid) AS banned"), movies_df, MATCH_RULE
    ).select("mid", "recs")


def test_each_pair_of_movie_blocks_is_compared_once(spark, monkeypatch):
    movies_df = make_df(spark, VECTORS, SCHEMA)
    input_sizes = []
    original = tiles.apply_per_tile
    monkeypatch.setattr(
        tiles,
        "apply_per_tile",
        lambda df, *args: input_sizes.append(df.count()) or original(df, *args),
    )
    assert_same_rows(
        similarity.cosine_neighbours(movies_df), full_grid_matches(movies_df)
    )
    assert input_sizes == [6 * len(VECTORS), 8 * len(VECTORS)]


def test_matches_full_grid_with_degenerate_vectors_and_duplicate_or_null_ids(spark):
    edge_cases = [
        (200, [0.0] * 4),
        (201, None),
        (202, []),
        (None, [1.0] * 4),
        VECTORS[0],
        (VECTORS[1][0], [2.0] * 4),
    ]
    movies_df = make_df(spark, VECTORS[:60] + edge_cases, SCHEMA)
    expected = collect_rows(full_grid_matches(movies_df).filter("mid IS NOT NULL"))
    assert_same_rows(
        similarity.cosine_neighbours(movies_df).filter("mid IS NOT NULL"), expected
    )
    assert (
        expected
        and collect_rows(similarity.cosine_neighbours(movies_df, threshold=1.5)) == []
    )


def test_large_match_sets_are_mirrored_in_batches(monkeypatch):
    monkeypatch.setattr(products, "MIRRORED_AT_ONCE", 100)
    queries = [
        {"owner": {"mid": mid}, "mid": None, "features": vector}
        for mid, vector in VECTORS[:80]
    ]
    targets = [
        {"owner": {"mid": None}, "mid": mid, "features": vector}
        for mid, vector in VECTORS[80:]
    ]
    tile = pa.Table.from_pylist(
        [
            row | {"banned": [-99], "weight": 0, "mirrored": True}
            for row in queries + targets
        ]
    )
    match_lists = plain(
        pa.Table.from_batches(products.match_mutually(tile, MATCH_RULE)).to_pylist()
    )
    pairs = [
        (mid, other_mid, score)
        for (mid,), recs, _ in match_lists
        for other_mid, score in recs
    ]
    assert len(match_lists) > len(VECTORS) and len(set(pairs)) == len(pairs)
    assert set(pairs) == {(other_mid, mid, score) for mid, other_mid, score in pairs}

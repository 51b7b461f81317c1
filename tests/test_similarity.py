"""Tests for vector and genre similarity lists, checked against brute-force pairwise comparison."""

import numpy as np
import pytest
from reelrank.kernels.products import MatchRule
from reelrank.operators import skew, tiles
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    make_vector_df,
)


@pytest.fixture(scope="module")
def movies() -> dict[int, np.ndarray]:
    """Return movie vectors where a third are identical, one is zero, and coarse values cause many ties."""
    vectors = np.random.default_rng(5).integers(-3, 4, (1_169, 4)) / 2
    vectors[::3], vectors[1] = [1.0, 0.5, 0.0, -1.0], 0.0
    return {7 * index - 2_000: vector for index, vector in enumerate(vectors)}


@pytest.fixture(scope="module")
def users() -> dict[int, np.ndarray]:
    return dict(
        enumerate([np.zeros(4), *np.random.default_rng(6).normal(size=(150, 4))])
    )


@pytest.mark.parametrize(
    "tile_rows, limit",
    [(50_000, 20), (50_000, 500), (50_000, None), (100, 1), (100, 20)],
)
def test_top_matches_are_independent_of_tile_size(
    spark, users, movies, tile_rows, limit
):
    seen = {
        uid: [mid for mid, _ in brute_force.top_movies(users[uid], movies, 700)]
        for uid in (1, 2, 3)
    }
    excluded_df = make_df(
        spark,
        [(uid, mid) for uid in seen for mid in [*seen[uid], 10**9] * 2],
        "uid bigint, mid bigint",
    )
    queries_df = make_vector_df(spark, users, "uid")
    targets_df = make_vector_df(spark, movies)
    recs_df = tiles.top_matches(
        queries_df, targets_df, MatchRule(0.0, limit), excluded_df, tile_rows
    )

    candidates = {
        uid: {mid: movies[mid] for mid in movies.keys() - seen.get(uid, [])}
        for uid in users
    }
    expected = (
        (uid, brute_force.top_movies(users[uid], candidates[uid], limit))
        for uid in users
    )
    assert_same_rows(recs_df.select("uid", "recs"), [row for row in expected if row[1]])


@pytest.mark.parametrize("fits", [True, False])
def test_targets_are_broadcast_only_within_size_limit(
    spark, users, movies, monkeypatch, fits
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2**20 if fits else 1_000)
    queries_df = make_vector_df(spark, users, "uid")
    targets_df = make_vector_df(spark, movies)
    recs_df = tiles.top_matches_broadcast_targets(
        queries_df, targets_df, MatchRule(0, 9)
    )
    assert ("Exchange" not in get_physical_plan(recs_df)) == fits
    expected = [
        (uid, brute_force.top_movies(user_vector, movies, 9))
        for uid, user_vector in users.items()
        if uid
    ]
    assert_same_rows(recs_df.select("uid", "recs"), expected)


@pytest.mark.parametrize("fits", [True, False])
def test_queries_are_broadcast_only_if_exclusions_fit_size_limit(
    spark, users, movies, monkeypatch, fits
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 20)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2**20 if fits else 20_000)
    seen = {mid for mid, _ in brute_force.top_movies(users[1], movies, 400)}
    excluded_df = make_df(
        spark, [(1, mid) for mid in [*seen, *seen, None]], "uid bigint, mid bigint"
    )
    queries_df = make_vector_df(spark, users, "uid")
    targets_df = make_vector_df(spark, movies)
    unseen = {mid: movies[mid] for mid in movies.keys() - seen}
    expected = [
        (uid, brute_force.top_movies(users[uid], unseen if uid == 1 else movies, 9))
        for uid in users
        if uid
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        recs_df = tiles.top_matches_broadcast_queries(
            queries_df, targets_df, MatchRule(0, 9), excluded_df
        )
        assert ("MapInArrow" in get_physical_plan(recs_df)) == fits
        assert_same_rows(recs_df.select("uid", "recs"), expected)


def test_oversized_cells_are_split_into_tiles_without_dropping_pairs(
    spark, users, movies
):
    queries_df = make_vector_df(spark, users, "uid").selectExpr(
        "*", "explode(array(0, 1)) AS cell"
    )
    targets_df = make_vector_df(spark, movies).selectExpr(
        "*", "int(least(pmod(mid, 5), 2)) AS cell"
    )
    partial_recs_df = tiles.top_matches_in_cells(
        queries_df, targets_df, MatchRule(0.0, 9), tile_rows=60
    )
    candidates = {mid: vector for mid, vector in movies.items() if mid % 5 < 2}
    expected = [
        (uid, brute_force.top_movies(user_vector, candidates, 9))
        for uid, user_vector in users.items()
        if uid
    ]
    assert_same_rows(
        tiles.merge_lists(partial_recs_df, ["uid"], 9, n_lists=2_000).select(
            "uid", "recs"
        ),
        expected,
    )


def test_cosine_threshold_is_strict_and_scale_invariant(spark):
    queries_df = make_vector_df(spark, {1: [1e-200, 0.0]}, "uid")
    targets_df = make_vector_df(
        spark, {1: [3.0, 4.0], 2: [1e200, 1e200], 3: [0.0, 0.0], 4: [-1.0, 0.0]}
    )
    recs_df = tiles.top_matches(queries_df, targets_df, MatchRule(0.6, cosine=True))
    assert_same_rows(recs_df.select("recs"), [([(2, 0.5**0.5)],)])

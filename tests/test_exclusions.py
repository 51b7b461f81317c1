"""Tests that excluding rated movies does not add a shuffle of each user vector per shard."""

import numpy as np
import pytest

from reelrank.kernels.products import MatchRule
from reelrank.operators import tiles
from tests import brute_force
from tests.support import assert_same_rows, make_df, make_vector_df


@pytest.mark.parametrize("n_shards, n_copies", [(3, 1), (18, 2)])
def test_exclusions_are_joined_before_users_are_replicated(
    spark, monkeypatch, n_shards, n_copies
):
    rng = np.random.default_rng(6)
    join_input_counts = []
    original = tiles._with_exclusions
    users = dict(enumerate(rng.normal(size=(9, 4))))
    movies = dict(enumerate(rng.normal(size=(10 * n_shards, 4))))
    seen = [
        (uid, mid)
        for uid, user_vector in users.items()
        for mid, _ in brute_force.top_movies(user_vector, movies, 9)[:uid]
    ]

    def spy_with_exclusions(queries_df, excluded_df):
        join_input_counts.append(queries_df.count())
        return original(queries_df, excluded_df)

    monkeypatch.setattr(tiles, "_with_exclusions", spy_with_exclusions)
    queries_df = make_vector_df(spark, users, "uid")
    targets_df = make_vector_df(spark, movies)
    excluded_df = make_df(
        spark, [*seen, *seen, (1, None), (None, 1)], "uid bigint, mid int"
    )
    matches_df = tiles.top_matches(
        queries_df, targets_df, MatchRule(0.0, 3), excluded_df, 10
    )

    expected = [
        (uid, brute_force.top_movies(user_vector, movies, uid + 3)[uid:])
        for uid, user_vector in users.items()
    ]
    assert sum(join_input_counts) == n_copies * len(users)
    assert_same_rows(matches_df.select("uid", "recs"), expected)

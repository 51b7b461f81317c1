"""Tests that large tile grids limit the number and size of vector copies on disk without changing results."""

import numpy as np
import pytest

from reelrank.kernels.products import MatchRule
from reelrank.operators import tiles
from tests import brute_force
from tests.support import assert_same_rows, make_df, make_vector_df


@pytest.mark.parametrize(
    "dtype, sent_as", [("float32", "array<float>"), ("float64", "array<double>")]
)
def test_each_wave_shuffles_subset_of_replicated_rows_in_narrowest_lossless_type(
    spark, monkeypatch, dtype, sent_as
):
    rng = np.random.default_rng(8)
    wave_stats = []
    original = tiles.apply_per_tile
    users = dict(enumerate(rng.normal(size=(90, 4)).astype("float32").astype(float)))
    movies = dict(enumerate(rng.normal(size=(120, 4)).astype(dtype).astype(float)))
    seen = {
        uid: brute_force.top_movies(user_vector, movies, 1)[0][0]
        for uid, user_vector in users.items()
    }

    def record_wave_stats(df, *args):
        wave_stats.append((df.count(), dict(df.dtypes)["features"]))
        return original(df, *args)

    monkeypatch.setattr(tiles, "apply_per_tile", record_wave_stats)
    monkeypatch.setattr(tiles, "WAVE_BYTES", 0)
    queries_df = make_vector_df(spark, users, "uid")
    targets_df = make_vector_df(spark, movies)
    excluded_df = make_df(spark, seen.items(), "uid int, mid bigint")
    recs_df = tiles.top_matches(
        queries_df, targets_df, MatchRule(0.0, 5), excluded_df, 30
    )

    expected = [
        (uid, brute_force.top_movies(user_vector, movies, 6)[1:])
        for uid, user_vector in users.items()
    ]
    assert_same_rows(recs_df.select("uid", "recs"), expected, 1e-13)
    row_counts = [n_rows for n_rows, _ in wave_stats]
    assert (
        sum(row_counts) == 4 * len(users) + 3 * len(movies)
        and max(row_counts) < sum(row_counts) / 2
    )
    assert {features_type for _, features_type in wave_stats} == {sent_as}

"""Tests for predictions from factor tables that are too large to broadcast."""

import numpy as np
import pytest

from reelrank import session
from reelrank.operators import factors, skew, tiles
from tests.support import assert_same_rows, make_df, make_vector_df


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "n_rows, n_staged", [(3_000, 0), (40, 1)], ids=["many rows", "few rows"]
)
def test_rows_are_staged_only_when_most_vector_replicas_would_be_unused(
    spark, monkeypatch, how, n_rows, n_staged
):
    rng, staged_dfs = np.random.default_rng(7), []
    users, movies = (dict(enumerate(rng.normal(size=(size, 3)))) for size in (150, 20))
    pairs = [
        (uid if uid % 3 else 0, mid)
        for uid, mid in rng.integers(0, [155, 22], (n_rows, 2)).tolist()
    ]
    pairs += [(None, 1), (1, None)]
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(session, "BYTES_PER_CORE", 0)
    monkeypatch.setattr(factors, "TILE_BYTES", 1_500)
    monkeypatch.setattr(
        factors, "stage", lambda df: staged_dfs.append(df) or session.stage(df)
    )

    model = factors.FactorModel(
        make_vector_df(spark, users, "uid"), make_vector_df(spark, movies)
    )
    expected_scores = {
        (uid, mid): float(users[uid] @ movies[mid]) for uid in users for mid in movies
    }
    expected = [(*pair, expected_scores.get(pair)) for pair in pairs]
    predictions_df = factors.predict(
        model, make_df(spark, pairs, "uid int, mid int"), how
    )
    assert_same_rows(
        predictions_df, [row for row in expected if how == "left" or row[2] is not None]
    )
    assert len(staged_dfs) == n_staged


@pytest.mark.parametrize(
    "how, dtype, sent_as",
    [("left", "float32", "float"), ("inner", "float64", "double")],
)
def test_vectors_are_shuffled_in_batches_using_narrowest_lossless_type(
    spark, monkeypatch, how, dtype, sent_as
):
    rng, lookup_calls = np.random.default_rng(9), []
    users, movies = (
        dict(enumerate(rng.normal(size=(size, 3)).astype(dtype).astype(float)))
        for size in (50, 60)
    )
    pairs = [
        (uid if uid % 3 else 0, mid)
        for uid, mid in rng.integers(0, [55, 62], (200, 2)).tolist()
    ]
    pairs += [(None, 1), (1, None), *pairs[:5]]

    def spy_tile_lookup(df, replicas_df, *args):
        lookup_calls.append((replicas_df.count(), replicas_df.dtypes[1][1]))
        return skew.tile_lookup(df, replicas_df, *args)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 3_000)
    monkeypatch.setattr(factors, "TILE_BYTES", 1_500)
    monkeypatch.setattr(factors, "tile_lookup", spy_tile_lookup)
    monkeypatch.setattr(tiles, "WAVE_BYTES", 0)
    model = factors.FactorModel(
        make_vector_df(spark, users, "uid"), make_vector_df(spark, movies)
    )
    hot_users = list(spark.range(1).select(skew.key_fingerprint(["id"])).first())
    predictions_df = factors.predict(
        model, make_df(spark, pairs, "uid int, mid int"), how, [hot_users, []]
    )

    expected_scores = {
        (uid, mid): float(users[uid] @ movies[mid]) for uid in users for mid in movies
    }
    assert_same_rows(
        predictions_df,
        [
            (*pair, expected_scores.get(pair))
            for pair in pairs
            if how == "left" or pair in expected_scores
        ],
        1e-13,
    )
    replica_counts = [n_rows for n_rows, _ in lookup_calls]
    assert max(replica_counts) < sum(replica_counts) / 3 and {
        vector_type for _, vector_type in lookup_calls
    } == {f"array<{sent_as}>"}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_movie_vector_replication_does_not_grow_with_user_count(
    spark, monkeypatch, how
):
    rng = np.random.default_rng(10)
    replica_counts = []
    users, movies = (dict(enumerate(rng.normal(size=(size, 3)))) for size in (200, 60))
    pairs = [
        (uid if uid % 3 else 0, mid if mid % 4 else 0)
        for uid, mid in rng.integers(0, [205, 62], (1_500, 2))
    ]
    pairs = [(int(uid), int(mid)) for uid, mid in pairs] + [(None, 1), (1, None)]

    def spy_tile_lookup(df, replicas_df, *args):
        replica_counts.append(
            replicas_df.count() if "traits" in replicas_df.columns else 0
        )
        return skew.tile_lookup(df, replicas_df, *args)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(factors, "TILE_BYTES", 1_500)
    monkeypatch.setattr(factors, "tile_lookup", spy_tile_lookup)
    model = factors.FactorModel(
        make_vector_df(spark, users, "uid"), make_vector_df(spark, movies)
    )
    hot_keys = list(spark.range(1).select(skew.key_fingerprint(["id"])).first())
    predictions_df = factors.predict(
        model, make_df(spark, pairs, "uid int, mid int"), how, [hot_keys, hot_keys]
    )

    expected_scores = {
        (uid, mid): float(users[uid] @ movies[mid]) for uid in users for mid in movies
    }
    assert_same_rows(
        predictions_df,
        [
            (*pair, expected_scores.get(pair))
            for pair in pairs
            if how == "left" or pair in expected_scores
        ],
        1e-13,
    )
    assert sum(replica_counts) < len(movies) + session.get_parallelism(spark)

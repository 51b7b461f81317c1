"""Tests for real-time vector scoring: large batches search once per movie and still return exact results per user."""

import math
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from reelrank.kernels.products import MatchRule
from reelrank.operators import tiles
from tests import brute_force
from tests.support import make_df, make_vector_df


def expected_recommendations(
    recent_ratings: list[tuple], seen: set[int], similarities: np.ndarray, n: int
) -> list[tuple]:
    unseen = {
        mid: sim
        for mid, sim in enumerate(similarities[recent_ratings[0][1]])
        if mid not in seen
    }
    scores = {}
    for mid, _ in brute_force.rank_scores(unseen, 0.6, n):
        neighbours = [
            (similarities[mid, rated_mid], rating)
            for _, rated_mid, rating in recent_ratings
            if similarities[mid, rated_mid] > 0.7
        ]
        if neighbours:
            n_liked = sum(rating > 3 for _, rating in neighbours)
            bonus = math.log10(max(n_liked, 1)) - math.log10(
                max(len(neighbours) - n_liked, 1)
            )
            scores[mid] = float(
                np.mean([sim * rating for sim, rating in neighbours]) + bonus
            )
    return brute_force.rank_scores(scores, -math.inf, n)


def test_large_catalog_scan_udf_unpickles_without_reelrank_installed(
    spark, monkeypatch, tmp_path
):
    queries_df = make_vector_df(spark, {1: [1.0, 0.0]}, "uid")
    targets_df = make_vector_df(spark, {1: [1.0, 0.0], 2: [1.0, 1.0]})
    captured_udfs = []
    original = type(targets_df).mapInArrow

    def record_udf(df, func, schema):
        captured_udfs.append(func)
        return original(df, func, schema)

    monkeypatch.setattr(type(targets_df), "mapInArrow", record_udf)
    monkeypatch.setattr(tiles, "TILE_ROWS", 1)
    tiles.top_matches_broadcast_queries(
        queries_df,
        targets_df,
        MatchRule(0.0, 1),
        make_df(spark, [(1, 1)], "uid bigint, mid bigint"),
    )

    (scan_udf,) = captured_udfs
    unpickle_script = "import pickle, sys; sys.modules['reelrank'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(scan_udf),
        cwd=tmp_path,
        check=True,
    )

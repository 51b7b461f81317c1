"""Evaluate recommendations against held-out likes, since a low RMSE does not guarantee good rankings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, expr, lit

from reelrank.functions.lists import take_first_n
from reelrank.operators.changes import compute_net_ratings
from reelrank.operators.realtime import ScoringSettings
from reelrank.operators.skew import (
    broadcast_if_small,
    lookup_join,
    not_matching,
    semi_join,
)
from reelrank.session import stage


def get_held_out_likes(
    events: DataFrame,
    ratings: DataFrame,
    liked_above: float = ScoringSettings.liked_above,
) -> DataFrame:
    """Return ``uid, mid`` pairs with no stored rating whose last complete event scores above ``liked_above``."""
    liked = stage(
        compute_net_ratings(events)
        .filter(col("score") > liked_above)
        .select("uid", "mid")
    )
    already_rated = semi_join(
        ratings.select("uid", "mid"), broadcast_if_small(liked, liked.count())
    )
    return stage(not_matching(liked, already_rated))


def compute_ranking_metrics(
    recs_by_source: Mapping[str, DataFrame], likes: DataFrame, n: int
) -> DataFrame:
    """Compute top-``n`` ranking metrics against ``likes`` for each named ``source`` of ``uid, recs`` rows.

    ``precision``, ``recall`` and ``ndcg`` (Jarvelin and Kekalainen, 2002) are averaged over all ``n_users``
    with at least one like, not just the ``n_served`` who received recommendations.
    """
    labelled_recs = (
        df.select(lit(source).alias("source"), "uid", "recs")
        for source, df in recs_by_source.items()
    )
    exploded_recs = (
        likes.groupBy("uid")
        .agg(expr("count(*) AS n_liked"))
        .withColumn("source", explode(lit(list(recs_by_source))))
        .join(reduce(DataFrame.unionByName, labelled_recs), ["source", "uid"], "left")
        .withColumn("recs", take_first_n("recs", n))
        .selectExpr(
            "source", "uid", "n_liked", "posexplode_outer(recs.mid) AS (place, mid)"
        )
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(n)))
    )
    with_hits = lookup_join(
        exploded_recs, likes.withColumn("hit", lit(1)), ["uid", "mid"], "left"
    ).fillna({"hit": 0})
    n_users = "count_if(place IS NULL OR place = 0)"
    return (
        with_hits.withColumn(
            "best_gain", element_at(ideal_dcgs, expr(f"int(least(n_liked, {n}))"))
        )
        .groupBy("source")
        .agg(
            expr(f"{n_users} AS n_users"),
            expr("count_if(place = 0) AS n_served"),
            expr("sum(hit) AS n_hits"),
            expr(f"sum(hit) / {n} / {n_users} AS precision"),
            expr(f"sum(hit / n_liked) / {n_users} AS recall"),
            expr(f"sum(hit / log2(place + 2) / best_gain) / {n_users} AS ndcg"),
        )
    )

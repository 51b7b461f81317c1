"""Personalized recommendations: weighted hybrid blending and a genre-based cold-start fallback.

Recommendations stay as array columns on the request row, so truncation, blending and fallback need no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.functions.lists import SCORE_DECIMALS, take_first_n
from reelrank.operators.ranking import with_top_recs
from reelrank.operators.skew import lookup_join

# Blend weights for collaborative filtering, content-based and real-time recommendations.
BLEND_WEIGHTS = {"cf": 0.3, "content": 0.3, "stream": 0.4}
GENRE_SEED = 42


def with_seed_movie(requests: DataFrame, last_rated: DataFrame) -> DataFrame:
    """Replace ``mid`` with ``seed``: the requested movie, defaulting to the user's most recently rated one."""
    joined = lookup_join(
        requests, last_rated.selectExpr("uid", "mid AS last_mid"), "uid", "left"
    )
    return joined.withColumn("seed", expr("coalesce(mid, last_mid)")).drop(
        "mid", "last_mid"
    )


def get_last_rated_movies(events: DataFrame) -> DataFrame:
    """Return ``uid, mid`` with the movie from each user's latest complete event."""
    return events.groupBy("uid").agg(expr("max_by(mid, seq) AS mid"))


def hybrid_recs(
    requests: DataFrame,
    cf_recs: DataFrame,
    content_recs: DataFrame,
    stream_recs: DataFrame,
    weights: Mapping[str, float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Add ``recs`` to requests with ``seed, uid, num``: the top ``num`` entries across three weighted sources.

    Inputs are ranked lists: ``cf_recs`` and ``content_recs`` keyed by ``mid``, and ``stream_recs`` by ``uid``.
    Scores are neither normalized nor summed, so a movie can appear once per ``source``.
    """
    joined = with_top_recs(
        requests, cf_recs.withColumnRenamed("mid", "seed"), "seed", "cf"
    )
    joined = with_top_recs(
        joined, content_recs.withColumnRenamed("mid", "seed"), "seed", "content"
    )
    joined = with_top_recs(joined, stream_recs, "uid", "stream")
    weighted_sql = ", ".join(
        _weighted_recs_sql(source, source, weight) for source, weight in weights.items()
    )
    sort_key = f"struct(-round(rec.score, {SCORE_DECIMALS}) AS worse, rec.mid AS mid, rec.source AS source, rec AS rec)"
    blended_sql = (
        f"sort_array(transform(concat({weighted_sql}), rec -> {sort_key})).rec AS recs"
    )
    return joined.selectExpr(*requests.columns, blended_sql).withColumn(
        "recs", take_first_n("recs", "num")
    )


def with_model_recs(requests: DataFrame, user_recs: DataFrame) -> DataFrame:
    """Add ``recs`` to requests with ``uid, num``: the user's top ``num`` recommendations from the factor model."""
    return with_top_recs(requests, user_recs, "uid").withColumn(
        "recs", expr(_weighted_recs_sql("recs", "model"))
    )


def with_cold_start_recs(
    requests: DataFrame,
    genre_recs: DataFrame,
    seed: int = GENRE_SEED,
    output_col: str = "recs",
) -> DataFrame:
    """Add ``genre`` and its top ``num`` movies to requests with ``uid, pref_genres, num``.

    The genre is the first word of one preferred genre, selected deterministically from the user id and
    ``seed``, so a user sees the same list until the seed changes.
    """
    n_genres = "nullif(array_size(pref_genres), 0)"
    genre_index = (
        f"int(pmod(pmod(uid, {n_genres}) + pmod({seed}L, {n_genres}), {n_genres}))"
    )
    genre = expr(f"substring_index(get(pref_genres, {genre_index}), ' ', 1)")
    return with_top_recs(
        requests.withColumn("genre", genre).drop("pref_genres"),
        genre_recs,
        "genre",
        output_col,
    )


def with_cold_start_fallback(
    responses: DataFrame, genre_recs: DataFrame, seed: int = GENRE_SEED
) -> DataFrame:
    """Replace empty ``recs`` with the output of :func:`with_cold_start_recs`. Short lists are not padded."""
    with_fallback = with_cold_start_recs(responses, genre_recs, seed, "fallback")
    recs = expr(f"if(size(recs) > 0, recs, {_weighted_recs_sql('fallback', 'genre')})")
    return with_fallback.withColumn("recs", recs).drop("genre", "fallback")


def _weighted_recs_sql(recs_col: str, source: str, weight: float = 1.0) -> str:
    return f"transform({recs_col}, rec -> struct(rec.mid AS mid, rec.score * {weight}D AS score, '{source}' AS source))"

"""Batch replay of real-time scoring, used to inspect and evaluate the recommendations for each rating event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators import realtime
from reelrank.operators.changes import filter_complete_events
from reelrank.sources.store import Store


def recent_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's 20 most recent ratings as of each rating event, as used for scoring."""
    events = filter_complete_events(
        Store.scratch(spark, data_dir).read(tables.RATING_EVENTS)
    )
    return realtime.get_recent_ratings_as_of(events)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most similar movies that the user had not yet rated as of each rating event."""
    events, ratings, similarity_lists = _load_inputs(spark, data_dir)
    return realtime.find_unseen_candidates(
        events, similarity_lists, realtime.get_first_seen_seq(ratings, events)
    )


def realtime_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time recommendations generated for each rating event."""
    return realtime.replay_events(*_load_inputs(spark, data_dir)).select(
        "seq", "rank", "uid", "mid", "n_matches", "score"
    )


def realtime_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate: how often a user's next rated movie was in their real-time recommendations."""
    events, ratings, similarity_lists = _load_inputs(spark, data_dir)
    return realtime.compute_daily_hit_rate(
        events, realtime.replay_events(events, ratings, similarity_lists)
    )


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    store = Store.scratch(spark, data_dir)
    similarity_lists = realtime.prepare_scoring_lists(
        store.read(tables.MOVIE_NEIGHBOURS)
    )
    return (
        filter_complete_events(store.read(tables.RATING_EVENTS)),
        store.read(tables.RATINGS),
        similarity_lists,
    )

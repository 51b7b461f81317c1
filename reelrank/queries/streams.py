"""Streaming queries. Each replays a table as a stream, processes all available data and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators.ranking import unpack_recs
from reelrank.operators.realtime import ScoringSettings
from reelrank.plans.training import publish_movie_lists
from reelrank.session import create_scratch_path
from reelrank.sources.feeds import replay_as_stream
from reelrank.sources.store import Store
from reelrank.streaming.ratings import (
    PAYLOAD_SCHEMA,
    forward_payloads,
    start_log_stream,
    start_rating_stream,
)
from reelrank.streaming.requests import start_account_stream, start_tag_stream
from reelrank.streaming.runner import TRIGGER_AVAILABLE_NOW


def log_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating payloads extracted from the server log."""
    store = Store.scratch(spark, data_dir)
    output_path = create_scratch_path(spark, "payloads")
    log_lines = replay_as_stream(store.read(tables.SERVER_LOG))
    checkpoint_dir = store.progress_folder("forward_payloads")
    forward_payloads(
        log_lines, checkpoint_dir, {"path": output_path}, interval=TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(output_path)


def parse_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rating events from the server log, parsed into typed columns."""
    return _run_log_stream(spark, data_dir).read(tables.PARSED_EVENTS)


def log_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end on the server log and return each user's final recommendations."""
    return _explode_recommendations(_run_log_stream(spark, data_dir, "lists"))


def realtime_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recommendations after all rating events. An empty list yields one row with rank 0."""
    return _explode_recommendations(_run_event_stream(spark, data_dir, "lists"))


def realtime_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final recommendations using the saved movie vectors instead of precomputed similarity lists."""
    return _explode_recommendations(
        _run_event_stream(spark, data_dir, "lists_from_vectors")
    )


def realtime_restart_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final recommendations after stopping the stream halfway and resuming with new similarity lists."""
    store = Store.scratch(spark, data_dir)
    source_path = create_scratch_path(spark, "feed")
    events = store.read(tables.RATING_EVENTS)
    midpoint_seq = (
        sum(events.selectExpr("nvl(min(seq), 0)", "nvl(max(seq), 0)").first()) // 2
    )

    first_half = replay_as_stream(
        events.filter(f"seq <= {midpoint_seq}L"), source_path, batches=2
    )
    start_rating_stream(
        store, first_half, interval=TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    publish_movie_lists(store)
    second_half = replay_as_stream(
        events.filter(f"seq > {midpoint_seq}L"), source_path, batches=2
    )
    start_rating_stream(
        store,
        second_half,
        interval=TRIGGER_AVAILABLE_NOW,
        scoring=ScoringSettings(rounded=True),
    ).awaitTermination()

    model_expr = f"if(seq <= {midpoint_seq}L, 'old', 'new') AS model"
    return _explode_recommendations(store).selectExpr(
        "uid", "rank", "seq", model_expr, "mid", "score"
    )


def rating_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating journal, with the outcome and log message of each ingested event."""
    return _run_event_stream(spark, data_dir, "journal").read(tables.RATING_JOURNAL)


def recent_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 40 most recent rating events."""
    queues = _run_event_stream(spark, data_dir, "queues").read(tables.RECENT_QUEUES)
    entries = queues.selectExpr("uid", "posexplode(recent) AS (position, entry)")
    return entries.selectExpr("uid", "position + 1 AS pos", "entry.*")


def live_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rating counts, updated incrementally from the rating stream."""
    return _run_event_stream(spark, data_dir, "monthly_counts").read(
        tables.MONTHLY_COUNTS
    )


def live_movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and average, updated incrementally as ratings are upserted."""
    return (
        _run_event_stream(spark, data_dir, "averages")
        .read(tables.AVERAGE_SCORES)
        .drop("total")
    )


def live_genre_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per genre, updated as rating events change the averages."""
    return unpack_recs(
        _run_event_stream(spark, data_dir, "genre_lists").read(tables.GENRE_LISTS),
        score="avg_score",
    )


def account_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account table after applying an ordered stream of sign-ups, genre preferences and deletions."""
    store = Store.scratch(spark, data_dir)
    start_account_stream(
        store, replay_as_stream(store.read(tables.REQUESTS)), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return store.read(tables.USERS)


def tag_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag table after applying an ordered stream of tag inserts and deletes."""
    store = Store.scratch(spark, data_dir)
    start_tag_stream(
        store, replay_as_stream(store.read(tables.REQUESTS)), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return store.read(tables.TAGS)


def _run_event_stream(spark: SparkSession, data_dir: str, *outputs: str) -> Store:
    store = Store.scratch(spark, data_dir)
    start_rating_stream(
        store,
        replay_as_stream(store.read(tables.RATING_EVENTS)),
        outputs,
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    return store


def _run_log_stream(spark: SparkSession, data_dir: str, *outputs: str) -> Store:
    store = Store.scratch(spark, data_dir)
    start_log_stream(
        store,
        replay_as_stream(store.read(tables.SERVER_LOG)),
        outputs,
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    return store


def _explode_recommendations(store: Store) -> DataFrame:
    entries = store.read(tables.STREAM_LISTS).selectExpr(
        "uid", "seq", "posexplode_outer(recs) AS (position, rec)"
    )
    return entries.selectExpr(
        "uid", "coalesce(position + 1, 0) AS rank", "seq", "rec.mid", "rec.score"
    )

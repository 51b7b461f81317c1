"""Queries that build and search the document corpus and its term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators import approximate, terms
from reelrank.operators.lookups import filter_by_kind
from reelrank.operators.ranking import unpack_recs
from reelrank.plans import loading, maintenance, publishing
from reelrank.plans.serving import Site, serve_requests
from reelrank.sources.feeds import replay_as_stream
from reelrank.sources.store import Store
from reelrank.streaming.requests import start_catalog_stream
from reelrank.streaming.runner import TRIGGER_AVAILABLE_NOW

HIT_COLUMNS = ["query", "rank", "mid", "score", "name", "avg_score"]


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the search corpus: every movie with its distinct tags."""
    store = Store.scratch(spark, data_dir)
    publishing.publish_search_documents(store)
    return store.read(tables.SEARCH_DOCUMENTS)


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the term statistics for the catalog and its tags."""
    store = Store.scratch(spark, data_dir)
    publishing.publish_term_stats(store)
    return store.read(tables.TERM_STATS)


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new tags and movie deletions to the stored term statistics and return the terms that changed."""
    store = Store.scratch(spark, data_dir)
    publishing.publish_term_stats(store)
    previous_stats = store.read(tables.TERM_STATS)
    maintenance.refresh_search_index(store, store.read(tables.REQUESTS))
    return terms.diff_term_stats(previous_stats, store.read(tables.TERM_STATS))


def search_follows_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all searches after updating the index from a catalog delivery and streamed tag changes and deletions."""
    store = Store.scratch(spark, data_dir)
    requests = store.read(tables.REQUESTS)
    publishing.publish_index(store)
    loading.merge_catalog_delivery(store, store.read(tables.DUMP_LINES))
    start_catalog_stream(
        store, replay_as_stream(requests), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return serve_requests(
        store, filter_by_kind(requests, "search", "genres", "like"), averages=False
    ).drop("shelf")


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 title and synopsis matches for each distinct search query."""
    site = Site.over(spark, data_dir)
    return site.text_search(site.requests("search")).select(HIT_COLUMNS)


def fuzzy_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 movies for each distinct genre query, using fuzzy matching to tolerate typos."""
    site = Site.over(spark, data_dir)
    return site.genre_search(site.requests("genres")).select(HIT_COLUMNS)


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose text, cast and tags are most similar to each request's seed movie."""
    site = Site.over(spark, data_dir)
    return site.more_like_this(site.requests("like")).select(
        "seq", "rank", "seed", "mid", "score"
    )


def approx_text_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six approximate nearest neighbours by text similarity for each catalog movie."""
    neighbours = approximate.find_approx_text_neighbours(
        Site.over(spark, data_dir).documents
    )
    return unpack_recs(neighbours.withColumnRenamed("mid", "seed")).select(
        "seed", "mid", "rank", "score"
    )

"""Batch updates to the stored tables. Each query applies its changes and returns the result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelrank import tables
from reelrank.plans import maintenance
from reelrank.sources.store import Store


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating events by user and movie and return the updated ratings table."""
    store = Store.scratch(spark, data_dir)
    return maintenance.upsert_ratings(store, store.read(tables.RATING_EVENTS))


def compact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings table to one row per user and movie and return it."""
    return maintenance.compact_ratings(Store.scratch(spark, data_dir))


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the registration requests and return the updated users table."""
    store = Store.scratch(spark, data_dir)
    maintenance.register_users(store, store.read(tables.REQUESTS))
    return store.read(tables.USERS)


def add_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the genre preference requests and return the updated users table."""
    store = Store.scratch(spark, data_dir)
    maintenance.add_preferences(store, store.read(tables.REQUESTS))
    return store.read(tables.USERS)


def tag_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the submitted tags and return each search document's tags with the number ``added``."""
    store = Store.scratch(spark, data_dir)
    accepted_tags = maintenance.take_in_tags(store, store.read(tables.REQUESTS))
    added_counts = accepted_tags.groupBy("mid").agg(expr("count(*) AS added"))
    documents = store.read(tables.SEARCH_DOCUMENTS).join(added_counts, "mid", "left")
    return documents.selectExpr("mid", "tags", "coalesce(added, 0) AS added")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and return the remaining rows of the movies, ratings, tags and users tables."""
    store = Store.scratch(spark, data_dir)
    maintenance.apply_removals(store, store.read(tables.REQUESTS))
    target_tables = [table for table, _ in maintenance.REMOVALS.values()]
    table_dfs = (
        store.read(table).withColumn("table_name", lit(table.name))
        for table in target_tables
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    return combined.select("table_name", "username", "uid", "mid", "tag", "score", "ts")

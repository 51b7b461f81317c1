"""Page and lookup queries that serve all pending requests in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import tables
from reelrank.operators import catalog, lookups
from reelrank.operators.catalog import MOVIE_TEXT_COLUMNS
from reelrank.plans.serving import Site


def new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 "newest" movies in the site's order, which sorts release dates as strings."""
    return (
        Site.over(spark, data_dir)
        .new_movies()
        .selectExpr("rank", "mid", *MOVIE_TEXT_COLUMNS, "avg_score")
    )


def new_movies_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent movies by parsed release date."""
    site = Site.over(spark, data_dir)
    latest = site.with_averages(catalog.get_latest_releases(site.movies))
    return latest.select("rank", "mid", "name", "issue", "released", "avg_score")


def movie_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details and average score for each movie lookup. ``found`` is false if there is no match."""
    site = Site.over(spark, data_dir)
    responses = catalog.lookup_movie_info(
        site.requests("info").select("seq", "mid"), site.movies, site.averages
    )
    return responses.selectExpr("seq", "mid", "found", *MOVIE_TEXT_COLUMNS, "avg_score")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of each requested movie from the stored neighbour lists."""
    site = Site.over(spark, data_dir)
    responses = site.similar_movies(site.requests("same"))
    return responses.select(
        "seq", "rank", "seed", "mid", "rec_score", "name", "avg_score"
    )


def genre_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies for each genre request."""
    site = Site.over(spark, data_dir)
    return site.genre_recs(site.requests("top")).select(
        "seq", "rank", "genre", "mid", "score"
    )


def my_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies rated by each requesting user, with that user's score."""
    site = Site.over(spark, data_dir)
    accounts = lookups.get_requesting_users(site.requests("myrate"), site.users)
    rated_movies = lookups.find_user_rated_movies(
        accounts, site.store.read(tables.RATINGS), site.movies
    )
    return rated_movies.select("username", "mid", "uid", "name", "genres", "score")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each requesting user's scores in ten half-star buckets."""
    site = Site.over(spark, data_dir)
    accounts = lookups.get_requesting_users(site.requests("stat"), site.users)
    return lookups.compute_rating_histogram(accounts, site.store.read(tables.RATINGS))


def movie_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tags of each requested movie."""
    site = Site.over(spark, data_dir)
    return lookups.movie_tags(site.requests("tag"), site.store.read(tables.TAGS))


def user_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that each requesting user added to the requested movie."""
    site = Site.over(spark, data_dir)
    requests = lookups.with_account(site.requests("mytag"), site.users)
    return lookups.find_user_movie_tags(requests, site.store.read(tables.TAGS))


def find_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored score and timestamp for each rating lookup. ``found`` is false if there is no match."""
    site = Site.over(spark, data_dir)
    return lookups.find_ratings(
        site.requests("rating"), site.store.read(tables.RATINGS)
    )


def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one account for each lookup by username or ID. ``found`` is false if there is no match."""
    site = Site.over(spark, data_dir)
    return lookups.find_users(site.requests("user"), site.users)


def movie_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score, tag counts, viewer's own score and six similar movies for each movie page view."""
    site = Site.over(spark, data_dir)
    page_views = lookups.with_account(
        site.requests("info"), site.users, how="left"
    ).select("seq", "mid", "uid")
    ratings = site.store.read(tables.RATINGS)
    tags = site.store.read(tables.TAGS)
    return lookups.build_movie_pages(
        page_views,
        site.movies,
        site.averages,
        ratings,
        tags,
        site.neighbours(site.requests("info")),
    )

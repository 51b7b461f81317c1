"""The site's point lookups, executed in bulk over a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelrank.functions.lists import take_first_n, coalesce_to_empty
from reelrank.operators.catalog import with_movie_details
from reelrank.operators.ranking import unpack_recs
from reelrank.operators.skew import lookup_join, matching

SHELF_LENGTH = 6


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests of the given kinds."""
    return requests.filter(col("kind").isin(*kinds))


def with_account(
    requests: DataFrame, users: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the account's ``uid`` and any extra ``columns``, joining on an exact ``username`` match."""
    return lookup_join(
        requests.drop("uid"), users.select("username", "uid", *columns), "username", how
    )


def get_requesting_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the accounts whose ``username`` appears in at least one request."""
    return matching(users, requests.select("username"))


def find_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``seq, found`` and the account for each request, looked up by ``username`` or, if that is null, ``uid``.

    Ids can collide. A lookup by id returns the oldest matching account, breaking ties by username.
    """
    uid_owners = users.groupBy("uid").agg(
        expr("min(struct(ts, username)).username AS owner")
    )
    resolved = lookup_join(requests, uid_owners, "uid", "left").selectExpr(
        "seq", "coalesce(username, owner) AS wanted"
    )
    accounts = lookup_join(
        resolved, users.withColumn("wanted", col("username")), "wanted", "left"
    )
    return accounts.selectExpr("seq", "username IS NOT NULL AS found", *users.columns)


def get_first_ratings(ratings: DataFrame) -> DataFrame:
    """Return the earliest rating per user and movie, breaking ties by lowest score."""
    first_ratings = ratings.groupBy("uid", "mid").agg(
        expr("min(struct(ts, score)) AS first")
    )
    return first_ratings.select("uid", "mid", "first.score", "first.ts")


def get_latest_scores(ratings: DataFrame) -> DataFrame:
    """Return the latest ``score`` per ``uid, mid``, breaking ties by highest score. This is what the user sees."""
    return ratings.groupBy("uid", "mid").agg(
        expr("max(struct(ts, score)).score AS score")
    )


def find_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Look up the stored rating for each request, returning ``seq, uid, mid, found, score, ts``."""
    request_keys = requests.select("seq", "uid", "mid")
    stored_ratings = get_first_ratings(
        matching(ratings, request_keys.select("uid", "mid"))
    )
    joined = lookup_join(request_keys, stored_ratings, ["uid", "mid"], "left")
    return joined.selectExpr(
        "seq", "uid", "mid", "ts IS NOT NULL AS found", "score", "ts"
    )


def movie_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all tag rows for the requested movies, including duplicates."""
    return matching(tags, requests.select("mid"))


def find_user_movie_tags(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tag rows for the requested ``uid, mid`` pairs."""
    return matching(tags, requests.select("uid", "mid"))


def find_user_rated_movies(
    accounts: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each catalog movie an account has rated, with ``username, uid`` and the user's latest ``score``."""
    user_scores = get_latest_scores(matching(ratings, accounts.select("uid")))
    return lookup_join(user_scores, movies, "mid").join(
        accounts.select("username", "uid"), "uid"
    )


def compute_rating_histogram(
    accounts: DataFrame, ratings: DataFrame, n_buckets: int = 10, step: float = 0.5
) -> DataFrame:
    """Count each account's scores in ``n_buckets`` buckets, returning ``username, bucket, uid, n``.

    Bucket 0 holds the scores nearest to ``step``, bucket 1 those nearest to ``2 * step``, and so on.
    Out-of-range scores are ignored.
    """
    counts = (
        matching(ratings, accounts.select("uid"))
        .selectExpr("uid", f"score / {step}D + 0.5D AS steps")
        .filter(f"steps >= 1 AND steps < {n_buckets + 1}")
        .groupBy("uid", expr("try_cast(floor(steps - 1) AS INT)").alias("bucket"))
        .agg(expr("count(*) AS n"))
    )
    all_buckets = accounts.selectExpr(
        "username", "uid", f"explode(sequence(0, {n_buckets - 1})) AS bucket"
    )
    histogram = lookup_join(all_buckets, counts, ["uid", "bucket"], "left")
    return histogram.selectExpr("username", "bucket", "uid", "coalesce(n, 0) AS n")


def build_movie_pages(
    views: DataFrame,
    movies: DataFrame,
    averages: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    neighbours: DataFrame,
    n: int = SHELF_LENGTH,
) -> DataFrame:
    """Build the page data for each view (``seq, mid, uid``) of a catalog movie.

    ``uid`` is null for anonymous viewers. ``neighbours`` holds lists of similar movies, sorted best first.
    """
    viewed_pairs = views.select("uid", "mid")
    user_scores = get_latest_scores(matching(ratings, viewed_pairs)).withColumnRenamed(
        "score", "my_score"
    )
    user_tag_counts = (
        matching(tags, viewed_pairs)
        .groupBy("uid", "mid")
        .agg(expr("count(*) AS n_my_tags"))
    )
    movie_tag_counts = tags.groupBy("mid").agg(expr("count(*) AS n_tags"))
    top_neighbours = unpack_recs(
        neighbours.withColumn("recs", take_first_n("recs", n)), mid="other"
    )
    neighbour_lists = (
        lookup_join(
            top_neighbours, movies.selectExpr("mid AS other"), "other", "left_semi"
        )
        .groupBy("mid")
        .agg(expr("sort_array(collect_list(struct(rank, other))).other AS neighbours"))
    )
    per_movie = (
        movies.select("mid", "name")
        .join(movie_tag_counts, "mid", "left")
        .join(neighbour_lists, "mid", "left")
    )
    per_pair = user_scores.join(user_tag_counts, ["uid", "mid"], "full")
    pages = lookup_join(
        with_movie_details(views, per_movie, averages), per_pair, ["uid", "mid"], "left"
    )
    return pages.withColumn("neighbours", coalesce_to_empty("neighbours")).selectExpr(
        "seq",
        "mid",
        "name",
        "avg_score",
        "my_score",
        "coalesce(n_tags, 0) AS n_tags",
        "coalesce(n_my_tags, 0) AS n_my_tags",
        "neighbours",
    )

"""Movie catalog transformations: search documents, movie details for serving and new releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc_nulls_last, expr

from reelrank.functions.dates import release_date
from reelrank.operators.ranking import first_n_overall, unpack_recs
from reelrank.operators.skew import lookup_join
from reelrank.operators.statistics import PAGE_LENGTH

# Text columns: title, synopsis, running time, release date, filming year, language and three pipe-delimited lists.
MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "directors",
)


def get_searchable_tags(tags: DataFrame) -> DataFrame:
    """Return ``mid, tag, seq``: loaded tags deduplicated per movie by exact match, plus all tags with a ``seq``."""
    seq_expr = "seq" if "seq" in tags.columns else "bigint(NULL) AS seq"
    return tags.selectExpr("mid", "tag", seq_expr).filter("tag IS NOT NULL").distinct()


def aggregate_movie_tags(tags: DataFrame) -> DataFrame:
    """Return ``mid, tags``, pipe-delimited: loaded tags in code-point order, then submitted tags in ``seq`` order.

    Tags are deduplicated before they are collected, so a task's memory use is bounded by the size of its output.
    """
    tags_agg = expr(
        "array_join(sort_array(collect_list(struct(seq, tag))).tag, '|') AS tags"
    )
    return get_searchable_tags(tags).groupBy("mid").agg(tags_agg)


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the search documents: every movie with its concatenated ``tags``, or null if it has none."""
    return movies.join(aggregate_movie_tags(tags), "mid", "left")


def movies_with_score(movies: DataFrame, avg_scores: DataFrame) -> DataFrame:
    """Add ``avg_score`` to every movie, defaulting to 0 for unrated movies."""
    scored = movies.join(avg_scores.select("mid", "avg_score"), "mid", "left")
    return scored.withColumn("avg_score", expr("coalesce(avg_score, 0D)"))


def with_movie_details(
    df: DataFrame, movies: DataFrame, avg_scores: DataFrame
) -> DataFrame:
    """Add the columns of ``movies`` and ``avg_score``, dropping rows whose movie is not in the catalog."""
    return lookup_join(df, movies_with_score(movies, avg_scores), "mid")


def hydrate_recs(
    rec_lists: DataFrame, movies: DataFrame, avg_scores: DataFrame
) -> DataFrame:
    """Explode the ``recs`` arrays into rows with ``rank, mid, rec_score, name, avg_score`` for serving.

    Duplicate movies keep their best rank and unknown movies are dropped. Ranks are not renumbered.
    """
    exploded = unpack_recs(
        rec_lists.withColumn("listed", expr("recs.mid")), score="rec_score"
    )
    deduplicated = exploded.filter("array_position(listed, mid) = rank").drop("listed")
    return with_movie_details(deduplicated, movies.select("mid", "name"), avg_scores)


def lookup_movie_info(
    requests: DataFrame, movies: DataFrame, avg_scores: DataFrame
) -> DataFrame:
    """Left-join requests to movie details and average scores. ``found`` flags whether ``mid`` is in the catalog."""
    joined = lookup_join(requests, movies_with_score(movies, avg_scores), "mid", "left")
    return joined.withColumn("found", expr("avg_score IS NOT NULL"))


def new_movies(movies: DataFrame, n: int = PAGE_LENGTH) -> DataFrame:
    """Return the first ``n`` movies by release date string, in descending lexicographic order to match the site."""
    return first_n_overall(movies, [desc_nulls_last("issue"), asc("mid")], n)


def get_latest_releases(movies: DataFrame, n: int = PAGE_LENGTH) -> DataFrame:
    """Return the ``n`` latest movies by the parsed date ``released``. Unparseable dates sort last."""
    with_release_date = movies.withColumn("released", release_date("issue"))
    return first_n_overall(
        with_release_date, [desc_nulls_last("released"), asc("mid")], n
    )

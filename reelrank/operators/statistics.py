"""Popularity statistics: counts, averages and genre rankings. Repeat ratings are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, asc, desc, explode, expr, lit

from reelrank.functions.dates import yearmonth
from reelrank.operators.ranking import first_n_overall, pack_recs, top_n
from reelrank.operators.skew import find_hot_keys, lookup_join
from reelrank.session import materialize

GENRE_LIST_LENGTH = 10
PAGE_LENGTH = 100
MAX_INLINE_LABELS = 200


def with_rating_month(ratings: DataFrame) -> DataFrame:
    """Add each rating's UTC month as ``yearmonth``."""
    return ratings.withColumn("yearmonth", yearmonth("ts"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``mid, n``: the number of ratings per movie."""
    return ratings.groupBy("mid").agg(expr("count(*) AS n"))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Return ``mid, n, avg_score``: each movie's unweighted mean score, with no minimum rating count."""
    return ratings.groupBy("mid").agg(
        expr("count(*) AS n"), expr("avg(score) AS avg_score")
    )


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``yearmonth, mid, n, total``: the count and sum of each movie's scores per month."""
    by_month = with_rating_month(ratings).groupBy("yearmonth", "mid")
    return by_month.agg(expr("count(*) AS n"), expr("sum(score) AS total"))


def monthly_count_deltas(rating_changes: DataFrame) -> DataFrame:
    """Return ``yearmonth, mid, n``: net changes in monthly counts as ratings move from ``old_ts``, if any, to ``ts``."""
    deltas = rating_changes.filter("NOT old_ts <=> ts").selectExpr(
        "mid", "stack(2, ts, 1L, old_ts, -1L) AS (ts, n)"
    )
    return (
        with_rating_month(deltas.filter("ts IS NOT NULL"))
        .groupBy("yearmonth", "mid")
        .agg(expr("sum(n) AS n"))
    )


def combine_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial counts and sums into ``mid, n, total, avg_score`` without rescanning the ratings."""
    combined = partial_totals.groupBy("mid").agg(
        expr("sum(n) AS n"), expr("sum(total) AS total")
    )
    return combined.withColumn("avg_score", expr("total / n"))


def explode_genres(
    movies: DataFrame, labels: DataFrame, max_inline_labels: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Return one row per movie and ``genre`` label contained in its ``genres`` string, ignoring case.

    Substring matching lets the label "Science" match "Science fiction". A small label table is
    inlined in the plan as a literal. A large one is joined on the label prefix.
    """
    labels = labels.select("genre").dropna()
    movies_with_text = movies.withColumn("text", expr("lower(genres)"))
    first_labels = [row.genre for row in labels.take(max_inline_labels + 1)]
    if len(first_labels) <= max_inline_labels:
        candidates = movies_with_text.withColumn(
            "genre", explode(lit(sorted(set(first_labels))).cast("array<string>"))
        )
    else:
        prefix_length = labels.selectExpr("min(length(lower(genre)))").first()[0]
        ngrams_sql = f"transform(sequence(1, length(text) + 1), start -> substr(text, start, {prefix_length}))"
        candidates = lookup_join(
            movies_with_text.withColumn(
                "opening", expr(f"explode(array_distinct({ngrams_sql}))")
            ),
            labels.distinct().withColumn(
                "opening", expr(f"left(lower(genre), {prefix_length})")
            ),
            "opening",
        )
    return candidates.filter("contains(text, lower(genre))").select(
        "genre", *movies.columns
    )


def rated_movies(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Inner join ``movies`` to ``averages``, keeping only movies that have ratings."""
    return movies.join(averages, "mid")


def genre_top_movies(
    movies: DataFrame,
    averages: DataFrame,
    labels: DataFrame,
    n: int = GENRE_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` rated movies per genre by average score, with their ``rank``."""
    return top_n(
        explode_genres(rated_movies(movies, averages), labels),
        ["genre"],
        n,
        "avg_score",
    )


def genre_lists(
    movies: DataFrame,
    averages: DataFrame,
    labels: DataFrame,
    n: int = GENRE_LIST_LENGTH,
) -> DataFrame:
    """Return ``genre, recs``: each genre's top ``n`` movies as one array."""
    return top_movies_per_genre(
        explode_genres(movies.select("mid", "genres"), labels), averages, n
    )


def top_movies_per_genre(
    movie_genres: DataFrame, averages: DataFrame, n: int = GENRE_LIST_LENGTH
) -> DataFrame:
    """Like :func:`genre_lists`, but for precomputed ``genre, mid`` pairs."""
    return pack_recs(
        top_n(rated_movies(movie_genres, averages), ["genre"], n, "avg_score"),
        ["genre"],
        "avg_score",
    )


def most_rated_movies(counts: DataFrame, n: int = PAGE_LENGTH) -> DataFrame:
    """Return the ``n`` movies with the most ratings of all time, with their ``rank``."""
    return first_n_overall(counts, [desc("n"), asc("mid")], n)


def hot_movies(monthly_counts: DataFrame, n: int = PAGE_LENGTH) -> DataFrame:
    """Return ``rank, mid, yearmonth, n``: the top ``n`` monthly counts, ordered by latest month, then most ratings.

    Movies that appear for several months are then deduplicated, keeping their best rank.
    """
    ranked = first_n_overall(
        monthly_counts, [desc("yearmonth"), desc("n"), asc("mid")], n
    )
    best_per_movie = ranked.groupBy("mid").agg(
        expr("min(struct(rank, yearmonth, n)) AS best")
    )
    return best_per_movie.select("best.rank", "mid", "best.yearmonth", "best.n")


def rating_matrix_profile(ratings: DataFrame) -> DataFrame:
    """Profile the user-movie matrix in one row: distinct ids, cell count, density and maximum rows per key."""
    pair_counts = ratings.groupBy("uid", "mid").agg(expr("count(*) AS n"))
    counts_per_id = (
        pair_counts.selectExpr(
            "inline(array(struct(true AS is_user, uid AS id), struct(false AS is_user, mid AS id)))",
            "n",
        )
        .groupBy("is_user", "id")
        .agg(expr("sum(n) AS n"), expr("count(*) AS partners"))
    )
    totals = counts_per_id.selectExpr(
        "coalesce(sum(n) FILTER (WHERE is_user), 0) AS n_rows",
        "count_if(is_user) AS n_users",
        "count_if(NOT is_user) AS n_movies",
        "coalesce(sum(partners) FILTER (WHERE is_user), 0) AS n_pairs",
        "coalesce(max(n) FILTER (WHERE is_user), 0) AS max_user_rows",
        "coalesce(max(n) FILTER (WHERE NOT is_user), 0) AS max_movie_rows",
    )
    return totals.selectExpr(
        "n_rows",
        "n_users",
        "n_movies",
        "n_pairs",
        "n_users * n_movies AS n_cells",
        "try_divide(n_pairs, n_users * n_movies) AS density",
        "max_user_rows",
        "max_movie_rows",
    )


def genre_audience(
    ratings: DataFrame, movies: DataFrame, labels: DataFrame, rsd: float = 0.0125
) -> DataFrame:
    """Count ratings and approximate distinct users per ``genre`` and ``yearmonth``, where month 0 means all time.

    Users are counted with HyperLogLog++ at relative standard deviation ``rsd``. Each task shuffles one
    fixed-size sketch per group, and the estimate depends only on the set of users.
    """
    movie_genres = explode_genres(movies.select("mid", "genres"), labels)
    movie_labels = materialize(
        movie_genres.groupBy("mid").agg(expr("collect_list(genre) AS labels"))
    )
    return (
        lookup_join(
            with_rating_month(ratings),
            movie_labels,
            "mid",
            hot=find_hot_keys(ratings, "mid"),
        )
        .selectExpr("uid", "yearmonth", "explode(labels) AS genre")
        .selectExpr("uid", "genre", "explode(array(yearmonth, 0)) AS yearmonth")
        .groupBy("genre", "yearmonth")
        .agg(
            expr("count(*) AS n_ratings"),
            approx_count_distinct("uid", rsd).alias("n_users"),
        )
    )

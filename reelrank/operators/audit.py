"""Data quality checks for duplicate keys, invalid values and rows orphaned by non-cascading deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.functions.text import trimmed_sql
from reelrank.session import stage

VALID_SCORES_SQL = ", ".join(f"{half_stars / 2}D" for half_stars in range(1, 11))


def build_integrity_report(
    ratings: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    neighbours: DataFrame,
) -> DataFrame:
    """Return ``finding, n``: the number of rows that fail each of nine integrity checks, or 0 if none do.

    Ratings are scanned once. Rows are pre-aggregated by key before any join, so hot keys cannot cause join
    skew.
    """

    def count_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(expr("count(*) AS n"))

    def count_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
        return count_by(df, key).join(parents, key, "left_anti")

    invalid_score_count = expr(
        f"count_if(score NOT IN ({VALID_SCORES_SQL})) AS off_scale"
    )
    per_pair = ratings.groupBy("uid", "mid").agg(
        expr("count(*) AS n"), invalid_score_count
    )
    per_id = stage(
        per_pair.selectExpr(
            "stack(2, true, uid, false, mid) AS (is_user, id)", "n", "off_scale"
        )
        .groupBy("is_user", "id")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n - 1) AS repeats"),
            expr("sum(off_scale) AS off_scale"),
        )
    )
    per_user = per_id.filter("is_user").withColumnRenamed("id", "uid")
    per_movie = per_id.filter("NOT is_user").withColumnRenamed("id", "mid")

    movie_ids = movies.select("mid")
    accounts_per_uid = count_by(users, "uid")
    findings = {
        "rating_unknown_movie": per_movie.join(movie_ids, "mid", "left_anti"),
        "rating_unknown_user": per_user.join(accounts_per_uid, "uid", "left_anti"),
        "rating_repeated_pair": per_movie.selectExpr("repeats AS n"),
        "rating_off_scale": per_movie.selectExpr("off_scale AS n"),
        "tag_unknown_movie": count_orphans(tags, movie_ids, "mid"),
        "tag_unknown_user": count_orphans(tags, accounts_per_uid, "uid"),
        "tag_blank": count_by(tags.filter(f"tag IS NULL OR {trimmed_sql('tag')} = ''")),
        "account_shared_uid": accounts_per_uid.filter("n > 1"),
        "neighbour_unknown_movie": count_orphans(
            neighbours.selectExpr("explode(recs.mid) AS mid"), movie_ids, "mid"
        ),
    }
    totals = (
        df.selectExpr(f"'{name}' AS finding", "coalesce(sum(n), 0) AS n")
        for name, df in findings.items()
    )
    return reduce(DataFrame.unionByName, totals)

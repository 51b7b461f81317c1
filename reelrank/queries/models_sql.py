"""DuckDB reference SQL for factor model recommendations and evaluation metrics."""

from reelrank.queries.shared_sql import (
    VALID_EVENTS_CTE,
    USER_TOP_MOVIES_CTE,
    YEARMONTH,
    rank_by,
    build_query,
)

ERRORS_CTE = """
errors AS (
    SELECT ratings.*, CASE WHEN u.uid IS NOT NULL AND m.mid IS NOT NULL
                           THEN list_dot_product(u.features, m.features) END AS prediction, score - prediction AS err
    FROM ratings LEFT JOIN user_factors u ON u.uid = ratings.uid LEFT JOIN movie_factors m ON m.mid = ratings.mid)"""

FACTOR_USER_RECS = build_query(
    "SELECT uid, rank, mid, score FROM user_tops", USER_TOP_MOVIES_CTE
)

FACTOR_UNSEEN_RECS = build_query(
    f"""SELECT uid, {rank_by("round(score, 6) DESC, mid", "uid")}, mid, score
        FROM predictions SEMI JOIN movies USING (mid) ANTI JOIN ratings USING (uid, mid)
        WHERE round(score, 6) > 0 QUALIFY rank <= 20""",
    USER_TOP_MOVIES_CTE,
)

FACTOR_PREDICTION_ERRORS = build_query(
    "SELECT * FROM errors WHERE prediction IS NOT NULL", ERRORS_CTE
)

FACTOR_RMSE = build_query(
    f"""SELECT coalesce(period, 0) AS yearmonth, count(*) AS n_rows, count(err) AS n_scored,
               sqrt(avg(err * err)) AS rmse
        FROM (SELECT {YEARMONTH} AS period, err FROM errors) GROUP BY ROLLUP (period)""",
    ERRORS_CTE,
)

LIST_ACCURACY = build_query(
    """SELECT source, count(*) AS n_users, count(*) FILTER (served) AS n_served, CAST(sum(hits) AS BIGINT) AS n_hits,
              avg(hits / 20) AS precision, avg(hits / n_liked) AS recall,
              avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_liked, 20))])) AS ndcg
       FROM per_user GROUP BY source""",
    VALID_EVENTS_CTE,
    USER_TOP_MOVIES_CTE,
    f"""
likes AS (
    SELECT uid, mid, true AS hit FROM events ANTI JOIN ratings USING (uid, mid)
    GROUP BY uid, mid HAVING arg_max(score, seq) > 3),
audience AS (SELECT uid, count(*) AS n_liked FROM likes GROUP BY uid),
most_rated AS (SELECT mid, {rank_by("count(*) DESC, mid")} FROM ratings GROUP BY mid QUALIFY rank <= 20),
entries AS (
    SELECT 'model' AS source, uid, rank, mid FROM user_tops
    UNION ALL SELECT 'model_unseen', uid, rank, mid FROM ({FACTOR_UNSEEN_RECS})
    UNION ALL SELECT 'most_rated', uid, rank, mid FROM audience, most_rated),
per_user AS (
    SELECT source, uid, n_liked, count(rank) > 0 AS served, count(hit) AS hits,
           sum(CASE WHEN hit THEN 1 / log2(rank + 1) ELSE 0 END) AS gain
    FROM (SELECT *, unnest(['model', 'model_unseen', 'most_rated']) AS source FROM audience)
    LEFT JOIN entries USING (source, uid) LEFT JOIN likes USING (uid, mid)
    GROUP BY source, uid, n_liked)""",
)

"""DuckDB reference SQL for the rating statistics queries."""

from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    SIMILARITY_EDGES_CTE,
    VALID_EVENTS_CTE,
    FINAL_CATALOG,
    GENRE_TOP_MOVIES_CTE,
    MERGED_RATINGS_CTE,
    MOVIE_TEXT_COLUMNS_SQL,
    YEARMONTH,
    with_table_overrides,
    rank_by,
    build_query,
    trim_sql,
)
from reelrank.queries.streams_sql import PARSE_RATING_STREAM

MONTHLY_COUNTS_CTE = f"""
monthly AS (SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n FROM ratings GROUP BY ALL)"""

GENRE_TOP_MOVIES = build_query(
    "SELECT genre, rank, mid, name, n, avg_score FROM genre_tops",
    AVERAGES_CTE,
    GENRE_TOP_MOVIES_CTE,
)

GENRE_MEMBERS = build_query(
    "SELECT genre, mid, avg_score FROM members", AVERAGES_CTE, GENRE_TOP_MOVIES_CTE
)

STATISTICS_TABLES = build_query(
    """SELECT 'genre_top' AS stat, genre AS grp, mid, rank, CAST(NULL AS BIGINT) AS n, avg_score FROM genre_tops
       UNION ALL SELECT 'count', 'all', mid, NULL, n, NULL FROM averages
       UNION ALL SELECT 'average', 'all', mid, NULL, NULL, avg_score FROM averages
       UNION ALL SELECT 'monthly', CAST(yearmonth AS VARCHAR), mid, NULL, n, NULL FROM monthly""",
    AVERAGES_CTE,
    GENRE_TOP_MOVIES_CTE,
    MONTHLY_COUNTS_CTE,
)

_EXCLUDE_REMOVED_RATINGS = (
    "ANTI JOIN (FROM requests WHERE kind = 'remove_rating') USING (uid, mid)"
)

STATISTICS_FOLLOW_STORE = with_table_overrides(
    STATISTICS_TABLES,
    movies=FINAL_CATALOG,
    ratings=with_table_overrides(
        build_query(
            "SELECT uid, mid, score, ts FROM merged",
            VALID_EVENTS_CTE,
            MERGED_RATINGS_CTE,
        ),
        ratings=f"FROM ratings {_EXCLUDE_REMOVED_RATINGS}",
        rating_events=f"""SELECT row_number() OVER (ORDER BY feed, seq) AS seq, uid, mid, score, ts FROM (
            SELECT 1 AS feed, * FROM rating_events {_EXCLUDE_REMOVED_RATINGS}
            UNION ALL SELECT 2, * FROM ({PARSE_RATING_STREAM}))""",
    ),
)

HOT_MOVIES = build_query(
    f"""SELECT rank, mid, yearmonth, n, {MOVIE_TEXT_COLUMNS_SQL}, avg_score
        FROM (SELECT *, {rank_by("yearmonth DESC, n DESC, mid")} FROM monthly QUALIFY rank <= 100)
        JOIN served USING (mid)
        QUALIFY rank = min(rank) OVER (PARTITION BY mid)""",
    AVERAGES_CTE,
    MONTHLY_COUNTS_CTE,
)

MOST_RATED_MOVIES = build_query(
    f"""SELECT rank, mid, n, {MOVIE_TEXT_COLUMNS_SQL}, avg_score
        FROM (SELECT *, {rank_by("n DESC, mid")} FROM averages QUALIFY rank <= 100) JOIN movies USING (mid)""",
    AVERAGES_CTE,
)

MONTHLY_ACTIVITY = f"""
SELECT {YEARMONTH} AS yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
       count(DISTINCT mid) AS n_movies, avg(score) AS avg_score,
       count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) AS n_unknown
FROM ratings GROUP BY 1"""

RATING_MATRIX_PROFILE = """
SELECT count(*) AS n_rows, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
       count(DISTINCT (uid, mid)) AS n_pairs, n_users * n_movies AS n_cells,
       n_pairs / nullif(n_cells, 0) AS density,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM ratings GROUP BY uid)) AS max_user_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM ratings GROUP BY mid)) AS max_movie_rows
FROM ratings"""

EXACT_GENRE_AUDIENCE = f"""
SELECT genre, coalesce(period, 0) AS yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users
FROM (SELECT uid, mid, {YEARMONTH} AS period FROM ratings)
JOIN movies USING (mid) JOIN genre_labels ON contains(lower(genres), lower(genre))
GROUP BY GROUPING SETS ((genre, period), (genre))"""

INTEGRITY_REPORT = build_query(
    f"""SELECT 'rating_unknown_movie' AS finding, count(*) AS n FROM ratings ANTI JOIN movies USING (mid)
        UNION ALL SELECT 'tag_unknown_movie', count(*) FROM movie_tags ANTI JOIN movies USING (mid)
        UNION ALL SELECT 'rating_unknown_user', count(*) FROM ratings ANTI JOIN app_users USING (uid)
        UNION ALL SELECT 'tag_unknown_user', count(*) FROM movie_tags ANTI JOIN app_users USING (uid)
        UNION ALL SELECT 'rating_repeated_pair', count(*) - count(DISTINCT (uid, mid)) FROM ratings
        UNION ALL SELECT 'rating_off_scale', count(*) FROM ratings WHERE score * 2 NOT IN (SELECT * FROM range(1, 11))
        UNION ALL SELECT 'tag_blank', count(*) FROM movie_tags WHERE coalesce({trim_sql("tag")}, '') = ''
        UNION ALL SELECT 'account_shared_uid', count(*)
                  FROM app_users a SEMI JOIN app_users b ON a.uid = b.uid AND a.username <> b.username
        UNION ALL SELECT 'neighbour_unknown_movie', count(*) FROM edges WHERE other NOT IN (SELECT mid FROM movies)""",
    SIMILARITY_EDGES_CTE,
)

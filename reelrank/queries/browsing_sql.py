"""DuckDB reference SQL for the page and lookup queries."""

from reelrank.functions.dates import MONTHS
from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    SIMILARITY_EDGES_CTE,
    GENRE_TOP_MOVIES_CTE,
    MOVIE_TEXT_COLUMNS_SQL,
    rank_by,
    build_query,
)

LATEST_SCORES_CTE = """
last_scores AS (SELECT uid, mid, last(score ORDER BY ts, score) AS score FROM ratings GROUP BY uid, mid)"""

NEW_MOVIES = build_query(
    f"SELECT {rank_by('issue DESC NULLS LAST, mid')}, mid, {MOVIE_TEXT_COLUMNS_SQL}, avg_score FROM served QUALIFY rank <= 100",
    AVERAGES_CTE,
)

NEW_MOVIES_BY_DATE = build_query(
    f"""SELECT {rank_by("released DESC NULLS LAST, mid")}, mid, name, issue, released, avg_score
        FROM (SELECT *, CASE WHEN regexp_full_match(issue, '(?i)({MONTHS.replace(",", "|")}) [0-9][0-9]?, [0-9]{{4}}')
                             THEN CAST(try_strptime(issue, '%B %d, %Y') AS DATE) END AS released
              FROM served)
        QUALIFY rank <= 100""",
    AVERAGES_CTE,
)

MOVIE_INFO = build_query(
    f"""SELECT seq, r.mid, s.mid IS NOT NULL AS found, {MOVIE_TEXT_COLUMNS_SQL}, avg_score
        FROM requests r LEFT JOIN served s ON s.mid = r.mid WHERE kind = 'info'""",
    AVERAGES_CTE,
)

SIMILAR_MOVIES = build_query(
    """SELECT seq, rank, r.mid AS seed, s.mid, sim AS rec_score, name, avg_score
       FROM requests r JOIN edges e ON e.mid = r.mid JOIN served s ON s.mid = e.other
       WHERE kind = 'same' AND rank <= num""",
    AVERAGES_CTE,
    SIMILARITY_EDGES_CTE,
)

GENRE_RECS = build_query(
    """SELECT seq, rank, genre, g.mid, avg_score AS score
       FROM requests JOIN genre_tops g ON genre = arg WHERE kind = 'top' AND rank <= num""",
    AVERAGES_CTE,
    GENRE_TOP_MOVIES_CTE,
)

MY_RATED_MOVIES = build_query(
    """SELECT username, mid, uid, name, genres, score
       FROM app_users JOIN last_scores USING (uid) JOIN movies USING (mid)
       WHERE username IN (SELECT username FROM requests WHERE kind = 'myrate')""",
    LATEST_SCORES_CTE,
)

RATING_HISTOGRAM = """
SELECT username, CAST(bucket AS INTEGER) AS bucket, a.uid, count(score) AS n
FROM (SELECT username, uid, unnest(range(10)) AS bucket FROM app_users
      WHERE username IN (SELECT username FROM requests WHERE kind = 'stat')) a
LEFT JOIN ratings r ON r.uid = a.uid AND floor(2 * score + 0.5) - 1 = bucket
GROUP BY ALL"""

MOVIE_TAG_LISTS = "SELECT * FROM movie_tags WHERE mid IN (SELECT mid FROM requests WHERE kind = 'tag')"

USER_MOVIE_TAGS = """
SELECT * FROM movie_tags SEMI JOIN (
    SELECT a.uid, mid FROM requests JOIN app_users a USING (username) WHERE kind = 'mytag') USING (uid, mid)"""

FIND_RATINGS = """
SELECT seq, q.uid, q.mid, r.ts IS NOT NULL AS found, score, r.ts
FROM requests q LEFT JOIN ratings r ON r.uid = q.uid AND r.mid = q.mid
WHERE kind = 'rating'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY r.ts, score) = 1"""

FIND_USERS = """
SELECT seq, a.username IS NOT NULL AS found, a.*
FROM (FROM requests WHERE kind = 'user') q
LEFT JOIN app_users a ON a.username = q.username OR (q.username IS NULL AND a.uid = q.uid)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY a.ts, a.username) = 1"""

MOVIE_DETAIL_PAGES = build_query(
    """SELECT seq, s.mid, name, avg_score,
              (SELECT score FROM last_scores l WHERE l.uid = a.uid AND l.mid = s.mid) AS my_score,
              (SELECT count(*) FROM movie_tags t WHERE t.mid = s.mid) AS n_tags,
              (SELECT count(*) FROM movie_tags t WHERE t.mid = s.mid AND t.uid = a.uid) AS n_my_tags,
              coalesce((SELECT list(other ORDER BY rank) FROM edges e
                        WHERE e.mid = s.mid AND rank <= 6 AND other IN (SELECT mid FROM movies)), []) AS neighbours
       FROM requests q JOIN served s ON s.mid = q.mid LEFT JOIN app_users a ON a.username = q.username
       WHERE kind = 'info'""",
    AVERAGES_CTE,
    SIMILARITY_EDGES_CTE,
    LATEST_SCORES_CTE,
)

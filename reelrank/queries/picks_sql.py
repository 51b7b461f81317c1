"""DuckDB reference SQL for personalised recommendations and the home page."""

from reelrank.queries.browsing_sql import GENRE_RECS, NEW_MOVIES, SIMILAR_MOVIES
from reelrank.queries.maintenance_sql import UPSERTED_TABLE
from reelrank.queries.popularity_sql import HOT_MOVIES, MOST_RATED_MOVIES
from reelrank.queries.replay_sql import scoring_ctes
from reelrank.queries.search_sql import MORE_LIKE_THIS_CTES, SEARCH_ANSWERS
from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    SIMILARITY_EDGES_CTE,
    VALID_EVENTS_CTE,
    FACTOR_EDGES_CTE,
    GENRE_TOP_MOVIES_CTE,
    USER_TOP_MOVIES_CTE,
    with_table_overrides,
    rank_by,
    build_query,
)

COLD_START_CTES = f"""{AVERAGES_CTE}, {GENRE_TOP_MOVIES_CTE},
starters AS (
    SELECT username, rank, genre, mid, avg_score AS score
    FROM (SELECT *, len(pref_genres) AS choices FROM app_users WHERE choices > 0)
    JOIN genre_tops ON genre = split_part(pref_genres[((uid + 42) % choices + choices) % choices + 1], ' ', 1))"""

HYBRID_RECS_CTES = f"""{VALID_EVENTS_CTE}, {SIMILARITY_EDGES_CTE}, {scoring_ctes()}, {MORE_LIKE_THIS_CTES},
seeded AS (
    SELECT asked.*, coalesce(asked.mid, e.mid) AS seed, e.seq AS last_seq
    FROM asked LEFT JOIN last_events e USING (uid)),
pooled AS (
    SELECT seq, num, 'cf' AS source, other AS mid, sim * 0.3 AS score
    FROM seeded JOIN edges ON edges.mid = seed WHERE rank <= num
    UNION ALL
    SELECT seq, num, 'content', alike.mid, score * 0.3 FROM seeded JOIN alike USING (seed) WHERE rank <= num
    UNION ALL
    SELECT seeded.seq, num, 'stream', listed.mid, score * 0.4
    FROM seeded JOIN listed ON listed.seq = last_seq WHERE rank <= num),
personal AS (
    SELECT seq, {rank_by("round(score, 6) DESC, mid, source", "seq")}, source, mid, score
    FROM pooled QUALIFY rank <= num)"""

MODEL_RECS_CTES = f"""{USER_TOP_MOVIES_CTE},
personal AS (SELECT seq, rank, 'model' AS source, user_tops.mid, score FROM asked JOIN user_tops USING (uid))"""

_HOME_REQUESTS_CTE = """
asked AS (
    SELECT username AS seq, username, uid, CAST(NULL AS BIGINT) AS mid, 6 AS num
    FROM app_users WHERE username IN (SELECT username FROM requests WHERE kind = 'home'))"""

_SERVED_RECS_SQL = """
SELECT seq, rank, uid, source, picks.mid, score AS rec_score, name, avg_score
FROM (FROM personal
      UNION ALL
      SELECT seq, rank, 'genre', starters.mid, score
      FROM asked JOIN starters USING (username) ANTI JOIN personal USING (seq)) picks
JOIN asked USING (seq) JOIN served ON served.mid = picks.mid
WHERE rank <= num
QUALIFY rank = min(rank) OVER (PARTITION BY seq, picks.mid)"""


def _requests_cte(kind: str) -> str:
    return f"""
asked AS (
    SELECT seq, username, a.uid, mid, num FROM requests JOIN app_users a USING (username) WHERE kind = '{kind}')"""


COLD_START_RECS = build_query("SELECT * FROM starters WHERE rank <= 6", COLD_START_CTES)

HYBRID_RECS = build_query(
    "SELECT seq, rank, uid, source, personal.mid, score FROM personal JOIN asked USING (seq)",
    _requests_cte("guess"),
    HYBRID_RECS_CTES,
)

GUESS_MOVIES = build_query(
    _SERVED_RECS_SQL, _requests_cte("guess"), COLD_START_CTES, HYBRID_RECS_CTES
)

WISH_MOVIES = build_query(
    _SERVED_RECS_SQL, _requests_cte("wish"), COLD_START_CTES, MODEL_RECS_CTES
)

HOME_PAGE_SHELVES = build_query(
    f"""SELECT seq AS username, 'guess' AS shelf, rank, mid, name, avg_score
        FROM ({build_query(_SERVED_RECS_SQL, COLD_START_CTES, HYBRID_RECS_CTES)})
        UNION ALL
        SELECT seq, 'wish', rank, mid, name, avg_score FROM ({build_query(_SERVED_RECS_SQL, COLD_START_CTES, MODEL_RECS_CTES)})
        UNION ALL
        SELECT username, shared.* FROM asked, (
            SELECT 'hot', rank, mid, name, avg_score FROM ({HOT_MOVIES})
            UNION ALL SELECT 'rate', rank, mid, name, avg_score FROM ({MOST_RATED_MOVIES})
            UNION ALL SELECT 'new', rank, mid, name, avg_score FROM ({NEW_MOVIES})) shared
        WHERE rank <= 6""",
    _HOME_REQUESTS_CTE,
)

_ALL_RESPONSES_SQL = build_query(
    f"""SELECT seq, kind, coalesce(shelf, kind) AS shelf, rank, mid, score, name, avg_score FROM (
            SELECT *, NULL AS shelf FROM ({SEARCH_ANSWERS})
            UNION ALL SELECT seq, 'wish', rank, mid, rec_score, NULL FROM ({WISH_MOVIES})
            UNION ALL SELECT seq, 'guess', rank, mid, rec_score, NULL FROM ({GUESS_MOVIES})
            UNION ALL SELECT seq, 'same', rank, mid, rec_score, NULL FROM ({SIMILAR_MOVIES})
            UNION ALL SELECT seq, 'top', rank, mid, score, NULL FROM ({GENRE_RECS})
            UNION ALL
            SELECT seq, kind, rank, shelves.mid, NULL, shelf
            FROM requests JOIN ({HOME_PAGE_SHELVES}) shelves USING (username) WHERE kind = 'home')
        JOIN served USING (mid)""",
    AVERAGES_CTE,
    FACTOR_EDGES_CTE,
)

SERVE_FROM_STORE = with_table_overrides(
    _ALL_RESPONSES_SQL.replace(SIMILARITY_EDGES_CTE, "edges AS (FROM factor_edges)"),
    ratings=UPSERTED_TABLE,
)

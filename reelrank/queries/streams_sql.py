"""DuckDB reference SQL that expresses the final state of each stream as a batch query."""

from reelrank.queries.maintenance_sql import NAME_ID, SPLIT_PREFERENCES_SQL
from reelrank.queries.replay_sql import scoring_ctes
from reelrank.queries.shared_sql import (
    RATING_NOT_NULL_FILTER,
    SIMILARITY_EDGES_CTE,
    VALID_EVENTS_CTE,
    FACTOR_EDGES_CTE,
    GENRE_TOP_MOVIES_CTE,
    MERGED_RATINGS_CTE,
    NEW_TAGS_CTE,
    RATING_FIELDS,
    YEARMONTH,
    build_query,
    trim_sql,
)
from reelrank.sources.logs import MARKER

LOGGED_EVENTS_CTE = f"""
payloads AS (
    SELECT seq, {trim_sql(f"string_split(line, '{MARKER}')[2]")} AS payload
    FROM server_log WHERE contains(line, '{MARKER}')),
events AS (
    SELECT * FROM (SELECT seq, {RATING_FIELDS} FROM (SELECT seq, string_split(payload, '|') AS f FROM payloads))
    WHERE {RATING_NOT_NULL_FILTER})"""

LIVE_AVERAGES_CTE = f"""{VALID_EVENTS_CTE}, {MERGED_RATINGS_CTE},
averages AS (SELECT mid, count(*) AS n, avg(score) AS avg_score FROM merged GROUP BY mid)"""

_FINAL_RECOMMENDATIONS = """SELECT e.uid, coalesce(rank, 0) AS rank, e.seq, listed.mid, score
    FROM last_events e LEFT JOIN listed ON listed.seq = e.seq"""

LOG_FILTER_STREAM = build_query("SELECT * FROM payloads", LOGGED_EVENTS_CTE)

PARSE_RATING_STREAM = build_query("SELECT * FROM events", LOGGED_EVENTS_CTE)

LOG_TO_RECOMMENDATIONS = build_query(
    _FINAL_RECOMMENDATIONS, LOGGED_EVENTS_CTE, SIMILARITY_EDGES_CTE, scoring_ctes()
)

REALTIME_RECOMMENDER = build_query(
    _FINAL_RECOMMENDATIONS, VALID_EVENTS_CTE, SIMILARITY_EDGES_CTE, scoring_ctes()
)

REALTIME_FROM_VECTORS = build_query(
    _FINAL_RECOMMENDATIONS,
    VALID_EVENTS_CTE,
    FACTOR_EDGES_CTE,
    scoring_ctes("factor_edges"),
)

REALTIME_RESTART_NEW_MODEL = f"""
SELECT uid, rank, seq, 'old' AS model, mid, score FROM ({REALTIME_RECOMMENDER})
WHERE 2 * seq <= (SELECT min(seq) + max(seq) FROM rating_events)
UNION ALL
SELECT uid, rank, seq, 'new', mid, score FROM ({REALTIME_FROM_VECTORS})
WHERE 2 * seq > (SELECT min(seq) + max(seq) FROM rating_events)"""

RATING_INTAKE_STREAM = build_query(
    f"""SELECT seq, uid, mid,
               CASE WHEN NOT ({RATING_NOT_NULL_FILTER}) THEN 'rejected'
                    WHEN seq IN (SELECT min(seq) FROM events ANTI JOIN ratings USING (uid, mid) GROUP BY uid, mid)
                    THEN 'inserted' ELSE 'updated' END AS outcome,
               '{MARKER}' || uid || '|' || mid || '|' || score || '|' || ts AS line
        FROM rating_events""",
    VALID_EVENTS_CTE,
)

RECENT_QUEUE_STREAM = build_query(
    """SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS INTEGER) AS pos, seq, mid, score
       FROM events QUALIFY pos <= 40""",
    VALID_EVENTS_CTE,
)

LIVE_MONTHLY_COUNTS = build_query(
    f"SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS n FROM merged GROUP BY ALL",
    VALID_EVENTS_CTE,
    MERGED_RATINGS_CTE,
)

LIVE_MOVIE_STATISTICS = build_query("SELECT * FROM averages", LIVE_AVERAGES_CTE)

LIVE_GENRE_TOP = build_query(
    "SELECT genre, rank, mid, avg_score FROM genre_tops",
    LIVE_AVERAGES_CTE,
    GENRE_TOP_MOVIES_CTE,
)

ACCOUNT_CHANGE_STREAM = f"""
WITH removals AS (FROM requests WHERE kind = 'remove_user'),
lasting AS (
    FROM requests q ANTI JOIN removals r ON r.username = q.username AND r.seq >= q.seq WHERE username IS NOT NULL),
stored AS (FROM app_users ANTI JOIN removals USING (username)),
signups AS (
    SELECT username, arg_min(ts, seq) AS ts, min(seq) AS born
    FROM lasting ANTI JOIN stored USING (username) WHERE kind = 'register' GROUP BY username),
alive AS (SELECT *, NULL AS born FROM stored UNION ALL SELECT username, {NAME_ID}, true, ts, [], born FROM signups),
choices AS (
    SELECT username, flatten(list({SPLIT_PREFERENCES_SQL} ORDER BY seq)) AS chosen FROM lasting JOIN alive USING (username)
    WHERE kind = 'pref' AND arg IS NOT NULL AND (born IS NULL OR born < seq) GROUP BY username)
SELECT username, uid, is_first AND chosen IS NULL AS is_first, ts,
       CASE WHEN chosen IS NULL THEN pref_genres ELSE coalesce(pref_genres, []) || chosen END AS pref_genres
FROM alive LEFT JOIN choices USING (username)"""

TAG_CHANGE_STREAM = build_query(
    """SELECT uid, mid, tag, ts FROM (FROM new_tags UNION ALL SELECT NULL, * FROM movie_tags) t
       WHERE NOT EXISTS (
           FROM requests r WHERE kind = 'remove_tag' AND r.uid = t.uid AND r.mid = t.mid AND arg = tag
                             AND (t.seq IS NULL OR t.seq < r.seq))""",
    NEW_TAGS_CTE,
)

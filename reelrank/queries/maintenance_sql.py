"""DuckDB reference SQL for the batch update queries."""

from reelrank.queries.shared_sql import (
    VALID_EVENTS_CTE,
    MERGED_RATINGS_CTE,
    NEW_TAGS_CTE,
    TAG_ROLLUP_CTE,
    build_query,
)

_CODE_UNITS = """flatten(list_transform(
    list_transform(range(1, length(username) + 1), lambda place: CAST(unicode(username[place]) AS BIGINT)),
    lambda code: CASE WHEN code < 65536 THEN [code] ELSE [55232 + code // 1024, 56320 + code % 1024] END))"""

NAME_ID = f"""(list_reduce(list_prepend(0, {_CODE_UNITS}), lambda id, unit: (31 * id + unit) % {2**32})
    + {2**31}) % {2**32} - {2**31}"""

SPLIT_PREFERENCES_SQL = (
    "CASE WHEN rtrim(arg, ',') = '' THEN [] ELSE string_split(rtrim(arg, ','), ',') END"
)

UPSERT_RATINGS = build_query(
    "SELECT * FROM merged", VALID_EVENTS_CTE, MERGED_RATINGS_CTE
)

UPSERTED_TABLE = f"SELECT uid, mid, score, ts FROM ({UPSERT_RATINGS})"

COMPACT_RATINGS = """
SELECT uid, mid, last(score ORDER BY ts, score) AS score, min(ts) AS ts, count(*) AS n_rows
FROM ratings GROUP BY uid, mid"""

REGISTER_USERS = f"""
SELECT * FROM app_users
UNION ALL
SELECT username, {NAME_ID}, true, ts, []
FROM (SELECT username, arg_min(ts, seq) AS ts FROM requests ANTI JOIN app_users USING (username)
      WHERE kind = 'register' AND username IS NOT NULL GROUP BY username)"""

ADD_PREFERENCES = f"""
SELECT username, uid, is_first AND chosen IS NULL AS is_first, ts,
       CASE WHEN chosen IS NULL THEN pref_genres ELSE coalesce(pref_genres, []) || chosen END AS pref_genres
FROM app_users LEFT JOIN (
    SELECT username, flatten(list({SPLIT_PREFERENCES_SQL} ORDER BY seq)) AS chosen
    FROM requests WHERE kind = 'pref' AND arg IS NOT NULL GROUP BY username) USING (username)"""

TAG_INTAKE = build_query(
    """SELECT mid, string_agg(tag, '|' ORDER BY seq NULLS FIRST) AS tags, count(seq) AS added
       FROM movies LEFT JOIN (
           SELECT mid, seq, tag FROM new_tags UNION ALL SELECT mid, NULL, tags FROM tag_rollup) USING (mid)
       GROUP BY mid""",
    TAG_ROLLUP_CTE,
    NEW_TAGS_CTE,
)

DELETE_BY_KEY = """
SELECT 'app_users' AS table_name, username, uid, CAST(NULL AS BIGINT) AS mid, CAST(NULL AS VARCHAR) AS tag,
       CAST(NULL AS DOUBLE) AS score, ts
FROM app_users ANTI JOIN (FROM requests WHERE kind = 'remove_user') USING (username)
UNION ALL
SELECT 'movies', NULL, NULL, mid, NULL, NULL, NULL
FROM movies ANTI JOIN (FROM requests WHERE kind = 'remove_movie') USING (mid)
UNION ALL
SELECT 'ratings', NULL, uid, mid, NULL, score, ts
FROM ratings ANTI JOIN (FROM requests WHERE kind = 'remove_rating') USING (uid, mid)
UNION ALL
SELECT 'movie_tags', NULL, uid, mid, tag, NULL, ts
FROM movie_tags
ANTI JOIN (SELECT uid, mid, arg AS tag FROM requests WHERE kind = 'remove_tag') USING (uid, mid, tag)"""

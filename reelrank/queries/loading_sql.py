"""DuckDB reference SQL for the data ingestion queries."""

from reelrank.queries.popularity_sql import STATISTICS_TABLES
from reelrank.queries.shared_sql import (
    DELIVERY_CTE,
    MOVIE_TEXT_COLUMNS_SQL,
    with_table_overrides,
    build_query,
)

LOAD_MOVIES = build_query(
    f"SELECT mid, {MOVIE_TEXT_COLUMNS_SQL} FROM movie_lines", DELIVERY_CTE
)

LOAD_RATINGS = build_query("SELECT * FROM rating_lines", DELIVERY_CTE)

LOAD_TAGS = build_query("SELECT * FROM tag_lines", DELIVERY_CTE)

LOAD_DATASET = build_query(
    """SELECT * FROM delivered LEFT JOIN (
           SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM tag_lines GROUP BY mid) USING (mid)""",
    DELIVERY_CTE,
)

REJECTED_LINES = build_query(
    "SELECT * FROM judged WHERE reason IS NOT NULL", DELIVERY_CTE
)

DELIVERY_REPORT = build_query(
    """SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected
       FROM judged GROUP BY file_name""",
    DELIVERY_CTE,
)

MERGE_CATALOG_DELIVERY = build_query(
    """SELECT *, CASE WHEN mid NOT IN (SELECT mid FROM movies) THEN 'inserted'
                      WHEN mid IN (SELECT mid FROM (FROM delivered INTERSECT FROM movies)) THEN 'kept'
                      ELSE 'updated' END AS outcome
       FROM delivered
       UNION ALL
       SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (mid)""",
    DELIVERY_CTE,
)

DOCUMENT_ROUND_TRIP = "SELECT * FROM movies FULL JOIN movie_neighbours USING (mid)"

_DOCUMENTS = f"""
WITH statistics AS ({STATISTICS_TABLES})
SELECT collection, uid, mid, name, tag, tags, score, ts, yearmonth, n, genre, recs FROM (
    SELECT 'movies' AS collection, mid, name FROM ({LOAD_MOVIES})
    UNION ALL BY NAME SELECT 'ratings' AS collection, * FROM ratings
    UNION ALL BY NAME SELECT 'tags' AS collection, * FROM ({LOAD_TAGS})
    UNION ALL BY NAME SELECT 'search_documents' AS collection, mid, name, tags FROM movies
    UNION ALL BY NAME SELECT 'rating_counts' AS collection, mid, n FROM statistics WHERE stat = 'count'
    UNION ALL BY NAME
    SELECT 'monthly_counts' AS collection, mid, n, CAST(grp AS INT) AS yearmonth FROM statistics WHERE stat = 'monthly'
    UNION ALL BY NAME
    SELECT 'average_scores' AS collection, mid, avg_score AS score FROM statistics WHERE stat = 'average'
    UNION ALL BY NAME
    SELECT 'genre_lists' AS collection, grp AS genre, list({{mid: mid, score: avg_score}} ORDER BY rank) AS recs
    FROM statistics WHERE stat = 'genre_top' GROUP BY grp)"""

REPLACE_OUTSIDE_COLLECTIONS = with_table_overrides(
    _DOCUMENTS, movies=LOAD_DATASET, ratings=LOAD_RATINGS
)

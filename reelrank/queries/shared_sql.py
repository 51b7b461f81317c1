"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements favour plainness over speed: they pair everything with everything where that is the
clearest way to say what a result is. The library never runs them.
"""

from reelrank.operators.catalog import MOVIE_TEXT_COLUMNS

MOVIE_TEXT_COLUMNS_SQL = ", ".join(MOVIE_TEXT_COLUMNS)
YEARMONTH = "CAST(strftime(make_timestamp(ts * 1000000), '%Y%m') AS INTEGER)"


def build_query(body: str, *definitions: str) -> str:
    """A query preceded by the named subqueries it uses."""
    return f"WITH {','.join(definitions)}\n{body}"


def with_table_overrides(body: str, **changed: str) -> str:
    """The query as it answers once the named tables hold what the given queries return."""
    staged = ", ".join(
        f"next_{name} AS MATERIALIZED ({query})" for name, query in changed.items()
    )
    renamed = ", ".join(f"{name} AS (FROM next_{name})" for name in changed)
    return f"WITH {staged} FROM (WITH {renamed} FROM ({body}))"


def rank_by(order: str, partition: str = "") -> str:
    """A row's position as an INTEGER column ``rank``."""
    return f"CAST(row_number() OVER ({partition and f'PARTITION BY {partition} '}ORDER BY {order}) AS INTEGER) AS rank"


def trim_sql(text: str) -> str:
    """The text without characters up to U+0020 at its edges."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def tokens(text: str) -> str:
    """One row per lower-cased word of the text."""
    return rf"lower(unnest(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')))"


def parse_integer_sql(text: str, width: str = "BIGINT") -> str:
    """The text as a signed integer of the given width, or null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN CAST(TRY_CAST({text} AS {width}) AS BIGINT) END"


def parse_decimal_sql(text: str) -> str:
    """The text as a finite decimal number, or null."""
    number = f"TRY_CAST({trim_sql(text)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(text)}, '{pattern}') AND isfinite({number}) THEN {number} END"


RATING_FIELDS = f"""{parse_integer_sql("f[1]")} AS uid, {parse_integer_sql("f[2]")} AS mid,
    {parse_decimal_sql("f[3]")} AS score, {parse_integer_sql("f[4]", "INTEGER")} AS ts"""

RATING_NOT_NULL_FILTER = (
    "uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL"
)

VALID_EVENTS_CTE = f"""
events AS (SELECT * FROM rating_events WHERE {RATING_NOT_NULL_FILTER})"""

AVERAGES_CTE = """
averages AS (SELECT mid, count(*) AS n, avg(score) AS avg_score FROM ratings GROUP BY mid),
served AS (SELECT movies.*, coalesce(avg_score, 0) AS avg_score FROM movies LEFT JOIN averages USING (mid))"""

GENRE_TOP_MOVIES_CTE = f"""
members AS (
    SELECT genre, mid, name, n, avg_score
    FROM movies JOIN averages USING (mid) JOIN genre_labels ON contains(lower(genres), lower(genre))),
genre_tops AS (SELECT *, {rank_by("round(avg_score, 6) DESC, mid", "genre")} FROM members QUALIFY rank <= 10)"""

SIMILARITY_EDGES_CTE = f"""
edges AS (
    SELECT mid, rec.mid AS other, rec.score AS sim, rec.score AS compared,
           {rank_by("rec.score DESC, rec.mid", "mid")}
    FROM (SELECT mid, unnest(recs) AS rec FROM movie_neighbours))"""

FACTOR_EDGES_CTE = f"""
directed AS (SELECT * FROM movie_factors WHERE list_dot_product(features, features) > 0),
factor_edges AS (
    SELECT *, round(sim, 6) AS compared, {rank_by("round(sim, 6) DESC, other", "mid")}
    FROM (SELECT a.mid, b.mid AS other, list_cosine_similarity(a.features, b.features) AS sim
          FROM directed a JOIN directed b ON a.mid <> b.mid)
    WHERE round(sim, 6) > 0.6)"""

USER_TOP_MOVIES_CTE = f"""
predictions AS (
    SELECT uid, mid, list_dot_product(u.features, m.features) AS score FROM user_factors u, movie_factors m),
user_tops AS (
    SELECT *, {rank_by("round(score, 6) DESC, mid", "uid")}
    FROM predictions WHERE round(score, 6) > 0 QUALIFY rank <= 20)"""

TAG_ROLLUP_CTE = """
distinct_tags AS (SELECT DISTINCT mid, tag FROM movie_tags WHERE tag IS NOT NULL),
tag_rollup AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM distinct_tags GROUP BY mid)"""

NEW_TAGS_CTE = """
new_tags AS (
    SELECT seq, a.uid, mid, arg AS tag, r.ts FROM requests r JOIN app_users a USING (username)
    WHERE kind = 'newtag' AND mid IS NOT NULL AND arg IS NOT NULL)"""

MERGED_RATINGS_CTE = """
net AS (SELECT uid, mid, arg_max(score, seq) AS score, arg_min(ts, seq) AS ts FROM events GROUP BY uid, mid),
numbered AS (SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY ts, score) AS place FROM ratings),
merged AS (
    SELECT r.uid, r.mid, coalesce(net.score, r.score) AS score, r.ts,
           CASE WHEN net.score IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM numbered r LEFT JOIN net ON net.uid = r.uid AND net.mid = r.mid AND place = 1
    UNION ALL
    SELECT *, 'inserted' FROM net ANTI JOIN ratings USING (uid, mid))"""

_TRIMMED_TEXT_COLUMNS = ", ".join(
    f"{trim_sql(f'f[{place}]')} AS {name}"
    for place, name in enumerate(MOVIE_TEXT_COLUMNS, 2)
)

DELIVERY_CTE = f"""
fields AS (
    SELECT *, string_split(line, CASE file_name WHEN 'movies.csv' THEN '^' ELSE ',' END) AS f FROM dump_lines),
movie_lines AS (
    SELECT * FROM (SELECT line, {parse_integer_sql("f[1]")} AS mid, {_TRIMMED_TEXT_COLUMNS}
                   FROM fields WHERE file_name = 'movies.csv' AND len(f) >= 10)
    WHERE mid IS NOT NULL),
delivered AS (
    SELECT * EXCLUDE (line) FROM movie_lines QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line DESC) = 1),
typed AS (SELECT *, {RATING_FIELDS}, {trim_sql("f[3]")} AS tag FROM fields),
rating_lines AS (SELECT uid, mid, score, ts FROM typed WHERE file_name = 'ratings.csv' AND {RATING_NOT_NULL_FILTER}),
tag_lines AS (
    SELECT uid, mid, tag, ts FROM typed
    WHERE file_name = 'tags.csv' AND uid IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL),
judged AS (
    SELECT line_id, file_name, line,
           CASE WHEN file_name NOT IN ('movies.csv', 'ratings.csv', 'tags.csv') THEN 'unknown_file'
                WHEN len(f) < CASE file_name WHEN 'movies.csv' THEN 10 ELSE 4 END THEN 'too_few_fields'
                WHEN file_name = 'movies.csv' THEN CASE WHEN {parse_integer_sql("f[1]")} IS NULL THEN 'bad_mid' END
                WHEN uid IS NULL THEN 'bad_uid'
                WHEN mid IS NULL THEN 'bad_mid'
                WHEN score IS NULL AND file_name = 'ratings.csv' THEN 'bad_score'
                WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM typed)"""

FINAL_CATALOG = build_query(
    """FROM (FROM delivered UNION ALL FROM movies ANTI JOIN delivered USING (mid))
       ANTI JOIN (FROM requests WHERE kind = 'remove_movie') USING (mid)""",
    DELIVERY_CTE,
)

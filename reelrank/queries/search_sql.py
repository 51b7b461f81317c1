"""DuckDB reference SQL for the search corpus, term statistics and search queries."""

from reelrank.operators.terms import CATALOG_FIELDS
from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    FINAL_CATALOG,
    NEW_TAGS_CTE,
    TAG_ROLLUP_CTE,
    with_table_overrides,
    rank_by,
    build_query,
    tokens,
)

_CATALOG_TEXTS = " UNION ALL ".join(
    f"SELECT mid, '{field}' AS field, {field} AS text FROM movies"
    for field in CATALOG_FIELDS
)

TERMS_CTES = f"""{TAG_ROLLUP_CTE},
texts AS ({_CATALOG_TEXTS} UNION ALL SELECT mid, 'tags', tags FROM tag_rollup SEMI JOIN movies USING (mid)),
words AS (SELECT field, {tokens("text")} AS term, mid FROM texts)"""


def weights(tokens_table: str) -> str:
    """Build the ``terms`` and BM25 ``weights`` CTEs from a table with one ``field, term, mid`` row per token."""
    return f"""
terms AS (
    SELECT *, CAST(sum(tf) OVER (PARTITION BY field, mid) AS BIGINT) AS dl,
           count(*) OVER (PARTITION BY field, term) AS df
    FROM (SELECT field, term, mid, count(*) AS tf FROM {tokens_table} GROUP BY ALL)),
corpus AS (SELECT field, count(DISTINCT mid) AS n, sum(tf) / n AS avgdl FROM terms GROUP BY field),
weights AS (
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
    FROM terms JOIN corpus USING (field))"""


MORE_LIKE_THIS_CTES = f"""{TERMS_CTES}, {weights("(SELECT 'all' AS field, term, mid FROM words)")},
picks AS (
    SELECT mid AS seed, term, count(*) OVER (PARTITION BY mid) AS n_picks
    FROM (FROM weights WHERE tf >= 2 AND df >= 5
          QUALIFY row_number() OVER (PARTITION BY mid ORDER BY tf * idf DESC, term) <= 25)),
alike AS (
    SELECT *, {rank_by("round(score, 6) DESC, mid", "seed")}
    FROM (SELECT seed, mid, sum(weight) AS score FROM picks JOIN weights USING (term) WHERE mid <> seed
          GROUP BY seed, mid, n_picks HAVING count(*) >= n_picks * 3 // 10))"""


def _top_hits_sql(scores_sql: str) -> str:
    return f"""SELECT query, {rank_by("round(score, 6) DESC, mid", "query")}, mid, score, name, avg_score
        FROM ({scores_sql}) JOIN served USING (mid) QUALIFY rank <= 100"""


def _to_single_byte_chars(expr: str) -> str:
    """Encode each character as its first position in ``text || term``, since DuckDB's edit distance counts bytes."""
    encoded_chars = f"list_transform(string_split({expr}, ''), lambda letter: chr(CAST(instr(text || term, letter) AS INT)))"
    return f"array_to_string({encoded_chars}, '')"


SEARCH_DOCUMENTS = build_query(
    "SELECT * FROM movies LEFT JOIN tag_rollup USING (mid)", TAG_ROLLUP_CTE
)

TERM_STATS = build_query("SELECT * FROM terms", TERMS_CTES, weights("words"))

SEARCH_INDEX_REFRESH = build_query(
    f"""SELECT field, term,
               count(DISTINCT mid) FILTER (earlier) AS df_before, count(DISTINCT mid) FILTER (later) AS df_after,
               count(*) FILTER (earlier) AS tf_before, count(*) FILTER (later) AS tf_after
        FROM (SELECT *, mid NOT IN (SELECT mid FROM requests WHERE kind = 'remove_movie' AND mid IS NOT NULL) AS later
              FROM (SELECT *, true AS earlier FROM words
                    UNION ALL SELECT 'tags', {tokens("tag")}, mid, false FROM new_tags SEMI JOIN movies USING (mid)))
        GROUP BY field, term HAVING df_before <> df_after OR tf_before <> tf_after""",
    TERMS_CTES,
    NEW_TAGS_CTE,
)

TEXT_SEARCH = build_query(
    _top_hits_sql("""SELECT query, mid, max(score) AS score
           FROM (SELECT query, mid, field, sum(weight) AS score FROM asked JOIN weights USING (term) GROUP BY ALL)
           GROUP BY ALL"""),
    AVERAGES_CTE,
    TERMS_CTES,
    weights("(FROM words WHERE field IN ('name', 'descri'))"),
    f"asked AS (SELECT DISTINCT arg AS query, {tokens('arg')} AS term FROM requests WHERE kind = 'search')",
)

FUZZY_GENRE_SEARCH = build_query(
    _top_hits_sql(
        """SELECT query, mid, max(1 - distance / greatest(length(text), length(term))) AS score
           FROM distances JOIN genre_words USING (term)
           WHERE distance <= CASE WHEN length(text) <= 2 THEN 0 WHEN length(text) <= 5 THEN 1 ELSE 2 END
           GROUP BY ALL"""
    ),
    AVERAGES_CTE,
    f"genre_words AS (SELECT mid, {tokens('genres')} AS term FROM movies)",
    f"""distances AS (
        SELECT *, levenshtein({_to_single_byte_chars("text")}, {_to_single_byte_chars("term")}) AS distance
        FROM (SELECT DISTINCT arg AS query, lower(arg) AS text FROM requests WHERE kind = 'genres' AND arg <> '')
        JOIN (SELECT DISTINCT term FROM genre_words) ON abs(length(text) - length(term)) <= 2)""",
)

MORE_LIKE_THIS = build_query(
    """SELECT seq, rank, seed, alike.mid, score
       FROM requests JOIN alike ON seed = requests.mid WHERE kind = 'like' AND rank <= num""",
    MORE_LIKE_THIS_CTES,
)

ALL_TEXT_MATCHES = build_query(
    "SELECT seed, mid, rank, score FROM alike", MORE_LIKE_THIS_CTES
)

SEARCH_ANSWERS = f"""
SELECT seq, kind, rank, hits.mid, score FROM requests JOIN (
    SELECT 'search' AS kind, query AS arg, * FROM ({TEXT_SEARCH})
    UNION ALL SELECT 'genres', query, * FROM ({FUZZY_GENRE_SEARCH})) hits USING (kind, arg)
UNION ALL SELECT seq, 'like', rank, mid, score FROM ({MORE_LIKE_THIS})"""

# Concatenate each movie's remaining tags into one value so that duplicate submitted tags are still counted.
_FINAL_TAGS = build_query(
    """SELECT mid, string_agg(tag, '|') AS tag FROM (
           SELECT DISTINCT mid, tag, seq FROM (FROM new_tags UNION ALL SELECT NULL, * FROM movie_tags) t
           WHERE NOT EXISTS (
               FROM requests r WHERE kind = 'remove_tag' AND r.uid = t.uid AND r.mid = t.mid AND arg = tag
                                 AND (t.seq IS NULL OR t.seq < r.seq)))
       GROUP BY mid""",
    NEW_TAGS_CTE,
)

SEARCH_FOLLOWS_CATALOG = with_table_overrides(
    f"SELECT answers.*, name FROM ({SEARCH_ANSWERS}) answers JOIN movies USING (mid)",
    movies=FINAL_CATALOG,
    movie_tags=_FINAL_TAGS,
)

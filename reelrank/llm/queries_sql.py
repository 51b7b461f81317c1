"""DuckDB reference SQL for the parts of the corpus queries that SQL can express. Used only by the tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS w FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS node FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = node)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

BASIC_COUNTS = rf"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS w FROM documents)),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)),
lines AS (
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
counts AS (
    SELECT doc_id,
           (SELECT count(*) FROM words WHERE doc_id = d.doc_id) AS n_words,
           (SELECT CAST(coalesce(sum(length(word)), 0) AS BIGINT) FROM words WHERE doc_id = d.doc_id) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines WHERE doc_id = d.doc_id) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeats WHERE doc_id = d.doc_id) AS n_repeat_words
    FROM documents d)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts"""

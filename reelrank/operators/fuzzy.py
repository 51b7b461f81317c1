"""Typo-tolerant genre search over batches of queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.operators.ranking import first_n_per_key, top_n
from reelrank.operators.skew import lookup_join
from reelrank.operators.statistics import PAGE_LENGTH
from reelrank.session import materialize


def match_fuzzy_terms(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``query, term, score`` for terms within the maximum edit distance of each lower-cased query.

    The maximum distance is 0 for queries of up to 2 characters, 1 for up to 5, and 2 otherwise. If a query
    that allows k edits is split into k + 1 segments, at least one appears unchanged at nearly the same offset
    in any matching term. An equi-join on segments therefore finds every match without a cross join.
    """
    max_edits = "CASE WHEN size <= 2 THEN 0 WHEN size <= 5 THEN 1 ELSE 2 END"

    def with_segment_bounds(df: DataFrame) -> DataFrame:
        segments = df.selectExpr("*", f"{max_edits} AS edits").selectExpr(
            "*", "explode(sequence(0, edits)) AS part"
        )
        return segments.selectExpr(
            "*",
            "int(part * size DIV (edits + 1)) AS start",
            "int((part + 1) * size DIV (edits + 1)) AS stop",
        )

    query_segments = (
        queries.select("query")
        .dropna()
        .distinct()
        .selectExpr("query", "lower(query) AS text")
    )
    query_segments = with_segment_bounds(
        query_segments.selectExpr("*", "length(text) AS size")
    ).selectExpr(
        "query",
        "text",
        "edits",
        "size",
        "part",
        "substr(text, start + 1, stop - start) AS piece",
    )
    term_segments = (
        with_segment_bounds(
            vocabulary.selectExpr(
                "term", "explode(sequence(length(term) - 2, length(term) + 2)) AS size"
            )
        )
        .filter("abs(size - length(term)) <= edits")
        .selectExpr(
            "*",
            "explode(sequence(greatest(start - edits, 0), start + edits)) AS shifted",
        )
        .selectExpr(
            "term", "size", "part", "substr(term, shifted + 1, stop - start) AS piece"
        )
    )
    return (
        query_segments.join(term_segments, ["size", "part", "piece"])
        .withColumn("distance", expr("levenshtein(text, term)"))
        .filter("distance <= edits")
        .selectExpr(
            "query", "term", "1 - distance / greatest(size, length(term)) AS score"
        )
        .distinct()
    )


def fuzzy_genre_search(
    queries: DataFrame, term_counts: DataFrame, n: int = PAGE_LENGTH
) -> DataFrame:
    """Return ``query, rank, mid, score`` for the ``n`` movies whose genre terms best match each distinct ``query``.

    ``term_counts`` has one row per ``field, term, mid``. All movies with a given term score the same and ties
    are broken by lowest id, so only the first ``n`` movies per term can appear in the results.
    """
    postings = term_counts.filter("field = 'genres'").select("term", "mid")
    top_postings = (
        first_n_per_key(postings, ["term"], "mid", n)
        .groupBy("term")
        .agg(expr("collect_list(mid) AS mids"))
    )
    top_postings = materialize(top_postings)
    hits = lookup_join(
        match_fuzzy_terms(queries, top_postings), top_postings, "term"
    ).selectExpr("query", "explode(mids) AS mid", "score")
    best_scores = hits.groupBy("query", "mid").agg(expr("max(score) AS score"))
    return top_n(best_scores, ["query"], n).select("query", "rank", "mid", "score")

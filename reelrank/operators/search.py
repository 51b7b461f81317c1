"""Batch catalog search over tables of queries: full-text search and more-like-this matching.

Scores use BM25 (Robertson and Zaragoza, 2009) with the non-negative IDF variant.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    when,
)

from reelrank.functions.lists import SCORE_DECIMALS, RECS_SCHEMA, take_first_n
from reelrank.kernels.sparse import match_terms
from reelrank.operators.ranking import first_n_per_key
from reelrank.operators.skew import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    repartition_by_tile,
    lookup_join,
    semi_join,
    tile_lookup,
)
from reelrank.operators.statistics import PAGE_LENGTH
from reelrank.operators.terms import document_frequencies, explode_terms
from reelrank.operators.tiles import SMALLEST_BLOCK, map_tiles, merge_lists
from reelrank.session import materialize, get_parallelism, run_concurrently, stage

SEARCH_FIELDS = ("name", "descri")

# BM25 parameters for term frequency saturation and document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

POSTINGS_PER_SHARD = 5_000_000
CLAUSES_PER_BLOCK = 5_000_000

# Per-task limits for text search: candidates scored, and postings or clauses held in memory.
TILE_CANDIDATES = 2_000_000
TILE_LOOKUP_ROWS = 1_000_000
LIST_ROWS_PER_CLAUSE = 5

# The sort order shared by all rankings, in a form that is cheap enough to evaluate for every match.
SCORE_ORDER_SQL = f"floor(score * {10**SCORE_DECIMALS} + 0.5) DESC, mid"


@dataclass(frozen=True)
class MoreLikeThisSettings:
    """Settings for building a query from a movie's top ``max_terms`` terms by TF-IDF.

    A match must contain ``match_percent`` percent of those terms.
    """

    max_terms: int = 25
    min_tf: int = 2
    min_df: int = 5
    match_percent: int = 30


class Corpus(NamedTuple):
    """Term ``counts`` and the two BM25 factors: ``idf`` in ``vocabulary`` and ``weight`` in ``postings``.

    ``shards`` is the number of movie shards needed for each shard to fit in one scoring task.
    """

    counts: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    shards: int


def compute_bm25_weights(
    term_counts: DataFrame, postings_per_shard: int = POSTINGS_PER_SHARD
) -> Corpus:
    """Compute BM25 weights for ``field, term, mid, tf`` rows from per-field statistics. Assumes few distinct fields."""
    term_counts = term_counts.select("field", "term", "mid", "tf")
    doc_lengths = materialize(
        term_counts.groupBy("field", "mid").agg(
            expr("sum(tf) AS dl"), expr("count(*) AS n_terms")
        )
    )
    field_stats = (
        doc_lengths.groupBy("field")
        .agg(
            expr("count(*) AS n_movies"),
            expr("avg(dl) AS avgdl"),
            expr("sum(n_terms) AS n_postings"),
        )
        .collect()
    )

    def get_field_stat(stat_name: str) -> Column:
        cases = (
            when(col("field") == row.field, float(row[stat_name]))
            for row in field_stats
        )
        return coalesce(*cases, lit(1.0))

    df, tf = col("df"), col("tf")
    idf = ln(1 + (get_field_stat("n_movies") - df + 0.5) / (df + 0.5))
    weight = (
        (BM25_K1 + 1)
        * tf
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * col("dl") / get_field_stat("avgdl")))
    )
    shards = max(
        1, math.ceil(sum(row.n_postings for row in field_stats) / postings_per_shard)
    )
    vocabulary = document_frequencies(term_counts).withColumn("idf", idf)
    doc_lengths = broadcast_if_small(
        doc_lengths.drop("n_terms"), sum(row.n_movies for row in field_stats)
    )
    postings = lookup_join(
        term_counts, doc_lengths, ["field", "mid"], "left"
    ).withColumn("weight", weight)
    return Corpus(term_counts, vocabulary, postings, shards)


def top_n_per_query(scored: DataFrame, n: int) -> DataFrame:
    """Return ``query_id, rank, mid, score``: the top ``n`` per query. Each task applies the limit before the shuffle."""
    return first_n_per_key(
        scored.select("query_id", "mid", "score"), ["query_id"], SCORE_ORDER_SQL, n
    )


def text_search(
    queries: DataFrame,
    term_counts: DataFrame,
    n: int = PAGE_LENGTH,
    postings_per_shard: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return ``query, rank, mid, score``: the top ``n`` movies for each distinct ``query``, by title or synopsis.

    Movies that cannot reach the top ``n`` are pruned before scoring. Queries are hashed into blocks and movies
    into shards. The grid grows with the number of candidates, which bounds each task's aggregation state.
    """
    distinct_queries = (
        queries.select("query")
        .dropna()
        .distinct()
        .withColumn("query_id", monotonically_increasing_id())
    )
    searchable_counts = term_counts.filter(col("field").isin(*SEARCH_FIELDS))
    queries_with_ids, corpus = run_concurrently(
        queries.sparkSession,
        lambda: materialize(distinct_queries),
        lambda: compute_bm25_weights(searchable_counts, postings_per_shard),
    )

    query_terms = (
        explode_terms(queries_with_ids, "query")
        .distinct()
        .withColumn("field", explode(lit(list(SEARCH_FIELDS))))
    )
    known_terms = stage(lookup_join(query_terms, corpus.vocabulary, ["field", "term"]))
    postings = stage(
        semi_join(
            corpus.postings.select("field", "term", "mid", "weight"),
            _get_query_terms(known_terms, "field", "term"),
        )
    )
    clauses = stage(_with_pruning_thresholds(known_terms, postings, n))
    n_clauses, n_candidates = clauses.selectExpr(
        "count(*)", "coalesce(sum(n_candidates), 0)"
    ).first()
    n_tasks = max(get_parallelism(queries.sparkSession), n_candidates / TILE_CANDIDATES)
    n_postings = postings.count()
    # Each extra shard replicates the clauses and adds results to merge; each extra block replicates the postings.
    balanced_shards = min(
        n_tasks,
        math.sqrt(n_tasks * n_postings / max(LIST_ROWS_PER_CLAUSE * n_clauses, 1)),
    )
    shards = math.ceil(
        max(corpus.shards, n_postings / TILE_LOOKUP_ROWS, balanced_shards)
    )
    blocks = math.ceil(max(n_clauses / TILE_LOOKUP_ROWS, n_tasks / shards))
    scored = _score_candidates(clauses, postings, blocks, shards)
    return (
        top_n_per_query(scored, n)
        .join(queries_with_ids, "query_id", "left")
        .select("query", "rank", "mid", "score")
    )


def build_more_like_this_clauses(
    seed_counts: DataFrame,
    corpus: Corpus,
    settings: MoreLikeThisSettings = MoreLikeThisSettings(),
) -> DataFrame:
    """Return ``query_id, field, term, idf, needed``: each seed movie's query terms and the minimum number to match."""
    frequent_terms = seed_counts.filter(col("tf") >= settings.min_tf)
    eligible_terms = lookup_join(
        frequent_terms,
        corpus.vocabulary.filter(col("df") >= settings.min_df),
        ["field", "term"],
    )
    top_terms = first_n_per_key(
        eligible_terms, ["mid"], "tf * idf DESC, term", settings.max_terms
    )
    min_should_match = expr(
        f"greatest(1, count(*) OVER (PARTITION BY mid) * {settings.match_percent} DIV 100)"
    )
    return stage(
        top_terms.withColumn("needed", min_should_match)
        .withColumnRenamed("mid", "query_id")
        .drop("tf", "df", "rank")
    )


def likeness_lists(
    clauses: DataFrame, corpus: Corpus, depth: int | None = None
) -> DataFrame:
    """Return ``mid, recs``: the top ``num`` matches for each seed movie.

    ``clauses`` is the output of :func:`build_more_like_this_clauses` with a ``num`` column.

    Common terms make a seed match much of the catalog, so matches are never materialized as rows. Seeds are
    hashed into blocks and movies into shards; each task scores one block against one shard and emits only the
    top matches. If ``depth`` is set, candidates come only from each term's top ``depth`` postings by weight
    in each shard.
    """
    collected_terms = expr("sort_array(collect_list(struct(term, idf))) AS picks")
    queries = clauses.groupBy("query_id", "needed", "num").agg(collected_terms)
    queries = stage(
        queries.selectExpr(
            "query_id", "needed", "num", "picks.term AS terms", "picks.idf AS idfs"
        )
    )
    n_queries, n_clauses, max_list_length = queries.selectExpr(
        "count(*)", "coalesce(sum(size(terms)), 0)", "coalesce(max(num), 1)"
    ).first()
    cores = get_parallelism(clauses.sparkSession)
    max_useful_tasks = n_queries // SMALLEST_BLOCK
    # Each extra block replicates all postings, while an extra shard replicates only the seeds.
    # However, depth applies per shard, so the shard count must stay fixed when it is set.
    shards = (
        max(corpus.shards, min(cores, max_useful_tasks))
        if depth is None
        else corpus.shards
    )
    min_blocks = (
        1 if depth is None else min(math.ceil(cores / shards), max_useful_tasks)
    )
    blocks = max(1, min_blocks, math.ceil(n_clauses / CLAUSES_PER_BLOCK))

    postings = semi_join(
        corpus.postings.select("term", "mid", "weight"),
        _get_query_terms(clauses, "term"),
    )
    partial_lists = map_tiles(
        [
            _replicate_across_shards(queries, blocks, shards),
            _replicate_across_blocks(postings, blocks, shards),
        ],
        blocks * shards,
        lambda block, shard: match_terms(block, shard, depth),
        f"query_id {queries.schema['query_id'].dataType.simpleString()}, recs {RECS_SCHEMA}",
    )
    if shards == 1:
        return partial_lists.toDF("mid", "recs")
    merged_lists = merge_lists(
        partial_lists.withColumn("n_matches", lit(0)),
        ["query_id"],
        max_list_length,
        shards,
    )
    lists_with_limits = merged_lists.join(queries.select("query_id", "num"), "query_id")
    return lists_with_limits.select("query_id", take_first_n("recs", "num")).toDF(
        "mid", "recs"
    )


def more_like_this(
    seeds: DataFrame,
    corpus: Corpus,
    settings: MoreLikeThisSettings = MoreLikeThisSettings(),
) -> DataFrame:
    """Return ``mid, recs``: the ``num`` movies most similar to each seed ``mid`` in a single-field corpus."""
    seed_limits = seeds.filter("num > 0").groupBy("mid").agg(expr("max(num) AS num"))
    return likeness_lists(
        build_more_like_this_clauses(
            lookup_join(corpus.counts, seed_limits, "mid"), corpus, settings
        ),
        corpus,
    )


def _with_pruning_thresholds(
    clauses: DataFrame, postings: DataFrame, n: int
) -> DataFrame:
    """Add MaxScore pruning thresholds (Turtle and Flood, 1995) to each clause.

    ``least_score`` is a lower bound on a query's ``n``-th best score, derived from terms that occur in at least
    ``n`` movies. ``least_weight`` is the minimum weight at which a posting yields a candidate: a movie is retrieved
    by its rarest matching term, and each more common term adds at most the score of its highest-weight posting.
    ``n_candidates`` estimates how many candidates the clause yields, including all ties at rank ``n``.
    """
    weight_counts = postings.groupBy("term", "field", "weight").agg(
        expr("count(*) AS n_tied")
    )
    weight_counts = weight_counts.withColumn(
        "place",
        expr("sum(n_tied) OVER (PARTITION BY term, field ORDER BY weight DESC)"),
    )
    top_weights = weight_counts.filter(f"place - n_tied < {n}").groupBy("term", "field")
    nth_weight = expr(f"max(if(place >= {n}, weight, 0D)) AS nth")
    term_bounds = top_weights.agg(
        expr("max(weight) AS top"), nth_weight, expr("max(place) AS n_heaviest")
    )
    more_common_terms_window = "PARTITION BY query_id, field ORDER BY df DESC, term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        lookup_join(clauses, term_bounds, ["field", "term"])
        .withColumn(
            "least_score",
            expr(f"max(idf * nth) OVER (PARTITION BY query_id) - 2E-{SCORE_DECIMALS}"),
        )
        .withColumn(
            "rest",
            expr(f"coalesce(sum(idf * top) OVER ({more_common_terms_window}), 0D)"),
        )
        .withColumn("least_weight", expr("(least_score - rest) / idf"))
        .withColumn(
            "n_candidates",
            expr("if(least_weight > top, 0, if(rest = 0, n_heaviest, df))"),
        )
        .select(
            "query_id",
            "field",
            "term",
            "idf",
            "least_score",
            "least_weight",
            "n_candidates",
        )
    )


def _score_candidates(
    clauses: DataFrame, postings: DataFrame, blocks: int, shards: int
) -> DataFrame:
    """Return ``query_id, mid, score`` for movies that reach a query's ``least_score``, without shuffling matches."""
    clauses = _replicate_across_shards(clauses, blocks, shards)
    postings = _replicate_across_blocks(postings, blocks, shards)
    essential_clauses = clauses.filter("n_candidates > 0").select(
        "tile", "query_id", "field", "term", "least_weight"
    )
    n_tiles = blocks * shards
    matched_postings = tile_lookup(
        repartition_by_tile(postings, n_tiles),
        essential_clauses,
        ["field", "term"],
        n_tiles,
    )
    candidates = (
        matched_postings.filter("weight >= least_weight")
        .select("tile", "query_id", "mid")
        .distinct()
    )
    candidate_clauses = tile_lookup(candidates, clauses, ["query_id"], n_tiles)
    matches = tile_lookup(
        candidate_clauses, postings, ["mid", "field", "term"], n_tiles
    )
    best_field_score = greatest(
        *(
            expr(f"sum(if(field = '{field}', weight * idf, 0D))")
            for field in SEARCH_FIELDS
        )
    )
    scored = matches.groupBy("tile", "query_id", "mid", "least_score").agg(
        best_field_score.alias("score")
    )
    return scored.filter("score >= least_score")


def _get_query_terms(clauses: DataFrame, *keys: str) -> DataFrame:
    query_terms = stage(clauses.select(*keys).distinct())
    (n_bytes,) = query_terms.selectExpr(
        f"coalesce(sum(octet_length(term) + {NARROW_ROW_BYTES}), 0)"
    ).first()
    return broadcast_if_small(query_terms, n_bytes, 1)


def _replicate_across_shards(queries: DataFrame, blocks: int, shards: int) -> DataFrame:
    first_tile_sql = f"int(pmod(xxhash64(query_id), {blocks})) * {shards}"
    return queries.withColumn(
        "tile",
        expr(f"explode(sequence({first_tile_sql}, {first_tile_sql} + {shards - 1}))"),
    )


def _replicate_across_blocks(
    postings: DataFrame, blocks: int, shards: int
) -> DataFrame:
    shard_sql = f"int(pmod(hash(mid), {shards}))"
    return postings.withColumn(
        "tile", expr(f"explode(sequence({shard_sql}, {blocks * shards - 1}, {shards}))")
    )

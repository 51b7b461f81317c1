"""Search tests beyond the predefined queries: sharded corpora, index maintenance and fuzzy matching."""

import math
import random

from reelrank import tables
from reelrank.operators import fuzzy, search, terms
from reelrank.operators.changes import delete_by_key
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    record_tile_input_sizes,
)


def test_bm25_scores_match_hand_computed_values_with_term_in_every_movie(spark):
    rows = [
        (1, "The sea", "the the storm"),
        (2, "The", "the sea sea sea calm"),
        (3, "The end of", "the"),
    ]
    texts_df = terms.catalog_texts(
        make_df(spark, rows, "mid bigint, name string, descri string"),
        search.SEARCH_FIELDS,
    )
    hits_df = search.text_search(
        make_df(spark, [("SEA, the sea",), ("none",)], "query string"),
        terms.term_counts(texts_df),
    )
    common_idf = math.log(1 + 0.5 / 3.5)
    rare_idf = math.log(1 + 2.5 / 1.5)
    synopsis_score = common_idf * 2.2 / 2.8 + rare_idf * 6.6 / 4.8
    title_score = common_idf + rare_idf
    assert_same_rows(
        hits_df.drop("query"),
        [(1, 2, synopsis_score), (2, 1, title_score), (3, 3, common_idf * 2.2 / 1.6)],
    )
    assert [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_physical_plan(hits_df)
    ] == []
    assert "WindowGroupLimit" in get_physical_plan(hits_df)


def test_more_like_this_shuffles_each_posting_once_regardless_of_parallelism(
    spark, monkeypatch
):
    rng = random.Random(4)
    texts = [(mid, " ".join(rng.choices("abcdefghijkl", k=25))) for mid in range(60)]
    corpus = search.compute_bm25_weights(
        terms.pooled_term_counts(make_df(spark, texts, "mid bigint, text string"))
    )
    seeds_df = spark.range(60).selectExpr("id AS mid", "int(1 + id % 7) AS num")
    single_task_rows = collect_rows(search.more_like_this(seeds_df, corpus))
    monkeypatch.setattr(search, "SMALLEST_BLOCK", 5)
    input_sizes = record_tile_input_sizes(monkeypatch, search)
    assert_same_rows(search.more_like_this(seeds_df, corpus), single_task_rows)
    [(n_seeds, n_postings)] = input_sizes
    assert n_seeds > len(single_task_rows) == 60 and n_postings == corpus.counts.count()


def test_fuzzy_join_finds_all_terms_within_max_edit_distance(spark):
    rng = random.Random(1)
    queries, vocabulary = (
        {"".join(rng.choices("ab𝒳", k=rng.randint(1, 9))) for _ in range(250)}
        for _ in range(2)
    )
    expected = [
        (query, term, 1 - distance / max(len(query), len(term)))
        for query in queries
        for term in vocabulary
        if (distance := brute_force.edit_distance(query, term))
        <= (len(query) > 2) + (len(query) > 5)
    ]
    queries_df = make_df(
        spark, [(query,) for query in [*queries, "", None]], "query string"
    )
    assert_same_rows(
        fuzzy.match_fuzzy_terms(
            queries_df, make_df(spark, zip(vocabulary), "term string")
        ),
        expected,
    )


def test_grid_size_accounts_for_ties_at_top_k_cutoff(spark, monkeypatch):
    grid_sizes = []
    original = search._score_candidates

    def record_grid_size(clauses, postings, blocks, shards):
        grid_sizes.append(blocks * shards)
        return original(clauses, postings, blocks, shards)

    monkeypatch.setattr(search, "TILE_CANDIDATES", 50)
    monkeypatch.setattr(search, "_score_candidates", record_grid_size)
    term_counts_df = spark.range(600).selectExpr(
        "'name' AS field", "'sequel' AS term", "id AS mid", "1L AS tf"
    )
    hits_df = search.text_search(
        make_df(spark, [("sequel",)], "query string"), term_counts_df, 3
    )
    assert_same_rows(hits_df.select("rank", "mid"), [(1, 0), (2, 1), (3, 2)])
    assert grid_sizes[0] >= 600 / 50

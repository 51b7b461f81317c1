"""Tests that text neighbour search over champion lists (top-weighted postings) has a per-seed cost independent of shard count."""

import pyarrow as pa

from reelrank.kernels import sparse
from reelrank.operators import approximate, search, terms
from tests.support import assert_same_rows, make_df


def test_search_depth_is_divided_across_shards(spark, monkeypatch):
    texts = [
        (mid, f"the the saga{mid // 5} saga{mid // 5}" + " and" * (mid % 7 // 6))
        for mid in range(60)
    ]
    corpus = search.compute_bm25_weights(
        terms.pooled_term_counts(make_df(spark, texts, "mid bigint, text string")), 35
    )
    exact_df = search.more_like_this(
        spark.range(60).selectExpr("id AS mid", "4 AS num"), corpus
    )
    depths, original = [], search.likeness_lists
    monkeypatch.setattr(
        search,
        "likeness_lists",
        lambda *args: depths.append(args[-1]) or original(*args),
    )
    assert_same_rows(approximate.find_approx_text_neighbours(corpus, 4), exact_df)
    assert corpus.shards == 4 and depths[-1] * corpus.shards == 8 * 4


def test_batched_queries_are_exact_at_full_depth_and_empty_without_postings(
    monkeypatch,
):
    term_mid_pairs = [
        (term, mid)
        for term, step in (("a", 1), ("b", 2), ("c", 5))
        for mid in range(0, 30, step)
    ]
    postings = pa.Table.from_pylist(
        [
            {"term": term, "mid": mid, "weight": 1 + mid % 4 / 3}
            for term, mid in term_mid_pairs
        ]
    )
    terms_per_query = [["a", "b", "c"], ["x"], ["c", "x"], ["b"]] * 3
    queries = pa.Table.from_pylist(
        [
            {
                "query_id": query_id,
                "needed": 1 + query_id % 3 // 2,
                "num": 1 + query_id,
                "terms": query_terms,
                "idfs": [0.5] * len(query_terms),
            }
            for query_id, query_terms in enumerate(terms_per_query)
        ]
    )

    def get_matches(shard, depth):
        return [
            row
            for batch in sparse.match_terms(queries, shard, depth)
            for row in batch.to_pylist()
        ]

    exact_matches = get_matches(postings, None)
    for batch_size in (0, 400, 10**6):
        monkeypatch.setattr(sparse, "CHAMPIONS_AT_ONCE", batch_size)
        assert (
            exact_matches
            and get_matches(postings, 30)
            == get_matches(postings, None)
            == exact_matches
        )
        assert get_matches(postings[:0], 30) == get_matches(postings[:0], None) == []

"""Test that the sketch-based similarity join finds the same connected components as an all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import jaccard, queries, queries_sql
from reelrank.llm.components import connected_components
from reelrank.llm.sketches import NUM_BANDS, ShingleSets, SimilarityCriteria
from reelrank.operators import skew
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def smallest_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(
    rows: list[tuple], similarity: SimilarityCriteria
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, similarity.words)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(sets_with_id, 2)
        if meets_jaccard_threshold(left, right, similarity.percent)
    ]
    roots = smallest_reachable([doc_id for doc_id, _ in shingle_sets], edges)
    return [
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates above and below the threshold, transitive chains, and unrelated texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in [
        (4, 3),
        (12, 6),
        (33, 8),
        (66, 12),
        (130, 70),
        (260, 10),
        (3_000, 3),
    ]:
        original = prose(rng, n_words).split()
        for _ in range(n_copies):
            words = original[: n_words - rng.randint(0, n_words // 12)]
            for _ in range(rng.randint(0, 1 + n_words // 45)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
            texts.append(" ".join(words))
    chain_words = prose(rng, 400).split()
    shared_passage = prose(rng, 70)
    texts += [" ".join(chain_words[start : start + 130]) for start in range(0, 120, 6)]
    return texts + [
        f"{prose(rng, rng.randint(2, 60))} {shared_passage}" for _ in range(40)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        *generate_near_duplicates(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["the same text in a third of all rows"] * 90,
    ]
    base_rows = list(zip(random.Random(2).sample(range(-200, 200), len(texts)), texts))
    return [
        *base_rows,
        base_rows[40],
        (base_rows[20][0], texts[110]),
        (None, texts[40]),
        (None, None),
        (2**62, texts[41]),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityCriteria(3, 90),
        SimilarityCriteria(),
        SimilarityCriteria(1, 40),
        SimilarityCriteria(2, 100),
    ],
)
@pytest.mark.parametrize("seed", range(3))
def test_candidate_filters_have_no_false_negatives(similarity, seed):
    texts = generate_near_duplicates(seed)
    shingle_sets = ShingleSets(pa.array(texts), similarity.words)
    expected_sets = [shingles(text, similarity.words) for text in texts]
    doc_indices, keys = shingle_sets.block_keys(similarity)
    keys_by_doc = [set(keys[doc_indices == i].tolist()) for i in range(len(texts))]
    sketches = shingle_sets.bit_sketches()
    assert shingle_sets.sizes.tolist() == list(map(len, expected_sets))
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            expected_sets[i] ^ expected_sets[j]
        )
        if meets_jaccard_threshold(
            expected_sets[i], expected_sets[j], similarity.percent
        ):
            matches_per_band = Counter(
                key % NUM_BANDS for key in keys_by_doc[i] & keys_by_doc[j]
            )
            assert any(
                n > similarity.spare_keys(band) for band, n in matches_per_band.items()
            )


def test_components_match_brute_force(spark, rows):
    docs_df = documents(spark, rows, "n_shingles", "root", "key")
    expected = brute_force_clusters(rows, SimilarityCriteria(3, 90))
    assert_same_rows(
        jaccard.jaccard_components(docs_df, SimilarityCriteria(3, 90)), expected
    )
    assert 30 < len({row[2] for row in expected}) < 150


def test_components_match_brute_force_with_small_tiles_and_shuffle_joins(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    components_df = jaccard.jaccard_components(
        documents(spark, rows), SimilarityCriteria(), tile_shingles=4_000
    )
    assert_same_rows(components_df, brute_force_clusters(rows, SimilarityCriteria()))


def test_deduplicates_pair_at_exact_threshold_keeping_lowest_id(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [
        (5, " ".join(words)),
        (3, " ".join(words[:20])),
        (4, " ".join(words[5:])),
        (None, " ".join(words)),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, rows, "component_id")
    )
    assert_same_rows(deduplicated_df, [(*row, "clash") for row in rows[1:]])


def test_salts_hot_keys_per_task_but_leaves_two_postings_unsalted():
    keys = np.repeat([7, 8, 9, 10], [500, 4, 3, 1])
    postings = jaccard._salt_hot_keys(keys, np.arange(1, len(keys) + 1)).to_pylist()
    counts = Counter((row["key"], row["salt"] != 0) for row in postings)
    assert counts == {
        (7, False): 2,
        (7, True): 498,
        (8, False): 2,
        (8, True): 2,
        (9, False): 3,
        (10, False): 1,
    }


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (50, 50),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "one bigint, other bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_empty_input(spark):
    assert collect_rows(jaccard.jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.near_duplicate_components(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
        data_dir,
    )

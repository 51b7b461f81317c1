"""Test benchmark leak detection against a brute-force comparison of all document-item pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import latent, queries
from reelrank.llm.decontamination import LeakCriteria, decontaminate, find_leaks
from reelrank.llm.subsequence import LcsMatcher
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for term in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if term == candidate else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def perturb_text(rng: random.Random, text: str, fraction: float) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = rng.choice(["", "other", "quite different"])
    return " ".join(words).upper()


@pytest.mark.parametrize("seed", range(30))
def test_best_overlap_matches_reference_lcs_over_all_windows(seed):
    rng = random.Random(seed)
    pattern, text = (
        rng.choices("abcdefg", k=rng.randint(1, size)) for size in (15, 70)
    )
    window_size = rng.randint(1, 25)
    expected_length = max(
        reference_lcs_length(pattern, text[start : start + window_size])
        for start in range(len(text))
    )
    length, start, end = LcsMatcher(pattern).best_overlap(text, window_size) or (
        0,
        0,
        0,
    )
    assert (
        length == expected_length == reference_lcs_length(pattern, text[start:end])
        and end - start <= window_size
    )


def test_distributed_svd_matches_dense_svd_at_full_rank(spark):
    rng = random.Random(1)
    corpus, items = (
        [" ".join(rng.choices("abcdefghijklmnopqrst", k=70)) for _ in range(n)]
        for n in (60, 9)
    )
    space = latent.fit_latent_space(
        *(documents(spark, enumerate(texts)) for texts in (corpus, items)), rank=20
    )

    tf_matrices = []
    for texts in (corpus, items):
        columns = latent.Passages(pa.array(texts), space.vocabulary).columns()
        tf_matrices.append(
            np.stack([np.bincount(row, minlength=21)[1:] for row in columns])
        )
    idf = np.log(
        (len(np.vstack(tf_matrices)) + 1)
        / ((np.vstack(tf_matrices) > 0).sum(axis=0) + 0.5)
    )
    corpus_energy, item_energy = (((tf > 0) * idf**2).sum() for tf in tf_matrices)
    scale = np.sqrt(
        (1 / latent.QUERY_ENERGY_FRACTION - 1) * item_energy / corpus_energy
    )
    _, singular_values, singular_vectors = np.linalg.svd(
        np.vstack([scale * tf_matrices[0], tf_matrices[1]]) * idf
    )
    assert space.idf[1:] == pytest.approx(idf) and space.values == pytest.approx(
        singular_values, rel=1e-3
    )
    assert np.abs(singular_vectors[:5] @ space.vectors[1:, :5]) == pytest.approx(
        np.eye(5), abs=1e-2
    )


def test_recall_against_brute_force_with_far_more_items_than_dimensions(spark):
    rng, criteria = random.Random(2), LeakCriteria()
    items = [prose(rng, rng.randint(12, 90)) for _ in range(500)]
    injected_leaks = [
        perturb_text(rng, items[i], (0, 0.15, 0.3)[i % 3]) for i in range(90)
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 60))} {leak} {prose(rng, 30)}"
        for leak in injected_leaks + [""] * 30
    ]
    expected = set()
    tokenized_texts = list(map(terms, texts))
    for item_id, item in enumerate(map(terms, items)):
        matcher, window_size, min_length = (
            LcsMatcher(item),
            -(-3 * len(item) // 2),
            criteria.min_share * len(item),
        )
        expected |= {
            (doc_id, item_id)
            for doc_id, text in enumerate(tokenized_texts)
            if matcher.best_overlap(text, window_size, min_length)
        }

    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
        block_bytes=70_000,
    )
    actual = {row[:2] for row in collect_rows(leaks_df)}
    assert expected == {(i, i) for i in range(90)} >= actual
    assert len(actual) >= 0.95 * len(expected) and actual >= {
        (i, i) for i in range(0, 90, 3)
    }


def test_loose_paraphrase_leaks_only_with_answer_and_edge_case_rows_are_preserved(
    spark,
):
    rng = random.Random(3)
    question = prose(rng, 40)
    paraphrase = " ".join(
        word if i % 5 in (0, 1, 3) else "other"
        for i, word in enumerate(question.split())
    )
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                paraphrase,
                f"{question[:40]} {prose(rng, 50)} forty two",
            ]
        ),
        (None, "x"),
    ]
    contaminated_rows = [
        (50, f"{paraphrase} Answer: Forty-two."),
        *[(51, f"{prose(rng, 40_000)} {question}")] * 2,
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows, "item_id", "side")
    items = [
        (7, question, "forty two"),
        (7, question, "forty two"),
        (None, None, None),
        (8, "", "x"),
    ]
    benchmark_df = make_df(spark, items, f"{ITEM_SCHEMA}, answer string")
    leaks_df = find_leaks(docs_df, benchmark_df).drop("cosine")
    assert_same_rows(
        leaks_df,
        [(50, 7, 0.6, True, 0, 39), *[(51, 7, 1.0, False, 40_000, 40_040)] * 2],
    )
    assert_same_rows(
        decontaminate(docs_df, benchmark_df),
        [(*row, "clash", "clash") for row in clean_rows],
    )


def test_flags_any_fifty_term_excerpt_of_long_item_but_not_short_quotations(spark):
    rng = random.Random(4)
    items = [prose(rng, n_words) for n_words in (76, 150, 600, 3_000)]
    texts, expected = [], []
    for item_id, words in enumerate(map(str.split, items)):
        for start in (0, len(words) - 50, *rng.sample(range(len(words) - 50), 16)):
            expected.append((len(texts), item_id))
            for size in (50, 20):
                quotation = " ".join(words[start : start + size])
                texts.append(
                    f"{prose(rng, rng.randint(0, 60))} {quotation} {prose(rng, 40)}"
                )
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


@pytest.mark.parametrize("rows, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_empty_documents_or_benchmark(spark, rows, items):
    assert (
        collect_rows(
            find_leaks(documents(spark, rows), make_df(spark, items, ITEM_SCHEMA))
        )
        == []
    )


def test_query_matches_substring_join_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    substring_join_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    _, expected = run_sql(substring_join_sql, data_dir)
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )

"""Tests for document statistics, the gradient-boosted quality classifier and the unsupervised quality rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import queries, queries_sql
from reelrank.llm.boosting import BoostingSettings, fit_forest, sigmoid
from reelrank.llm.frames import bounded_sample
from reelrank.llm.quality_classifier import score_quality, train_classifier
from reelrank.llm.quality_rules import (
    ABSTAIN,
    AGAINST,
    FOR,
    RULES,
    expectation_maximisation,
    fit_vote_model,
    apply_quality_rules,
)
from reelrank.llm.statistics import COUNT_COLUMNS, document_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAb# \n\n\t\ré|", k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, prose(rng, 200_000), "a b", "c a b", "c"]
        ),
        (None, "x"),
        (None, "x"),
    ]
    stats_df = document_statistics(
        documents(spark, rows, "n_words"), keep=["doc_id", "N_WORDS"]
    )
    assert_same_rows(
        stats_df.select("doc_id", *COUNT_COLUMNS[:5]),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF20C3' AS string) AS text")
    assert collect_rows(
        document_statistics(malformed_df).select("n_words", "word_chars")
    ) == [(2, 3)]


def test_forest_learns_feature_interaction_and_scores_match_tree_traversal():
    samples = np.random.default_rng(1).uniform(-1, 1, (3_000, 3))
    labels = ((samples[:, 0] > 0.2) != (samples[:, 1] > -0.3)).astype(float)
    forest = fit_forest(
        samples[:2_000], labels[:2_000], BoostingSettings(trees=25, depth=3)
    )
    scores = forest.probabilities(samples[2_000:])
    assert ((scores >= 0.5) == labels[2_000:]).mean() > 0.97

    def traverse_tree(row, features, thresholds, leaves) -> float:
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    expected_logits = [
        forest.bias + sum(traverse_tree(row, *tree) for tree in zip(*forest[1:]))
        for row in samples[2_000:2_050]
    ]
    assert scores[:50] == pytest.approx(sigmoid(np.array(expected_logits)))


def test_classifier_generalises_to_unlabelled_documents(spark):
    rng = random.Random(2)
    texts = [
        (prose if doc_id % 4 else junk)(rng, rng.randint(40, 200))
        for doc_id in range(400)
    ]
    stats_df = document_statistics(
        documents(spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[1])])
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(250)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (9_999, 0),
    ]
    forest = train_classifier(
        stats_df, make_df(spark, labels, LABEL_SCHEMA), max_rows=200
    )
    scored = {
        row.doc_id: row
        for row in score_quality(
            stats_df.selectExpr("*", "'x' AS score"), forest
        ).collect()
    }
    assert (
        np.mean(
            [scored[doc_id].predicted == (doc_id % 4 > 0) for doc_id in range(250, 400)]
        )
        > 0.97
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    assert (
        scored[400].score == scored[401].score and scored[None].score == scored[1].score
    )


def test_scores_default_to_one_half_without_labels(spark):
    stats_df = document_statistics(documents(spark, [(1, "some text"), (2, None)]))
    forest = train_classifier(stats_df, make_df(spark, [], LABEL_SCHEMA))
    assert (
        collect_rows(score_quality(stats_df, forest).select("score", "predicted"))
        == [(0.5, 1)] * 2
    )
    assert collect_rows(score_quality(stats_df.limit(0), forest)) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 9_000, 1, n_partitions), 50, "id"))
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_held_out_accuracy_on_sample_tables(spark, samples):
    data_dir = samples / "sf0.01"
    labelled_df = queries.quality_scores(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )


def test_em_recovers_rule_accuracies_from_votes():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.55, 0.9])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(
        (rng.random((len(is_good), len(accuracies))) < accuracies) == is_good,
        FOR,
        AGAINST,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = expectation_maximisation(
        RULES[: len(accuracies)], *np.unique(votes, axis=0, return_counts=True)
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("n_junk", [0, 60])
def test_rules_reject_junk_and_tolerate_single_violation(spark, n_junk):
    rng = random.Random(4)
    good_texts = [prose(rng, rng.randint(60, 300)) for _ in range(200)] + [
        prose(rng, 120) + "\nKa." * 4
    ]
    texts = [
        *good_texts,
        *(junk(rng, 90) for _ in range(n_junk)),
        *EDGE_CASE_TEXTS,
        prose(rng, 49),
    ]
    stats_df = document_statistics(
        documents(spark, enumerate(texts), "kept"), keep=["doc_id", "kept"]
    )
    results = {
        row.doc_id: row
        for row in apply_quality_rules(stats_df, fit_vote_model(stats_df)).collect()
    }
    assert [results[doc_id].kept for doc_id in range(len(texts))] == [
        doc_id < len(good_texts) for doc_id in range(len(texts))
    ]
    assert results[len(good_texts) - 1].objections == "repeated_lines"


def test_rules_handle_empty_input(spark):
    stats_df = document_statistics(documents(spark, []))
    assert collect_rows(apply_quality_rules(stats_df, fit_vote_model(stats_df))) == []


def test_verdicts_match_reference_sql_and_sample_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), queries_sql.BASIC_COUNTS, data_dir
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98

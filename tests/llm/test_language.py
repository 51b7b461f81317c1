"""Test the GRU gradients and language identification on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.gru import GruNetwork
from reelrank.llm.language import identify_languages, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tests.support import make_df, collect_rows

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, prose(rng, 60, lang))
        for lang, n in zip(SYLLABLES, (400, 30, 30))
        for _ in range(n)
    ]
    rows += [(None, prose(rng, 60)), ("aa", None), ("zz", "1 2 3")]
    return train_language_model(
        make_df(spark, rows, LABELLED_TEXT_SCHEMA), rows_per_language=50
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GruNetwork(
        *(param.astype(float) for param in GruNetwork.random(3, 2, rng))
    )
    windows = rng.integers(0, 4, (6, 5))
    classes = rng.integers(0, 2, 5)
    weights = rng.random((6, 5))

    def loss(param_index: int, delta: np.ndarray) -> float:
        perturbed = GruNetwork(
            *(
                param + delta if i == param_index else param
                for i, param in enumerate(network)
            )
        )
        return -(
            weights.T
            * np.log(perturbed.probabilities(windows)[classes, :, np.arange(5)])
        ).sum()

    for param_index, gradient in enumerate(
        network.gradients(windows, classes, weights)
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert loss(param_index, delta) - loss(param_index, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-5
        )


def test_identifies_unseen_texts_and_handles_edge_cases(spark, model):
    rng = random.Random(2)
    cases = [
        (prose(rng, rng.randint(8, 80), lang), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    cases += [(text.upper(), lang) for text, lang in cases[::10]]
    cases += [(prose(rng, 2_000, "aa") + prose(rng, 30_000, "bb"), "bb")]
    cases += [(text, "und") for text in (None, "", " \n", "12 345 ... 😀 ½")]
    rows = [
        *enumerate(text for text, _ in cases),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    predictions = collect_rows(
        identify_languages(documents(spark, rows, "score", "lang"), model)
    )
    assert model.languages == tuple(SYLLABLES) and len(predictions) == len(rows)
    assert sorted(row[:2] for row in predictions if row[0] is not None) == list(
        enumerate(lang for _, lang in cases)
    )
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for _, lang, score in predictions
    )


def test_score_is_independent_of_batch_and_reflects_mixed_languages(model):
    rng = random.Random(3)
    mixed_text = prose(rng, 300, "aa")[:1_000] + " " + prose(rng, 300, "bb")[:1_000]
    (single_score,), (_, batched_score, _) = (
        model.predict(pa.array(texts))[1]
        for texts in ([mixed_text], ["кора", mixed_text, "x"])
    )
    assert (
        single_score == pytest.approx(batched_score, abs=1e-5)
        and 0.4 < single_score < 0.6
    )


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = train_language_model(make_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0.0)]
    assert collect_rows(identify_languages(documents(spark, []), untrained_model)) == []


def test_held_out_accuracy_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )

"""Test PII patterns, belief propagation and the CRF tagger. All names, addresses, numbers and secrets are fictitious."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.crf import CrfModel, FeatureGraph
from reelrank.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
    train_tagger,
)
from reelrank.llm.personal_examples import generate_examples
from reelrank.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import assert_same_rows, collect_rows, run_sql


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub(r"[^0-9]", "", value)

    def is_luhn_valid(number: str) -> bool:
        doubled = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger() -> CrfModel:
    return train_tagger()


def extract_mentions(text: str, tagger: CrfModel) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(pa.array([text]), tagger)[0]
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@...+- ()aZé_",
        "1",
        "0",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "a.b",
        "1.2.",
        "+1 ",
        "555",
    ]
    for _ in range(6_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        assert find_pattern_spans(text) == reference_spans(text)
        seen_kinds |= {span[0] for span in reference_spans(text)}
    assert seen_kinds == set(PATTERN_KINDS)
    assert find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    "skips, tolerance", [([], 1e-4), ([(0, 4)], 0.03)], ids=["chain", "loop"]
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(1)
    crf = CrfModel(rng.normal(size=(3, 5)), 0.6 * rng.normal(size=(2, 3, 3)))
    edges_by_kind = [[(node, node + 1) for node in range(4)], skips]
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        pairwise_score = sum(
            crf.couplings[kind, labels[a], labels[b]]
            for kind in range(2)
            for a, b in edges_by_kind[kind]
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + pairwise_score
        )
    graph = FeatureGraph(
        np.arange(5)[None],
        tuple(tuple(np.array(edges, int).reshape(-1, 2).T) for edges in edges_by_kind),
    )
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_mentions_within_one_document(tagger):
    with_title = "Yesterday Dr. Okonkwo saw them."
    without_title = "Later the nurse called Okonkwo again. Okonkwo agreed."
    text = f"{with_title} {prose(random.Random(2), 500)} {without_title}"
    assert extract_mentions(text, tagger) == [("name", "Okonkwo")] * 3
    assert [
        len(spans)
        for spans in find_spans(pa.array([with_title, without_title]), tagger)
    ] == [1, 0]
    linear_chain_tagger = tagger._replace(
        couplings=tagger.couplings * np.array([1, 0])[:, None, None]
    )
    assert len(extract_mentions(text, linear_chain_tagger)) == 1


@pytest.mark.parametrize("before, after", [(0, 40), (40, 0), (300, 300)])
def test_one_titled_mention_labels_all_other_mentions(tagger, before, after):
    without_title = "Later they met Okonkwo again. Okonkwo agreed. "
    text = f"{without_title * before}Yesterday Dr. Okonkwo saw them. {without_title * after}"
    assert extract_mentions(text, tagger) == [("name", "Okonkwo")] * (
        2 * (before + after) + 1
    )


def test_repetition_alone_does_not_tag_a_name(tagger):
    assert extract_mentions("tomo tomo tomo " + "Anen. " * 700, tagger) == []
    assert (
        extract_mentions("kati | Lopi. | Dakura | sune | moda, | Dakura | rapi", tagger)
        == []
    )


def test_labels_propagate_to_name_variants_but_not_common_words(tagger):
    text = "We asked Dr. Kowalski about it. Then the Kowalskis left, and Kowalsky wrote to Mr. Müller. So Muller came."
    assert [name for _, name in extract_mentions(text, tagger)] == [
        "Kowalski",
        "Kowalskis",
        "Kowalsky",
        "Müller",
        "Muller",
    ]
    assert extract_mentions(
        "We asked Mr. Baker about it, and the bakers agreed.", tagger
    ) == [("name", "Baker")]


def test_name_span_excludes_title_and_number_span_includes_parenthesis(tagger):
    mentions = extract_mentions(
        "Dear Mr. Okafor, call me at (415) 555-0134 or ask Lena Fischer about it.",
        tagger,
    )
    assert mentions == [
        ("name", "Okafor"),
        ("number", "(415) 555-0134"),
        ("name", "Lena Fischer"),
    ]


def test_detects_held_out_examples_without_flagging_clean_texts(tagger):
    texts, gold_spans = zip(*generate_examples(400, seed=99))
    predicted, expected = (
        {
            (row, span)
            for row, spans in enumerate(spans_by_row)
            for span in spans
            if span.kind in ("name", "secret")
        }
        for spans_by_row in (find_spans(pa.array(texts), tagger), gold_spans)
    )
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    rng = random.Random(3)
    clean_texts = [generate(rng, 200) for generate in (prose, junk) * 50]
    clean_texts += [
        "Licensed under the Apache License, Version 2.0.",
        "Was " * 90,
        "Use it. McLeanings is a camelCase word.",
    ]
    assert not any(find_spans(pa.array(clean_texts), tagger))


def test_detects_full_secret_containing_card_number(tagger):
    secret = "068c4111111111111111d35406d6b34bf01ab"
    assert extract_mentions(f'my token = "{secret}"', tagger) == [
        ("secret", secret),
        ("card", "4111111111111111"),
    ]


def test_detection_and_redaction_handle_edge_cases(spark, tagger):
    text = 'é😀 mail 10.0.0.1@host.example, token = "0a1b2c3d4e5f60718293" für 日本 John Smith, 4111 1111 1111 1111'
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    docs_df = documents(spark, rows, "spans", "n_chars")
    spans = [
        ("email", 8, 29),
        ("ip", 8, 16),
        ("secret", 40, 60),
        ("name", 69, 79),
        ("card", 81, 100),
    ]
    assert_same_rows(
        find_personal_data(docs_df, tagger),
        [(doc_id, spans if doc_id is None else []) for doc_id, _ in rows],
    )
    redacted = 'é😀 mail [EMAIL], token = "[SECRET]" für 日本 [NAME], [CARD]'
    expected = [(*row, "clash", "clash") for row in rows[:-2]] + [
        (None, redacted, "clash", str(len(redacted)))
    ] * 2
    assert_same_rows(redact_personal_data(docs_df, tagger), expected)
    assert collect_rows(find_personal_data(documents(spark, []), tagger)) == []
    assert find_spans(pa.array(["", "..."]), tagger) == [[], []]


def test_query_counts_and_digests_match_reference_spans(spark, samples):
    data_dir, expected = str(samples / "sf0.01"), []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", data_dir)[1]:
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS),
                digest,
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )

"""Detect and redact personally identifiable information (PII).

Patterns match PII with a fixed format. A skip-chain conditional random field (CRF) adds names, secrets and other
personal numbers. Its skip edges propagate a label inferred from context to all matching tokens in the same text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from reelrank.llm.crf import CHAIN, CrfModel, train_crf
from reelrank.llm.frames import annotate
from reelrank.llm.personal_examples import generate_examples
from reelrank.llm.personal_graph import N_FEATURES, build_token_graph
from reelrank.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from reelrank.llm.text import TextBlock, concat_ranges

LABELS = ("harmless", "name", "secret", "number")
PII_KINDS = (*PATTERN_KINDS, *LABELS[1:])
NUM_TRAINING_TEXTS = 1_200
MIN_CONFIDENCE = 0.75


def train_tagger(
    extra_examples: Sequence[tuple[str, Sequence[Span]]] = (),
    steps: int = 80,
    l2: float = 0.1,
) -> CrfModel:
    """Train the CRF on synthetic texts plus any ``extra_examples``, whose spans use the kinds in ``LABELS``."""
    texts, spans = zip(*generate_examples(NUM_TRAINING_TEXTS), *extra_examples)
    tagged = _TaggedBlock(pa.array(texts))
    labels = np.zeros(len(tagged.tokens.starts), np.int64)
    for label, kind in enumerate(LABELS):
        labels[
            tagged.tokens_in(
                [
                    [span for span in row_spans if span.kind == kind]
                    for row_spans in spans
                ]
            )
        ] = label
    nodes, graph, _ = build_token_graph(
        tagged.block, tagged.tokens, np.zeros(len(labels), bool)
    )
    return train_crf(graph, labels[nodes], len(LABELS), N_FEATURES, steps, l2)


def find_personal_data(
    docs: DataFrame, tagger: CrfModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and each row's ``spans`` of ``kind, start, end``, sorted by start, then ``PII_KINDS`` order.

    Offsets are in code points and the end is exclusive. A null or empty text has no spans. Spans of different
    kinds may overlap; the CRF only adds spans and never removes pattern matches.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, lambda texts: [find_spans(texts, tagger)], schema, keep_cols)


def redact_personal_data(docs: DataFrame, tagger: CrfModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, and recompute ``n_chars`` if present.

    Overlapping spans are merged into one placeholder. Rows without PII are unchanged, including null values.
    """

    def redact_batch(texts: pa.Array) -> list:
        spans = find_spans(texts, tagger)
        return [
            list(map(_redact_text, texts.to_pylist(), spans)),
            list(map(bool, spans)),
        ]

    nested_df = docs.select(
        struct("*").withField("text", col("text").isNotNull()).alias("row"), "text"
    )
    row = col("row").withField("text", when(col("row.text"), col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("changed"), length).otherwise(col("row.n_chars"))
        )
    return (
        annotate(nested_df, redact_batch, "text string, changed boolean", ["row"])
        .select(row.alias("row"))
        .select("row.*")
    )


def find_spans(texts: pa.Array, tagger: CrfModel) -> list[list[Span]]:
    """Return the PII spans of each text in a batch."""
    tagged = _TaggedBlock(texts)
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        tagged.block.count(tagged.block.is_any("@0123456789"))
    ).tolist():
        spans[row] = find_pattern_spans(texts[row].as_py())

    nodes, graph, families = build_token_graph(
        tagged.block, tagged.tokens, tagged.tokens_in(spans)
    )
    labels = tagger.decode(graph, families, MIN_CONFIDENCE)
    prev_nodes, next_nodes = graph.edges[CHAIN]
    continues_span = np.zeros(len(nodes) + 1, bool)
    continues_span[next_nodes] = labels[prev_nodes] == labels[next_nodes]
    first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
    last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
    for label, (row, start, end) in zip(
        labels[first_nodes], tagged.places(nodes[first_nodes], nodes[last_nodes])
    ):
        spans[row].append(Span(LABELS[label], start, end))
    return [
        sorted(row_spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))
        for row_spans in spans
    ]


class _TaggedBlock:
    """Converts between token indices in a block and code point offsets within its texts."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(texts)
        self.tokens = self.block.terms()
        self._continuations = np.flatnonzero(~self.block.is_first_byte())
        self._origins = self._points(self.block.bounds)

    def tokens_in(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return a boolean mask of the tokens that lie within a span of their text."""
        char_offsets = [
            self._origins[row] + np.array(span[1:])
            for row, row_spans in enumerate(spans)
            for span in row_spans
        ]
        starts, ends = self._bytes(np.array(char_offsets, np.int64).reshape(-1, 2)).T
        first_tokens = np.searchsorted(self.tokens.starts, starts)
        end_tokens = np.searchsorted(self.tokens.ends, ends, "right")
        mask = np.zeros(len(self.tokens.starts), bool)
        mask[concat_ranges(first_tokens, np.maximum(end_tokens - first_tokens, 0))] = (
            True
        )
        return mask

    def places(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[list[int]]:
        """Return ``[row, start, end]`` for each token range.

        A multi-token range whose first token is in parentheses is extended to include the opening parenthesis.
        """
        rows = np.searchsorted(self.tokens.bounds, first_tokens, side="right") - 1
        starts = self.tokens.starts[first_tokens]
        data = self.block.bytes
        starts -= (
            (first_tokens < last_tokens)
            & (data[starts - 1] == ord("("))
            & (data[self.tokens.ends[first_tokens]] == ord(")"))
        )
        char_offsets = (
            self._points(np.stack([starts, self.tokens.ends[last_tokens]]))
            - self._origins[rows]
        )
        return np.vstack([rows, char_offsets]).T.tolist()

    def _points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def _bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return char_offsets + np.searchsorted(
            self._points(self._continuations), char_offsets, side="right"
        )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

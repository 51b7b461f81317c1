"""Test that each pipeline stage takes effect and leaves clean documents unchanged. All personal data is fictitious."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from reelrank.session import stage
from tests.llm.corpus import SYLLABLES, prose
from tests.support import make_arrow_table, assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def write_corpus(data_dir, rows: list[tuple], items: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = None
) -> tuple:
    return doc_id, text, lang, None, len(text or ""), "clash"


def test_each_stage_filters_or_redacts_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        make_document(doc_id, prose(rng, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 12)
    ]
    clean += [
        make_document(None, prose(rng, 90)),
        make_document(50, prose(rng, 20_000)),
        clean[5],
    ]
    benchmark_item = prose(rng, 30)
    pii_template = prose(rng, 60) + " write to {} soon"
    unknown_language = [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, "12 34 !", "aa"),
    ]
    duplicates = [
        make_document(200, clean[0][1]),
        make_document(201, clean[1][1] + " ung"),
    ]
    contaminated = [
        make_document(300, f"{prose(rng, 80)} {benchmark_item} {prose(rng, 80)}")
    ]
    with_pii = [make_document(400, pii_template.format("a.b@mail.example"))]
    redacted = [make_document(400, pii_template.format("[EMAIL]"))]
    data_dir = write_corpus(
        tmp_path,
        clean + unknown_language + duplicates + contaminated + with_pii,
        [(1, benchmark_item), (None, None)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    ]
    for (_, transform), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert_same_rows(docs_df, clean + remaining)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(
        pieces_df.filter("piece = 0").select("doc_id"),
        [row[:1] for row in clean + redacted],
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )

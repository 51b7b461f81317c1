"""Queries that run each operator on a full table, with the signature ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelrank.llm import (
    decontamination,
    html_text,
    jaccard,
    language,
    licenses,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    token_files,
)
from reelrank.llm.frames import held_out
from reelrank.llm.personal_patterns import PATTERN_KINDS
from reelrank.llm.sketches import SimilarityCriteria
from reelrank.llm.statistics import document_statistics
from reelrank.llm.tokenizing import Encoder, read_tokenizer
from reelrank.session import configure, get_shared_dir, stage
from reelrank.sources.files import HadoopDirectory

FILE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table after applying the adaptive query execution settings that the joins rely on."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with Jaccard similarity >= 90% on 3-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"),
        SimilarityCriteria(words=3, percent=90),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained without the labels of the held-out third."""
    stats_df = stage(document_statistics(read_table(spark, data_dir, "documents")))
    forest = quality_classifier.train_classifier(
        stats_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored_df = quality_classifier.score_quality(stats_df, forest)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = HadoopDirectory(spark, get_shared_dir(spark)).create_temporary(
        "reelrank-tokens"
    )
    encoder = Encoder(read_tokenizer(FILE_TOKENIZER))
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, data_dir, "pages")
    return html_text.extract_main_text(
        pages_df, html_text.train_block_classifier(pages_df)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item, with the match evidence."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs_df, benchmark_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    stats_df = stage(document_statistics(read_table(spark, data_dir, "documents")))
    scored_df = quality_rules.apply_quality_rules(
        stats_df, quality_rules.fit_vote_model(stats_df)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "posterior", "objections"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document as a comma-separated string."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "is_license",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the held-out third."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the regex-matched spans, plus all spans serialised as a string."""
    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents"), personal_data.train_tagger()
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset assigned to each document chunk."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs_df: DataFrame) -> DataFrame:
    """Pack ``docs_df`` into sequences of 1,024 tokens, replacing each chunk's token ids with their checksum."""
    chunks_df = packing.chunk_documents(
        docs_df, Encoder(read_tokenizer(PACKING_TOKENIZER))
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )

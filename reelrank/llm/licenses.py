"""Detect licences by the digest of their canonical form, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    flatten,
    from_json,
    inline,
    left,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from reelrank.llm.frames import repartition_texts, sanitize_text
from reelrank.llm.license_texts import LICENSE_DIGESTS, iter_license_texts
from reelrank.operators.skew import broadcast_if_small, lookup_join
from reelrank.session import stage

# Matches a lower-cased copyright line and an optional "all rights reserved" line after it.
COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[ \t#*/;-]*+(?:copyright:?[ \t]*+(?:\(c\)|©|[0-9]{4}|[<\[])|\(c\)[ \t]*+[0-9]{4}|©).*+"
    r"(?:\R[ \t#*/;-]*+all rights reserved\.?[ \t]*+$)?"
)

# Maps spelling variants to their canonical spelling.
SPELLING_REPLACEMENTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Maps regexes to canonical phrases. These phrases vary without changing the terms, mostly by naming the holder.
PHRASE_REPLACEMENTS = {
    "copyright owner": "copyrightholder",
    "neither the names? of.{1,120}?may be used to endorse": "neitherthenameoftheholdermaybeusedtoendorse",
    "software is provided by.{1,80}?as is and any express(?:ed)?": "softwareisprovidedbytheholderasisandanyexpress",
    "in no event shall.{1,80}?be liable": "innoeventshalltheholderbeliable",
}

# Matches a leading clause number. Bullets need no pattern because they are stripped with the punctuation.
CLAUSE_NUMBER_PATTERN = r"(?m)^[ \t#*/;]*+\(?[0-9][.)][ \t]++(?=\p{L})"

# A known text of at least this many bytes is unambiguous, so it matches even with trailing text on its last line.
LONG_TEXT_BYTES = 150
PREFIX_CHARS = 10
MAX_LONG_TEXTS = 20_000
CATALOGUE_SCHEMA = "license: string, opening: string, size: int, digest: string"


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of built-in texts and notices. Union it with a custom one to detect more licences."""
    texts = _table(spark, iter_license_texts(), "license: string, text: string")
    return build_catalogue(texts).unionByName(
        _table(spark, LICENSE_DIGESTS, CATALOGUE_SCHEMA)
    )


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Return ``license, opening, size, digest`` for the canonical form of each ``text`` with a non-null ``license``."""
    segment = col("unit")
    fingerprint_cols = [
        _prefix(segment).alias("opening"),
        octet_length(segment).alias("size"),
        _digest(segment).alias("digest"),
    ]
    canonical_df = texts.select(
        "license", _remove_newlines(canonicalize_text(sanitize_text())).alias("unit")
    )
    return canonical_df.filter("license IS NOT NULL AND unit != ''").select(
        "license", *fingerprint_cols
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``license, text`` from a directory with one file per licence, named after it (e.g. ``EPL-2.0.txt``)."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    files = spark.read.text(directory, wholetext=True)
    return files.select(
        regexp_replace(file_name, r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )


def canonicalize_text(text: Column) -> Column:
    """Normalise text to lower-case letters, digits and newlines, with canonical spellings.

    Copyright lines, holder names and clause numbers are removed.
    """
    text = regexp_replace(
        lower(text), f"{COPYRIGHT_LINE_PATTERN}|{CLAUSE_NUMBER_PATTERN}", ""
    )
    text = regexp_replace(
        replace(replace(text, lit("&"), lit("and")), lit(" ")), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, spelling in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(spelling))
    for variant, phrase in PHRASE_REPLACEMENTS.items():
        text = regexp_replace(text, "(?s)" + variant.replace(" ", r"\n?"), phrase)
    return text


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and ``is_license``, true if a whole text matches.

    The full text is joined to ``known_licenses`` on its digest. So is each paragraph and line, which finds
    notices embedded in other texts. When a line starts with the prefix of a long known text, a substring of
    that text's size is hashed too, which finds a licence in a source file or readme regardless of line wrapping.

    A licence that is only mentioned, truncated or reworded does not match. Null and empty texts never match,
    on either side of the join. Matches are merged across rows with the same ``doc_id``, including null.

    ``known_licenses`` is a catalogue or a table of ``license, text``. The sizes of its long texts are embedded
    in the query plan, so more than ``MAX_LONG_TEXTS`` of them raise ``ValueError``.
    """
    known_licenses = (
        load_builtin_catalogue(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    catalogue = stage(
        (
            build_catalogue(known_licenses)
            if "text" in known_licenses.columns
            else known_licenses
        ).distinct()
    )
    n_entries, max_name_bytes, min_size, max_size = catalogue.agg(
        count("*"), F.max(octet_length("license")), F.min("size"), F.max("size")
    ).first()
    digests = broadcast_if_small(
        catalogue.select("license", "digest"), n_entries, 128 + (max_name_bytes or 0)
    )
    candidates = _hash_candidate_segments(
        repartition_texts(docs),
        min_size or 0,
        max_size or 0,
        _collect_sizes_by_prefix(catalogue),
    )
    return (
        lookup_join(candidates, digests, "digest", "left")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            bool_or(col("entire") & col("license").isNotNull()).alias("is_license"),
        )
    )


def _collect_sizes_by_prefix(catalogue: DataFrame) -> dict[str, list[int]]:
    long_texts = (
        catalogue.filter(col("size") >= LONG_TEXT_BYTES)
        .select("opening", "size")
        .distinct()
    )
    rows = long_texts.limit(MAX_LONG_TEXTS + 1).collect()
    sizes_by_prefix = {}
    if len(rows) > MAX_LONG_TEXTS:
        raise ValueError(f"scan for at most {MAX_LONG_TEXTS} long texts at a time")
    for prefix, size in sorted(rows):
        sizes_by_prefix.setdefault(prefix, []).append(size)
    return sizes_by_prefix


def _hash_candidate_segments(
    texts: DataFrame,
    min_size: int,
    max_size: int,
    sizes_by_prefix: dict[str, list[int]],
) -> DataFrame:
    """Return ``doc_id, entire, digest`` for each full text and each segment of it that could match a known text."""

    def hash_substrings_from_line(line: Column, line_index: Column) -> Column:
        sizes = _collection_literal(sizes_by_prefix, "map<string, array<int>>")[
            _prefix(line)
        ]
        remaining_bytes = array_join(
            F.slice("lines", line_index + 1, array_max(sizes)), ""
        ).cast("binary")
        digests = transform(
            sizes, lambda size: _digest(substring(remaining_bytes, 1, size))
        )
        return when(_prefix(line).isin(*sizes_by_prefix), digests)

    def hash_segment(segment: Column) -> Column:
        return when(
            octet_length(_remove_newlines(segment)).between(min_size, max_size),
            _digest(_remove_newlines(segment)),
        )

    segments = array_except(concat(split("form", "\n\n"), "lines"), array("form"))
    substring_digests = flatten(
        array_compact(transform("lines", hash_substrings_from_line))
    )
    digests = concat(
        array(_digest(_remove_newlines(col("form")))),
        transform(segments, hash_segment),
        substring_digests,
    )
    return (
        texts.select("doc_id", canonicalize_text(col("text")).alias("form"))
        .withColumn("lines", array_remove(split("form", "\n"), ""))
        .select(
            "doc_id",
            posexplode_outer(array_distinct(array_compact(digests))).alias(
                "place", "digest"
            ),
        )
        .select("doc_id", (col("place") == 0).alias("entire"), "digest")
    )


def _table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(f"struct<{schema}>").names
    records = [dict(zip(column_names, row)) for row in rows]
    return spark.range(1).select(
        inline(_collection_literal(records, f"array<struct<{schema}>>"))
    )


def _collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a collection as a single JSON literal, which keeps query planning fast regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def _remove_newlines(text: Column) -> Column:
    return replace(text, lit("\n"))


def _prefix(text: Column) -> Column:
    return left(text, lit(PREFIX_CHARS))


def _digest(text: Column) -> Column:
    return sha2(text, 256)

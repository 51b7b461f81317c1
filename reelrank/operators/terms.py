"""The inverted search index, stored as a table with one row per field, term and movie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, lower

from reelrank.functions.text import words
from reelrank.operators.catalog import get_searchable_tags
from reelrank.operators.skew import (
    anti_join,
    lookup_join,
    matching,
    not_matching,
    semi_join,
)
from reelrank.session import repartition_if_small, stage

CATALOG_FIELDS = ("name", "descri", "genres", "actors", "directors")
TERM_COLUMNS = ["field", "term", "mid", "tf", "dl", "df"]

# These options make Parquet delta-encode each term's ascending movie ids.
TERM_COUNT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#mid": "false",
}


def catalog_texts(
    movies: DataFrame, fields: Sequence[str] = CATALOG_FIELDS
) -> DataFrame:
    """Unpivot the catalog to ``mid, field, text``, with one row per movie and searchable field."""
    return repartition_if_small(movies.select("mid", *fields)).unpivot(
        "mid", list(fields), "field", "text"
    )


def tag_texts(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one ``mid, field, text`` row per tag of a catalog movie, without collecting tags by movie."""
    catalog_tags = lookup_join(tags, movies.select("mid"), "mid", "left_semi")
    return catalog_tags.selectExpr("mid", "'tags' AS field", "tag AS text")


def document_texts(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all searchable text: the catalog fields and each movie's tags."""
    return catalog_texts(movies).unionByName(
        tag_texts(get_searchable_tags(tags), movies)
    )


def explode_terms(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokenise ``text_col`` into one row per lower-cased ``term``, without stemming or stop-word removal."""
    exploded = df.withColumn("term", explode(words(text_col))).drop(text_col)
    return exploded.withColumn("term", lower("term"))


def stage_term_counts(counts: DataFrame) -> DataFrame:
    """Stage term counts sorted by term within partitions, so the files and downstream shuffles compress well."""
    return stage(
        counts.sortWithinPartitions("term", "field", "mid"), **TERM_COUNT_WRITE_OPTIONS
    )


def term_counts(texts: DataFrame) -> DataFrame:
    """Compute term frequencies as ``field, term, mid, tf``. The result is staged because it is always read twice."""
    return stage_term_counts(
        explode_terms(texts).groupBy("term", "mid", "field").agg(expr("count(*) AS tf"))
    )


def pooled_term_counts(texts: DataFrame) -> DataFrame:
    """Compute :func:`term_counts` per document, treating all fields as one."""
    return term_counts(texts.withColumn("field", lit("all")))


def pool_field_counts(counts: DataFrame) -> DataFrame:
    """Aggregate per-field counts into :func:`pooled_term_counts` without rereading the texts."""
    return stage_term_counts(
        counts.groupBy("term", "mid", lit("all").alias("field")).agg(
            expr("sum(tf) AS tf")
        )
    )


def term_stats(texts: DataFrame) -> DataFrame:
    """Build the term table with term frequency ``tf``, field length ``dl`` and document frequency ``df``."""
    counts = term_counts(texts)
    return lookup_join(
        with_field_lengths(counts),
        document_frequencies(counts),
        ["field", "term"],
        "left",
    ).select(TERM_COLUMNS)


def compute_reindex_changes(texts: DataFrame, mids: DataFrame) -> DataFrame:
    """Return the term table changes that replace all terms of the movies in ``mids`` with those in ``texts``."""
    tombstones = mids.selectExpr("mid", "true AS removed")
    return (
        with_field_lengths(term_counts(texts))
        .selectExpr("*", "false AS removed")
        .unionByName(tombstones, True)
    )


def fold_terms(terms: DataFrame, changes: DataFrame, with_df: bool = True) -> DataFrame:
    """Merge batches from :func:`compute_reindex_changes`, replacing each movie's rows with its latest version.

    Each batch has a tombstone per movie, so those few rows identify the latest version. Recomputing ``df`` scans
    all rows a second time, even if the column is dropped later, so it is done only when ``with_df`` is set.
    """
    latest_versions = stage(
        changes.filter("removed").groupBy("mid").agg(expr("max(version) AS version"))
    )
    upserts = lookup_join(
        changes.filter("NOT removed"), latest_versions, ["mid", "version"], "left_semi"
    )
    merged = (
        lookup_join(terms, latest_versions, "mid", "left_anti")
        .unionByName(upserts.select(TERM_COLUMNS))
        .drop("df")
    )
    if not with_df:
        return merged
    return lookup_join(
        merged, document_frequencies(merged), ["field", "term"], "left"
    ).select(TERM_COLUMNS)


def with_field_lengths(counts: DataFrame) -> DataFrame:
    """Add ``dl``, the number of tokens in the movie's field."""
    return lookup_join(
        counts,
        counts.groupBy("field", "mid").agg(expr("sum(tf) AS dl")),
        ["field", "mid"],
        "left",
    )


def document_frequencies(counts: DataFrame) -> DataFrame:
    """Count the movies containing each term in each field, as ``field, term, df``."""
    return counts.groupBy("field", "term").agg(expr("count(*) AS df"))


def refresh_term_stats(
    terms: DataFrame, added_texts: DataFrame, removed_mids: DataFrame
) -> DataFrame:
    """Incrementally update the term table, indexing ``added_texts`` and deleting the movies in ``removed_mids``.

    Only the added texts are tokenised. Lengths are recomputed only for the fields they extend, and
    document frequencies only for the terms of those fields and of the removed movies.
    """
    removed_mids = stage(removed_mids.select("mid").distinct())
    added_counts = term_counts(anti_join(added_texts, removed_mids))
    changed_fields = added_counts.select("field", "mid")
    combined = (
        matching(terms, changed_fields)
        .select(added_counts.columns)
        .unionByName(added_counts)
    )
    updated_counts = stage(
        combined.groupBy("field", "term", "mid").agg(expr("sum(tf) AS tf"))
    )
    retained = not_matching(anti_join(terms, removed_mids), changed_fields)

    term_keys = ["field", "term"]
    affected_terms = updated_counts.select(term_keys).union(
        semi_join(terms, removed_mids).select(term_keys)
    )
    doc_freqs = document_frequencies(
        retained.select(term_keys).union(updated_counts.select(term_keys))
    )
    new_doc_freqs = stage(
        matching(doc_freqs, affected_terms).withColumnRenamed("df", "new_df")
    )
    merged = lookup_join(
        retained.unionByName(
            with_field_lengths(updated_counts), allowMissingColumns=True
        ),
        new_doc_freqs,
        term_keys,
        "left",
    )
    return merged.withColumn("df", coalesce("new_df", "df")).select(TERM_COLUMNS)


def diff_term_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the terms whose document frequency or total term frequency differs between two term tables."""
    combined = before.withColumn("later", lit(False)).unionByName(
        after.withColumn("later", lit(True))
    )
    totals = combined.groupBy("field", "term").agg(
        expr("count_if(NOT later) AS df_before"),
        expr("count_if(later) AS df_after"),
        expr("sum(if(later, 0, tf)) AS tf_before"),
        expr("sum(if(later, tf, 0)) AS tf_after"),
    )
    return totals.filter("df_before != df_after OR tf_before != tf_after")

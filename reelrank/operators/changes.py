"""Merge batches of changes into the rating, tag and movie tables.

Changes are ordered by arrival (``seq``), never by their own ``ts``. The ``fold_*`` functions merge
the net changes of multiple batches, each identified by its ``version``.

Each feed numbers its ratings independently. An *era* is a run of batches from a single feed, so ratings
are ordered by ``(era, seq)``, even if the batches within an era arrive out of order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from reelrank.operators.catalog import MOVIE_TEXT_COLUMNS
from reelrank.operators.lookups import with_account
from reelrank.operators.ranking import first_n_per_key
from reelrank.operators.skew import (
    anti_join,
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    not_matching,
    repeat_rows,
    semi_join,
)
from reelrank.session import stage

RATING_FIELDS = ["uid", "mid", "score", "ts"]
TAG_KEY = ["uid", "mid", "tag"]

# When a (uid, mid) pair has several stored ratings, a re-rating updates the first one in this order.
RERATING_ORDER = "struct(ts, rerated IS NOT TRUE, score)"


class ValidationResult(NamedTuple):
    """Input split into valid rows and rejected rows, which carry a ``reason``."""

    accepted: DataFrame
    refused: DataFrame


def split_by_reason(df: DataFrame) -> ValidationResult:
    """Split rows into valid (null ``reason``) and rejected (non-null ``reason``)."""
    return ValidationResult(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return the rating events in which every required field is non-null."""
    return events.filter(
        " AND ".join(f"{field} IS NOT NULL" for field in RATING_FIELDS)
    )


def validate_events(events: DataFrame) -> ValidationResult:
    """Reject rating events with a null required field, reporting the first such field as the ``reason``."""
    reason = " ".join(
        f"WHEN {field} IS NULL THEN 'missing_{field}'" for field in RATING_FIELDS
    )
    rejected = split_by_reason(
        events.withColumn("reason", expr(f"CASE {reason} END"))
    ).refused
    return ValidationResult(filter_complete_events(events), rejected)


def compute_net_ratings(events: DataFrame, era: int = 0) -> DataFrame:
    """Aggregate complete events per user and movie, keeping the last score and the first event's timestamp."""
    return events.groupBy("uid", "mid").agg(
        expr("max_by(score, seq) AS score"),
        expr("min_by(ts, seq) AS ts"),
        expr(f"struct({era} AS era, min(seq) AS seq) AS first_event"),
        expr(f"struct({era} AS era, max(seq) AS seq) AS last_event"),
    )


def upsert_ratings(ratings: DataFrame, events: DataFrame, era: int = 0) -> DataFrame:
    """Upsert complete ``events`` into the rating table and label each row with its ``outcome``.

    A new ``(uid, mid)`` pair is 'inserted'. For an existing pair, exactly one row (the first by timestamp
    and score) is 'updated': it takes the new score and keeps its timestamp. All other rows, including its
    duplicates, are 'kept'. The updated row is flagged as ``rerated`` so that later batches select it again
    regardless of its new score. Late events produce the same result as if they had arrived in order.
    For a small batch, the table is only scanned, never shuffled.
    """
    return _merge_ratings(ratings, compute_net_ratings(events, era))


def compute_rating_changes(existing: DataFrame, net_ratings: DataFrame) -> DataFrame:
    """Return the new ``score, ts`` and previous ``old_score, old_ts`` for each pair from :func:`compute_net_ratings`.

    ``existing`` holds the stored rows and unmerged changes for those pairs. The old values are null for a new
    pair, and ``first_seq`` is the ``seq`` of the pair's first event in the batch.
    """

    def build_state_aggs(rows: str, prefix: str) -> list[Column]:
        filter_sql = f"FILTER (WHERE {rows})"
        score = f"max_by(score, last_event) {filter_sql}, min_by(score, {RERATING_ORDER}) {filter_sql}"
        ts = f"min(ts) FILTER (WHERE first_event IS NULL), min_by(ts, first_event) {filter_sql}"
        return [
            expr(f"coalesce({score}) AS {prefix}score"),
            expr(f"coalesce({ts}) AS {prefix}ts"),
        ]

    combined = existing.unionByName(
        net_ratings.withColumn("first_seq", col("first_event.seq")),
        allowMissingColumns=True,
    )
    first_seq = expr("min(first_seq) AS first_seq")
    return combined.groupBy("uid", "mid").agg(
        *build_state_aggs("true", ""),
        *build_state_aggs("first_seq IS NULL", "old_"),
        first_seq,
    )


def compact_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, treating duplicates as re-ratings: earliest ``ts``, latest score, ``n_rows``."""
    return ratings.groupBy("uid", "mid").agg(
        expr("max(struct(ts, score)).score AS score"),
        expr("min(ts) AS ts"),
        expr("count(*) AS n_rows"),
    )


def validate_tag_requests(requests: DataFrame, users: DataFrame) -> ValidationResult:
    """Convert tag requests to ``seq, uid, mid, tag, ts``, rejecting any without an account, movie id or tag."""
    reason = expr("""CASE WHEN uid IS NULL THEN 'unknown_account'
                WHEN mid IS NULL THEN 'missing_mid'
                WHEN arg IS NULL THEN 'missing_tag' END""")
    valid, rejected = split_by_reason(
        with_account(requests, users, how="left").withColumn("reason", reason)
    )
    return ValidationResult(
        valid.selectExpr("seq", "uid", "mid", "arg AS tag", "ts"), rejected
    )


def append_tags(tags: DataFrame, additions: DataFrame) -> DataFrame:
    """Append rows to the tag table without deduplicating."""
    return tags.unionByName(additions.select(tags.columns))


def append_doc_tags(documents: DataFrame, additions: DataFrame) -> DataFrame:
    """Append new tags to each search document's ``tags`` in arrival order, keeping duplicates."""
    suffixes = additions.groupBy("mid").agg(
        expr(
            "array_join(sort_array(collect_list(struct(seq, tag))).tag, '|') AS suffix"
        )
    )
    joined = documents.join(suffixes, "mid", "left")
    return joined.withColumn(
        "tags", expr("coalesce(concat(tags, '|', suffix), tags, suffix)")
    ).drop("suffix")


def compute_net_tag_changes(additions: DataFrame, removals: DataFrame) -> DataFrame:
    """Return a batch's net changes: tombstones for ``removed`` keys, plus additions that were not later removed."""
    last_removals = (
        removals.dropna(subset=TAG_KEY)
        .groupBy(TAG_KEY)
        .agg(expr("max(seq) AS removed_at"))
    )
    net_additions = lookup_join(additions, last_removals, TAG_KEY, "left").filter(
        "removed_at IS NULL OR removed_at < seq"
    )
    return net_additions.selectExpr(
        *TAG_KEY, "ts", "seq", "false AS removed"
    ).unionByName(
        last_removals.selectExpr(*TAG_KEY, "true AS removed"), allowMissingColumns=True
    )


def delete_by_key(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove all rows that match a row of ``keys``. Deletes do not cascade."""
    return not_matching(table, keys)


def deduplicate_movies(incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming movies by id, keeping the row with the greatest raw ``line``.

    Lines of a distributed file are unordered, so a deterministic tiebreaker must be based on their content.
    """
    return first_n_per_key(incoming, ["mid"], "line DESC", 1).select(
        "mid", *MOVIE_TEXT_COLUMNS
    )


def upsert_catalog(movies: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` (one row per id) into the catalog. ``outcome`` is 'inserted', 'updated' or 'kept'."""
    text_struct = f"struct({', '.join(MOVIE_TEXT_COLUMNS)})"
    old = movies.selectExpr("mid", f"{text_struct} AS old")
    new = incoming.selectExpr("mid", f"{text_struct} AS new")
    outcome = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR new <=> old THEN 'kept' ELSE 'updated' END"
    merged = old.join(new, "mid", "full").selectExpr(
        "mid", "coalesce(new, old) AS texts", f"{outcome} AS outcome"
    )
    return merged.select("mid", "texts.*", "outcome")


def fold_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge batches from :func:`compute_net_ratings` into the rating table."""
    net_ratings = changes.groupBy("uid", "mid").agg(
        expr("max_by(score, last_event) AS score"),
        expr("min_by(ts, first_event) AS ts"),
        expr("min(first_event) AS first_event"),
        expr("max(last_event) AS last_event"),
    )
    return _merge_ratings(ratings, net_ratings).drop("outcome")


def fold_tags(tags: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge batches from :func:`compute_net_tag_changes`. A removal deletes matching rows of all earlier versions."""
    last_removals = (
        changes.filter("removed")
        .groupBy(TAG_KEY)
        .agg(expr("max(version) AS removed_in"))
    )
    all_tags = append_tags(
        tags.withColumn("version", expr("0L")), changes.filter("NOT removed")
    )
    joined = lookup_join(
        all_tags, last_removals, TAG_KEY, "left", find_hot_keys(all_tags, *TAG_KEY)
    )
    return joined.filter("removed_in IS NULL OR removed_in <= version").select(
        tags.columns
    )


def fold_by_key(rows: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Merge batches of full-row changes into a table with one row per ``key``, keeping the latest version."""
    latest = first_n_per_key(changes, key, "version DESC", 1, "age").filter(
        "NOT removed"
    )
    unchanged = rows.join(changes.select(key), key, "left_anti")
    return unchanged.select(rows.columns).unionByName(latest.select(rows.columns))


def _merge_ratings(ratings: DataFrame, net_ratings: DataFrame) -> DataFrame:
    changes = stage(net_ratings)
    n_changes = changes.count()
    is_rerated = expr(
        "coalesce(rerated, false)" if "rerated" in ratings.columns else "false"
    )
    missing_fields = [
        field for field in changes.schema[-2:] if field.name not in ratings.columns
    ]
    ratings = ratings.withColumns(
        {
            "rerated": is_rerated,
            **{field.name: lit(None).cast(field.dataType) for field in missing_fields},
        }
    )
    ratings = ratings.select(*RATING_FIELDS, "rerated", "first_event", "last_event")

    matched = semi_join(
        ratings, broadcast_if_small(changes.select("uid", "mid"), n_changes)
    )
    first_ratings = stage(
        matched.groupBy(ratings.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy("uid", "mid")
        .agg(
            expr(
                f"min_by(struct(score, ts, rerated, first_event, last_event, copies), {RERATING_ORDER}) AS old"
            )
        )
    )
    targets = first_ratings.select("uid", "mid", "old.*")
    unchanged = anti_join(
        ratings,
        broadcast_if_small(targets.select(*RATING_FIELDS, "rerated"), n_changes),
    )
    duplicates = repeat_rows(targets.withColumn("copies", expr("copies - 1"))).drop(
        "copy"
    )
    is_earliest = "old IS NULL OR first_event < old.first_event"
    upserted = changes.join(first_ratings, ["uid", "mid"], "left").selectExpr(
        "uid",
        "mid",
        "if(old.last_event > last_event, old.score, score) AS score",
        f"if({is_earliest}, ts, old.ts) AS ts",
        "old IS NOT NULL AS rerated",
        f"if({is_earliest}, first_event, old.first_event) AS first_event",
        "greatest(last_event, old.last_event) AS last_event",
        "if(old IS NULL, 'inserted', 'updated') AS outcome",
    )
    return (
        unchanged.unionByName(duplicates)
        .withColumn("outcome", lit("kept"))
        .unionByName(upserted)
    )

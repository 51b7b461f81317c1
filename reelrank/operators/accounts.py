"""Apply registrations, genre preferences and deletions to the account table. Usernames are matched exactly."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from reelrank.functions.text import comma_pieces, name_id
from reelrank.operators.changes import ValidationResult, split_by_reason
from reelrank.operators.history import ROWS_PER_SLICE, with_previous_value
from reelrank.operators.lookups import filter_by_kind
from reelrank.operators.skew import lookup_join
from reelrank.session import materialize

ACCOUNT_REQUEST_KINDS = ("register", "pref", "remove_user")

# A request's rejection reason, or null if valid. ``present`` is whether the account exists just before the request.
REJECTION_REASON_SQL = """CASE WHEN username IS NULL THEN 'missing_username'
                  WHEN kind = 'register' THEN if(present, 'name_taken', NULL)
                  WHEN NOT present THEN 'unknown_account'
                  WHEN kind = 'pref' AND arg IS NULL THEN 'missing_genres' END"""

# Collects an account's accepted genre preferences in arrival order. All are appended to its ``pref_genres`` array.
PREFERENCES_AGG_SQL = "sort_array(collect_list(struct(seq, pieces)) FILTER (WHERE kind = 'pref')) AS choices"


class AccountUpdate(NamedTuple):
    """The resulting account rows, and the rejected requests with their ``reason``."""

    users: DataFrame
    refused: DataFrame


def register_users(users: DataFrame, requests: DataFrame) -> AccountUpdate:
    """Apply 'register' requests, accepting the earliest for each available username. User ids may collide."""
    signups = filter_by_kind(requests, "register")
    first_seqs = signups.groupBy("username").agg(expr("min(seq) AS first_seq"))
    accepted, rejected = _validate_requests(
        lookup_join(signups, first_seqs, "username", "left"),
        users,
        "stored OR seq > first_seq",
    )
    return AccountUpdate(
        users.unionByName(accepted.select("username", *_new_account_columns("ts"))),
        rejected,
    )


def add_preferences(users: DataFrame, requests: DataFrame) -> AccountUpdate:
    """Apply 'pref' requests: append the selected genres as is and clear ``is_first``."""
    accepted, rejected = _validate_requests(
        filter_by_kind(requests, "pref"), users, "stored"
    )
    prefs = (
        accepted.withColumn("pieces", comma_pieces("arg"))
        .groupBy("username")
        .agg(expr(PREFERENCES_AGG_SQL))
    )
    return AccountUpdate(
        _apply_preferences(users.join(prefs, "username", "left")), rejected
    )


def compute_account_changes(
    users: DataFrame, requests: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> AccountUpdate:
    """Compute the net effect of interleaved requests: one row per changed account, with a ``removed`` flag.

    Requests can be validated in parallel, because a username exists after any registration and does not
    exist after any deletion, whether or not that request was rejected.
    """
    requests = filter_by_kind(requests, *ACCOUNT_REQUEST_KINDS)
    exists_after_sql = (
        "CASE kind WHEN 'register' THEN true WHEN 'remove_user' THEN false END"
    )
    with_state = with_previous_value(
        requests.filter("username IS NOT NULL"),
        "username",
        exists_after_sql,
        rows_per_slice,
    )
    with_state = with_state.unionByName(
        requests.filter("username IS NULL"), allowMissingColumns=True
    )
    accepted, rejected = _validate_requests(
        with_state, users, "coalesce(previous, stored)"
    )

    last_removals = (
        filter_by_kind(accepted, "remove_user")
        .groupBy("username")
        .agg(expr("max(seq) AS removed_at"))
    )
    effective = lookup_join(accepted, last_removals, "username", "left").filter(
        "removed_at IS NULL OR removed_at <= seq"
    )
    net_changes = (
        effective.withColumn("pieces", comma_pieces("arg"))
        .groupBy("username")
        .agg(
            expr("every(kind = 'remove_user') AS removed"),
            expr("max(ts) FILTER (WHERE kind = 'register') AS signed_up"),
            expr(PREFERENCES_AGG_SQL),
        )
    )
    existing = users.selectExpr(
        "username", "struct(uid, is_first, ts, pref_genres) AS account"
    )
    account = when(isnull("signed_up"), col("account")).otherwise(
        struct(*_new_account_columns("signed_up"))
    )
    changed = net_changes.join(existing, "username", "left").withColumn(
        "account", account
    )
    return AccountUpdate(
        _apply_preferences(
            changed.select("username", "account.*", "removed", "choices")
        ),
        rejected,
    )


def _validate_requests(
    requests: DataFrame, users: DataFrame, exists_sql: str
) -> ValidationResult:
    """Split requests into accepted and rejected. The predicate ``exists_sql`` may reference the ``stored`` flag."""
    flagged = lookup_join(
        requests, users.selectExpr("username", "true AS stored"), "username", "left"
    )
    with_state = flagged.fillna({"stored": False}).withColumn(
        "present", expr(exists_sql)
    )
    return split_by_reason(
        materialize(with_state.withColumn("reason", expr(REJECTION_REASON_SQL)))
    )


def _new_account_columns(ts_col: str) -> list[Column]:
    default_exprs = (
        "true AS is_first",
        f"{ts_col} AS ts",
        "CAST(array() AS array<string>) AS pref_genres",
    )
    return [name_id("username").alias("uid"), *map(expr, default_exprs)]


def _apply_preferences(accounts: DataFrame) -> DataFrame:
    has_prefs = "coalesce(array_size(choices), 0) > 0"
    genres = f"if({has_prefs}, concat(coalesce(pref_genres, array()), flatten(choices.pieces)), pref_genres)"
    updated = accounts.withColumns(
        {"is_first": expr(f"is_first AND NOT {has_prefs}"), "pref_genres": expr(genres)}
    )
    return updated.drop("choices")

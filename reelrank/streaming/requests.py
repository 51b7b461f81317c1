"""Streaming jobs that apply site requests to the account, tag and catalog tables in ``seq`` order.

A late request is rejected as ``out_of_order`` if a newer request for the same account, or the same movie
and tag, has already been processed. All other late requests are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank import tables
from reelrank.operators.accounts import ACCOUNT_REQUEST_KINDS, compute_account_changes
from reelrank.operators.changes import compute_net_tag_changes, validate_tag_requests
from reelrank.operators.lookups import filter_by_kind
from reelrank.plans.intake import TAG_LEDGER, IngestBatch
from reelrank.plans.publishing import plan_catalog_writes, refresh_stale_tables
from reelrank.session import materialize, stage
from reelrank.sources.store import Store, TableWrite
from reelrank.streaming.runner import BATCH_INTERVAL, start_stream


def start_account_stream(
    store: Store, requests: DataFrame, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Merge sign-ups, genre preferences and deletions into the account table, and record rejected requests."""

    def build_writes(batch: IngestBatch) -> list[TableWrite]:
        account_changes, rejected_df = compute_account_changes(
            _lookup_batch_accounts(store, batch), batch.rows
        )
        return [
            tables.USERS.merge(account_changes),
            tables.REFUSED_ACCOUNT_REQUESTS.append(batch.with_overtaken(rejected_df)),
        ]

    account_requests = filter_by_kind(requests, *ACCOUNT_REQUEST_KINDS)
    return start_stream(
        store,
        "account_requests",
        account_requests,
        build_writes,
        interval,
        ordered_by=["username"],
    )


def start_tag_stream(
    store: Store, requests: DataFrame, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Merge tag additions and removals into the tag table. A removal deletes only rows that exist as of its ``seq``.

    The search documents and term statistics, if present in the store, are updated with every batch.
    """
    return _start_catalog_stream(
        store,
        "tag_requests",
        filter_by_kind(requests, "newtag", "remove_tag"),
        interval,
    )


def start_catalog_stream(
    store: Store, requests: DataFrame, interval: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Like :func:`start_tag_stream`, but also delete removed movies from the catalog, search index and genre lists."""
    catalog_requests = filter_by_kind(requests, "newtag", "remove_tag", "remove_movie")
    return _start_catalog_stream(store, "catalog_requests", catalog_requests, interval)


def _start_catalog_stream(
    store: Store, name: str, requests: DataFrame, interval: str | None
) -> StreamingQuery:
    def build_writes(batch: IngestBatch) -> list[TableWrite]:
        additions, rejected_df = validate_tag_requests(
            filter_by_kind(batch.rows, "newtag"), _lookup_batch_accounts(store, batch)
        )
        removals = filter_by_kind(batch.rows, "remove_tag").selectExpr(
            "seq", "uid", "mid", "arg AS tag"
        )
        tag_changes = stage(compute_net_tag_changes(additions, removals))
        movie_removals = filter_by_kind(batch.rows, "remove_movie")
        writes = plan_catalog_writes(
            store,
            tag_changes,
            None if movie_removals.isEmpty() else movie_removals.select("mid"),
        )
        return [
            *writes,
            tables.REFUSED_TAG_REQUESTS.append(batch.with_overtaken(rejected_df)),
        ]

    refresh_stale_tables(store)
    return start_stream(
        store,
        name,
        requests,
        build_writes,
        interval,
        ordered_by=["mid", "arg"],
        ledger=TAG_LEDGER,
    )


def _lookup_batch_accounts(store: Store, batch: IngestBatch) -> DataFrame:
    return materialize(
        store.read(tables.USERS, batch.rows.select("username").distinct())
    )

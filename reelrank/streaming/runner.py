"""Run streaming queries against a store with exactly-once micro-batch commits."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.plans.intake import IngestBatch, ingest_batch
from reelrank.session import is_small, materialize
from reelrank.sources.store import Store, TableWrite

log = logging.getLogger(__name__)

BATCH_INTERVAL = "2 seconds"
TRIGGER_AVAILABLE_NOW = None


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    build_writes: Callable[[IngestBatch], list[TableWrite]],
    interval: str | None = BATCH_INTERVAL,
    ordered_by: Sequence[str] = (),
    marks: Mapping[str, Any] | None = None,
    ledger: str | None = None,
    build_report: Callable[[DataFrame, IngestBatch], TableWrite] | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes returned by ``build_writes`` for each micro-batch's new rows.

    The query triggers every ``interval`` or, if that is None, processes all available data and stops.
    The batch ID is committed with the writes and any extra ``marks``, so a batch that Spark replays after
    a failure is skipped if it was already applied. Rows redelivered in a different batch are deduplicated
    by :func:`ingest_batch`; streams that read the same feed may share its ``ledger``.
    ``build_report`` creates an additional write from the raw micro-batch and its ingested batch.
    """
    batch_id_key = f"stream:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        last_batch_id = snapshot.mark(batch_id_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"stream {name} has lost its progress: batch {last_batch_id} is stored, {batch_id} offered"
            )
        if batch_id == last_batch_id:
            return
        # The batch is read several times. Rereading its files is cheaper than materializing if they are known to be small.
        batch_df = batch_df if is_small(batch_df) else materialize(batch_df)
        batch = ingest_batch(store, ledger or name, batch_df, ordered_by)
        log.info("%s: batch %d has %d new rows", name, batch_id, batch.size)
        writes = [*build_writes(batch), batch.record] if batch.size else []
        writes += [build_report(batch_df, batch)] if build_report else []
        store.commit(
            *writes,
            marks={batch_id_key: batch_id, **batch.marks, **(marks or {})},
            since=snapshot,
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.progress_folder(name)
    )
    return with_trigger(writer, interval).start()


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of ``interval``, or an available-now trigger if it is None."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )

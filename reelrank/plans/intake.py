"""Idempotent ingestion: filter out input that a job has already processed, regardless of batch arrival order.

Along with its tables, a job commits a ledger of processed ``seq`` values and their maximum as a high-water
mark. Most batches lie entirely above the mark and are accepted without reading the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from reelrank import tables
from reelrank.operators.skew import lookup_join
from reelrank.session import stage
from reelrank.sources.store import Store, TableWrite

RATING_EPOCH_MARKER = "rating_era"
EVENT_FEED = "rating_events"
TAG_LEDGER = "tag_requests"


class IngestBatch(NamedTuple):
    """The unprocessed rows of a batch: ``rows`` to apply, and out-of-order ``overtaken`` rows to quarantine with a ``reason``.

    ``size`` counts both. The ledger write ``record`` and ``marks`` must be committed together with the job's output.
    """

    rows: DataFrame
    overtaken: DataFrame | None
    size: int
    record: TableWrite
    marks: dict[str, Any]

    def with_overtaken(self, rejected: DataFrame) -> DataFrame:
        """Return all rows to quarantine: the job's ``rejected`` rows plus any out-of-order rows."""
        return (
            rejected
            if self.overtaken is None
            else self.overtaken.unionByName(rejected, allowMissingColumns=True)
        )


def ingest_batch(
    store: Store, job: str, batch: DataFrame, ordering_keys: Sequence[str] = ()
) -> IngestBatch:
    """Return the rows of ``batch`` that ``job`` has not yet processed.

    If ``ordering_keys`` is given, rows with the same key must be applied in ``seq`` order. A row is out of order
    when a later row with that key has already been processed.
    """
    n_rows, n_with_seq, min_seq, max_seq = batch.selectExpr(
        "count(*)", "count(seq)", "min(seq)", "max(seq)"
    ).first()
    if n_with_seq < n_rows:
        raise ValueError(f"{n_rows - n_with_seq} rows for {job} have no seq")
    ledger = tables.ledger(job)
    high_water_mark = store.mark(job)
    new_rows = batch.withColumn(
        "subject", xxhash64(*ordering_keys) if ordering_keys else lit(None).cast("long")
    )
    if not n_rows or high_water_mark is None or min_seq > high_water_mark:
        return IngestBatch(
            batch,
            None,
            n_rows,
            ledger.append(new_rows),
            {job: max_seq} if n_rows else {},
        )

    processed = store.read(ledger).filter(col("seq") >= min_seq)
    new_rows = new_rows.join(
        processed.filter(col("seq") <= max_seq), "seq", "left_anti"
    )
    latest_per_key = (
        processed.filter("subject IS NOT NULL")
        .groupBy("subject")
        .agg(F.max("seq").alias("latest"))
    )
    classified = (
        lookup_join(new_rows, latest_per_key, "subject", "left")
        if ordering_keys
        else new_rows.withColumn("latest", col("seq"))
    )
    classified = stage(
        classified.withColumn("reason", expr("if(seq < latest, 'out_of_order', NULL)"))
    )
    accepted = classified.filter("reason IS NULL").select(batch.columns)
    out_of_order = classified.filter("reason IS NOT NULL").select(
        *batch.columns, "reason"
    )
    return IngestBatch(
        accepted,
        out_of_order,
        classified.count(),
        ledger.append(classified),
        {job: max(high_water_mark, max_seq)},
    )


def get_rating_epoch(store: Store, feed: str) -> tuple[int, dict[str, Any]]:
    """Return the epoch for new ratings from ``feed`` and the mark to commit. Switching feeds increments the epoch."""
    previous = store.mark(RATING_EPOCH_MARKER, {"feed": feed, "era": 0})
    epoch = previous["era"] + (previous["feed"] != feed)
    return epoch, {RATING_EPOCH_MARKER: {"feed": feed, "era": epoch}}

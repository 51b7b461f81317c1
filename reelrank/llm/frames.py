"""DataFrame helpers for processing text in Arrow batches and drawing bounded samples for classifier training."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.operators.skew import broadcast_if_small
from reelrank.session import repartition_if_small, stage

BLOCK_BYTES = 2**20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_900_000
ROW_BYTES = 128
HASH_RANGE = 2**40
SUM_WIDTH = 32


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaned with :func:`sanitize_text`."""
    return _limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and repartition if needed to use all cores."""
    return repartition_if_small(select_id_and_text(docs))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of ``text``, so memory depends only on the longest text."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // block_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` and return the resulting columns as a DataFrame."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch(list(func(block)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    source: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns that ``func`` computes from each block of texts."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        quoted_col(name) for name in keep if name.lower() not in added_schema.names
    ]
    aliased_cols = [
        column.alias(f"kept_{i}") for i, column in enumerate(passthrough_cols)
    ]
    input_df = repartition_if_small(
        _limit_arrow_batch_size(docs).select(
            *aliased_cols, sanitize_text(source).alias("text")
        )
    )
    output_schema = StructType([*docs.select(passthrough_cols).schema, *added_schema])
    return map_blocks(
        input_df,
        lambda block: [*block.columns[:-1], *func(block["text"])],
        output_schema,
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df`` (null-safe). Small id sets are broadcast to avoid shuffling texts."""
    return _join_on_doc_id(docs, ids_df, "left_semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids_df``. This is the complement of :func:`semi_join_ids`."""
    return _join_on_doc_id(docs, ids_df, "left_anti")


def sum_over_blocks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate all blocks into an array of ``shape``. Tasks compute partial sums, which Spark then aggregates."""
    size = int(np.prod(shape))
    n_rows = -(-size // SUM_WIDTH)
    value_cols = [f"cell_{i}" for i in range(SUM_WIDTH)]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((n_rows, SUM_WIDTH))
        for block in blocks(batches):
            accumulate(acc.reshape(-1)[:size].reshape(shape), block)
        nonzero_rows = np.flatnonzero(acc.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *acc[nonzero_rows].T.copy()], ["place", *value_cols]
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["place long", *(f"{name} double" for name in value_cols)]),
    )
    row_indices, *sums = (
        partial_sums.groupBy("place").sum(*value_cols).toArrow().columns
    )
    total = np.zeros((n_rows, SUM_WIDTH))
    total[row_indices.to_numpy()] = np.column_stack(sums)
    return total.reshape(-1)[:size].reshape(shape)


def sample_by_hash(df: DataFrame, expected_rows: float, *keys: str) -> DataFrame:
    """Deterministically sample about ``expected_rows`` rows by hashing ``keys``."""
    return df.where(
        _hash_bucket(keys)
        < int(min(1.0, expected_rows / max(df.count(), 1)) * HASH_RANGE)
    )


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows. Downsampling first keeps the sort input near ``limit`` for any number of tasks."""
    return (
        sample_by_hash(df, 1.1 * limit + 100, *keys)
        .orderBy(_hash_bucket(keys), xxhash64(*df.columns))
        .limit(limit)
    )


def held_out() -> Column:
    """Flag the holdout set: a third of all documents, chosen by CRC-32 of ``doc_id``, that no model may train on."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def _limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few blocks unless already configured. The JVM and Python each buffer a whole batch."""
    if docs.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return docs


def _join_on_doc_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    distinct_ids = stage(ids_df.select("doc_id").distinct())
    distinct_ids = broadcast_if_small(distinct_ids, distinct_ids.count())
    return docs.join(
        distinct_ids, docs["doc_id"].eqNullSafe(distinct_ids["doc_id"]), how
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(HASH_RANGE))

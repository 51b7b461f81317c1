"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.llm.frames import map_blocks, quoted_col, repartition_texts
from reelrank.llm.packing_plan import PackingPattern, plan_sequences
from reelrank.llm.text import split_at_offsets, owners, concat_ranges
from reelrank.llm.tokenizing import Encoder
from reelrank.operators.skew import broadcast_if_small
from reelrank.session import get_shuffle_partitions, stage

SEQUENCE_CAPACITY = 1024
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise and chunk documents into rows of ``doc_id, piece, start, length, ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A document that exceeds the capacity
    is split into full chunks, except for the first, which holds the remainder. A null or empty text yields one
    chunk containing the end-of-text token. Duplicate rows each get their own chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, doc_offsets = encoder.encode(batch["text"])
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        doc_index = owners(n_chunks)
        chunk_index = concat_ranges(0, n_chunks)
        chunk_offsets = np.append(
            0,
            doc_offsets[doc_index + 1]
            - (n_chunks[doc_index] - 1 - chunk_index) * capacity,
        )
        chunk_bytes = split_at_offsets(
            token_ids, chunk_offsets * token_ids.itemsize, pa.large_binary()
        )
        return [
            batch["doc_id"].take(doc_index),
            chunk_index,
            chunk_offsets[:-1] - doc_offsets[doc_index],
            np.diff(chunk_offsets),
            chunk_bytes,
        ]

    return map_blocks(
        repartition_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, replacing columns of those names.

    A single packing plan is built for the whole table from its length histogram, which has at most ``capacity``
    rows. Chunks of equal length are interchangeable, so each is assigned a slot by its rank within that length,
    ordered by row hash. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    passthrough_cols = [
        quoted_col(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    staged_df = stage(chunks.select("length", struct(*passthrough_cols).alias("row")))
    patterns = plan_sequences(
        dict(staged_df.groupBy("length").count().collect()), capacity
    )
    return (
        _rank_within_length(staged_df)
        .join(_build_slot_table(chunks.sparkSession, patterns), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Sharded to avoid skew, as full chunks can dominate the table."""
    n_shards = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("lot", xxhash64("row")).withColumn(
        "shard", pmod("lot", lit(n_shards))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        df.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("lot")
    )
    return df.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return one row per pattern and length, mapping a range of ranks to its first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.lengths.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * pattern.copies,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * pattern.copies
            offset += per_sequence * length
        sequence_id += pattern.copies
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return broadcast_if_small(
        spark.createDataFrame(pa.table(list(columns), names=SLOT_COLUMNS)), len(slots)
    )

"""Streaming sources: a directory of files, a Kafka topic, or a table replayed in ``seq`` order."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    percentile_approx,
    pmod,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import StructType

from reelrank.session import compute_block_count, create_scratch_path

REPLAY_BATCHES = 3
PARTITION_BITS = 16
MIN_ROWS_PER_FILE = 20_000
MAX_ROWS_PER_FILE = 5_000_000


def read_feed(
    spark: SparkSession,
    source: str,
    schema: str | StructType,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a stream from ``source``, either a directory (oldest files first) or a Kafka topic.

    Reading a topic requires Spark's Kafka connector.
    """
    reader = spark.readStream.format(format).options(**(options or {}))
    if format == "kafka":
        return parse_kafka_records(reader.option("subscribe", source).load(), schema)
    return reader.schema(schema).load(source)


def parse_kafka_records(records: DataFrame, schema: str | StructType) -> DataFrame:
    """Parse Kafka records into ``schema``, reading values as text for a single payload column and as JSON otherwise.

    ``seq`` is unique and increases within each partition. It reflects arrival order per user,
    provided that the producer keys its records by user.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    metadata_by_name = {
        "seq": encode_topic_seq("partition", "offset"),
        "topic_partition": col("partition").alias("topic_partition"),
        "topic_offset": col("offset").alias("topic_offset"),
    }
    payload_schema = StructType(
        [column for column in struct_type if column.name not in metadata_by_name]
    )
    metadata_cols = [
        metadata_by_name[name] for name in struct_type.names if name in metadata_by_name
    ]
    payload = col("value").cast("string")
    if len(payload_schema) == 1:
        return records.select(*metadata_cols, payload.alias(payload_schema.names[0]))
    return (
        records.select(
            *metadata_cols, from_json(payload, payload_schema).alias("fields")
        )
        .select("*", "fields.*")
        .drop("fields")
    )


def encode_topic_seq(partition: str, offset: str) -> Column:
    """Encode a Kafka record's partition and offset as a single ``seq`` value."""
    return (shiftleft(offset, PARTITION_BITS) + col(partition)).alias("seq")


def decode_topic_seq(seq: str) -> list[Column]:
    """Decode a ``seq`` from :func:`encode_topic_seq` into ``topic_partition`` and ``topic_offset``."""
    partition = pmod(seq, lit(2**PARTITION_BITS)).cast("int")
    return [
        partition.alias("topic_partition"),
        shiftright(seq, PARTITION_BITS).alias("topic_offset"),
    ]


def replay_as_stream(
    df: DataFrame, feed_dir: str | None = None, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Append ``df`` to ``feed_dir`` (a new directory by default) and stream it in micro-batches of ascending ``seq``.

    Batches are written sequentially with the same number of files each, so reading that many files
    per trigger never mixes two batches. Drain the feed before appending again.
    """
    spark, seq = df.sparkSession, col("seq")
    feed_dir = feed_dir or create_scratch_path(spark, "feed")
    quantiles = [index / batches for index in range(1, batches + 1)]
    n_rows, boundaries = df.select(
        count("*"), percentile_approx(seq, quantiles)
    ).first()
    files_per_batch = compute_block_count(
        spark, n_rows // batches, MIN_ROWS_PER_FILE, MAX_ROWS_PER_FILE
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or []))[:-1], None]
    ):
        batch_df = df if lower_bound is None else df.filter(seq > lower_bound)
        batch_df = (
            batch_df if upper_bound is None else batch_df.filter(seq <= upper_bound)
        )
        batch_df.repartition(files_per_batch, seq).write.mode("append").parquet(
            feed_dir
        )
    return read_feed(
        spark, feed_dir, df.schema, options={"maxFilesPerTrigger": str(files_per_batch)}
    )

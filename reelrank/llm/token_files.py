"""Write a corpus as seekable files of token ids, and read all or some of its documents back.

Tasks access the directory through PyArrow, so it can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, xxhash64

from reelrank.llm.frames import blocks, select_id_and_text
from reelrank.llm.seekable import FrameReader, FrameWriter
from reelrank.llm.tokenizing import Encoder
from reelrank.operators.skew import matching
from reelrank.session import get_shuffle_partitions

MAX_FILE_BYTES = 256 * 2**20
MAX_DOCS_PER_FILE = 500_000
BATCH_TOKENS = 2**20
MANIFEST = "manifest"


def write_token_files(
    docs: DataFrame, output_dir: str, encoder: Encoder, file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Tokenize each row and write the token ids to files in ``output_dir``, sorted by ascending ``doc_id``.

    A null or empty text is encoded as just the EOS token. Null ``doc_id`` values sort first, and rows with
    duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest.

    Each task attempt writes to unique file names, and only the attempt that Spark commits is recorded in the
    manifest, so readers never open partial output from a lost executor. The write fails if the directory
    already has a manifest.
    """
    bytes_per_token = 2 if encoder.largest_id < 2**16 else 4

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_dir)
        file_system.create_dir(root)
        documents = _encode_batches(batches, encoder)
        for file_index, first_doc in enumerate(documents):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.zst"
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=2**20
            ) as stream:
                writer = FrameWriter(stream, bytes_per_token)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.append(doc_id, token_ids)
                    if (
                        writer.n_bytes >= file_bytes
                        or writer.n_documents >= MAX_DOCS_PER_FILE
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_keys = ["doc_id", xxhash64("text")]
    (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
        .write.parquet(f"{output_dir}/{MANIFEST}")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for all documents, or only those whose ``doc_id`` is in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    Only the frames of the returned documents are fetched and decompressed. A corrupt frame fails the job.
    """

    def list_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, reader in _open_token_files(batches, input_dir):
            n = len(reader.doc_ids)
            columns = [
                pa.repeat(row["file"], n),
                pa.repeat(row["start"], n),
                np.arange(n),
                pa.array(reader.doc_ids),
            ]
            yield pa.record_batch(columns, ["file", "start", "frame", "doc_id"])

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, reader in _open_token_files(batches, input_dir):
            sizes = np.diff(reader.token_bounds)
            frames = (
                np.sort(row["frames"]) if "frames" in row else np.arange(len(sizes))
            )
            for chunk in np.split(
                frames,
                np.flatnonzero(np.diff(np.cumsum(sizes[frames]) // BATCH_TOKENS)) + 1,
            ):
                ids = pa.array(
                    [ids.astype("<u4").tobytes() for ids in reader.documents(chunk)],
                    pa.binary(),
                )
                columns = [
                    pa.array(reader.doc_ids[chunk]),
                    row["start"] + reader.token_bounds[chunk],
                    sizes[chunk],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = _read_manifest_with_offsets(spark, input_dir)
    if doc_ids is not None:
        frames = files.mapInArrow(
            list_frames, "file string, start long, frame long, doc_id long"
        )
        matched_frames = matching(frames, doc_ids.select("doc_id"))
        files = matched_frames.groupBy("file", "start").agg(
            collect_list("frame").alias("frames")
        )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_manifest_with_offsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each file with its starting token offset. The unpartitioned window covers just one small row per file."""
    manifest = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return manifest.select("file", start_offset.alias("start")).repartition(
        get_shuffle_partitions(spark)
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, np.ndarray]]:
    for block in blocks(batches):
        token_ids, offsets = encoder.encode(block["text"])
        yield from zip(block["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]))


def _open_token_files(
    batches: Iterable[pa.RecordBatch], input_dir: str
) -> Iterator[tuple[dict, FrameReader]]:
    file_system, root = FileSystem.from_uri(input_dir)
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            with file_system.open_input_file(f"{root}/{row['file']}") as stream:
                yield row, FrameReader(stream)

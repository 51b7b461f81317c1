"""Read and write token files in the seekable Zstandard format, with one independent frame per document.

    frame of document 0 | frame of document 1 | ... | document index | seek table

The last two are skippable frames, so any Zstandard tool decompresses a file to raw little-endian token ids. The
document index stores the token id width, the number of leading documents with a null id, and each ``doc_id``.
The seek table stores each frame's compressed size, uncompressed size and checksum, and ends in a fixed-size footer.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from reelrank.llm.text import counts_to_offsets

# Magic numbers and struct layouts of the seekable format; the index uses the first skippable-frame magic number.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_HEADER = "<II"
INDEX_HEADER = "<II"
ENTRY = "<III"
FOOTER = "<IBI"


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends documents to a stream. Documents with a null ``doc_id`` must be written first."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1):
        self.n_documents = self.n_tokens = self.n_bytes = 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._n_unnamed = 0
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = bytearray()

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(uncompressed), uncompressed)
        self._doc_ids += struct.pack("<q", doc_id or 0)
        self._n_unnamed += doc_id is None
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document index and the seek table."""
        index = (
            struct.pack(INDEX_HEADER, self._id_bytes, self._n_unnamed) + self._doc_ids
        )
        self._write(
            _build_skippable_frame(INDEX_MAGIC, index + xxhash.xxh64_digest(index)), b""
        )
        footer = struct.pack(FOOTER, self.n_documents + 1, CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.n_bytes += len(frame)


class FrameReader:
    """Loads the seek table and document index on open, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        table_end = stream.seek(0, 2) - struct.calcsize(FOOTER)
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(table_end, table_end + struct.calcsize(FOOTER))
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        seek_table = self._read(
            table_end - n_frames * struct.calcsize(ENTRY), table_end
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = counts_to_offsets(compressed_sizes).tolist()

        index = self._read(
            self._offsets[-2] + struct.calcsize(FRAME_HEADER), self._offsets[-1]
        )
        if xxhash.xxh64_digest(index[:-8]) != index[-8:]:
            raise CorruptTokenFile("the document index does not match its checksum")
        self._id_bytes, n_null_ids = struct.unpack_from(INDEX_HEADER, index)
        doc_ids = np.frombuffer(index[struct.calcsize(INDEX_HEADER) : -8], "<i8")
        self.doc_ids = np.ma.masked_array(doc_ids, np.arange(len(doc_ids)) < n_null_ids)
        self.token_bounds = counts_to_offsets(uncompressed_sizes[:-1] // self._id_bytes)

    def documents(self, frames: np.ndarray) -> list[np.ndarray]:
        """Return the token ids in the given frames, verifying checksums. Consecutive frames are fetched in one read."""
        decompressor = zstandard.ZstdDecompressor()
        token_arrays = []
        for run in (
            np.split(frames, np.flatnonzero(np.diff(frames) != 1) + 1)
            if len(frames)
            else []
        ):
            base_offset = self._offsets[run[0]]
            compressed = memoryview(self._read(base_offset, self._offsets[run[-1] + 1]))
            for frame in run.tolist():
                start = self._offsets[frame] - base_offset
                end = self._offsets[frame + 1] - base_offset
                try:
                    uncompressed = decompressor.decompress(compressed[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptTokenFile(
                        f"frame {frame} cannot be unpacked"
                    ) from error
                if _checksum(uncompressed) != self._checksums[frame]:
                    raise CorruptTokenFile(f"frame {frame} does not match its checksum")
                token_arrays.append(np.frombuffer(uncompressed, f"<u{self._id_bytes}"))
        return token_arrays

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("the file is shorter than its seek table")
        self._stream.seek(start)
        return self._stream.read(end - start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(FRAME_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF

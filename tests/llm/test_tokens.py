"""Tests that token ids match the reference tokenizer, round-trip through files and pack into sequences without gaps."""

import io
import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelrank.llm import packing, queries, tokenizing
from reelrank.llm.packing_plan import best_fit_decreasing, plan_sequences
from reelrank.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, make_df, collect_rows, run_sql

TEXT_FRAGMENTS = [
    *"aZ9'.,!éÉíßà×日😀 \n\t\r\x1c\x85\xa0 　́Σİ",
    "  ",
    "'s",
    "'ll",
    " word",
    "<|endoftext|>",
]


def reference_encode(definition: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def packed_sequence_lengths(patterns) -> list[int]:
    return sorted(
        sum(length * count for length, count in lengths.items())
        for lengths, copies in patterns
        for _ in range(copies)
    )


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 2_000)
    rng = random.Random(1)
    encoder = Encoder(read_tokenizer(name))
    assert encoder.wordwise
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(900)]
        for _ in range(4)
    ]
    for texts in [[""], EDGE_CASE_TEXTS[1:], *batches]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_encode(encoder.definition, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer(queries.PACKING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    text = "one,two.\nthree four"
    assert [encoder.encode(pa.array([text]))[0].tolist()] == reference_encode(
        encoder.definition, [text]
    )


@pytest.fixture
def token_file() -> tuple[bytes, list[np.ndarray]]:
    stream = io.BytesIO()
    token_ids = list(np.random.default_rng(1).integers(0, 70_000, (40, 500)))
    writer = FrameWriter(stream, id_bytes=4)
    for index, ids in enumerate(token_ids):
        writer.append(index or None, ids)
    writer.finish()
    return stream.getvalue(), token_ids


def test_standard_zstandard_reader_decompresses_token_file(token_file):
    content, token_ids = token_file
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == as_bytes(token_ids)


def test_corruption_is_detected_and_isolated_to_affected_frame(token_file):
    content, token_ids = token_file
    # Deliberately corrupt one byte of the first frame.
    reader = FrameReader(
        io.BytesIO(content[:300] + bytes([content[300] ^ 1]) + content[301:])
    )
    assert reader.doc_ids.tolist() == [None, *range(1, 40)]
    assert np.array_equal(
        reader.documents(np.array([1, 2, 39])),
        [token_ids[index] for index in (1, 2, 39)],
    )
    with pytest.raises(CorruptTokenFile, match="frame 0"):
        reader.documents(np.array([0]))
    for corrupted in (
        content[:-3],
        content[:4],
        content[:-600] + b"x" + content[-599:],
    ):
        with pytest.raises(CorruptTokenFile):
            FrameReader(io.BytesIO(corrupted))


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    rng = random.Random(2)
    encoder = Encoder(read_tokenizer(queries.FILE_TOKENIZER))
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 300)) for _ in range(60))]
    rows = [
        (None, "no id"),
        *zip(range(-20, 500, 7), texts),
        (2**40, "twice"),
        (2**40, "twice"),
    ]
    write_token_files(
        documents(spark, rng.sample(rows, len(rows)), "ids"),
        str(tmp_path),
        encoder,
        file_bytes=3_000,
    )

    ids = reference_encode(encoder.definition, [text for _, text in rows])
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), as_bytes(doc_tokens))
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]
    assert len(list(tmp_path.glob("*.zst"))) > 5
    (tmp_path / "tokens-0000000-00000-lostattempt.zst").write_bytes(
        b"left by a lost executor"
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    requested_ids_df = make_df(
        spark, [(1,), (1,), (400,), (2,), (None,), (2**40,)], "doc_id bigint"
    )
    expected_subset = [row for row in expected if row[0] in (1, 400, 2**40)]
    assert_same_rows(
        read_token_files(spark, str(tmp_path), requested_ids_df), expected_subset
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), str(tmp_path), encoder)


def test_token_files_and_packing_handle_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Encoder(read_tokenizer(queries.FILE_TOKENIZER)),
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    assert collect_rows(queries.packing_layout(documents(spark, []))) == []


@pytest.mark.parametrize("seed", range(8))
def test_plan_uses_each_chunk_once_and_best_fit_matches_reference(seed):
    rng = random.Random(seed)
    length_counts = Counter(
        rng.randint(1, rng.choice([12, 40, 100])) for _ in range(rng.randint(1, 400))
    )
    bin_sizes = []
    for length in sorted(length_counts.elements(), reverse=True):
        best_fit_size = max(
            (size for size in bin_sizes if size + length <= 100), default=0
        )
        if best_fit_size:
            bin_sizes.remove(best_fit_size)
        bin_sizes.append(best_fit_size + length)
    assert packed_sequence_lengths(best_fit_decreasing(length_counts, 100)) == sorted(
        bin_sizes
    )

    patterns = plan_sequences(length_counts, 100)
    used_counts = Counter()
    for lengths, copies in patterns:
        used_counts.update(
            {length: count * copies for length, count in lengths.items()}
        )
    assert (
        used_counts == length_counts and max(packed_sequence_lengths(patterns)) <= 100
    )


def test_exact_complements_need_fewer_sequences_than_best_fit():
    length_counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sum(pattern.copies for pattern in plan_sequences(length_counts, 100))
        == 9 * 10**9
    )
    assert (
        sum(pattern.copies for pattern in best_fit_decreasing(length_counts, 100))
        == 11 * 10**9
    )
    with pytest.raises(ValueError, match="from 1 to 100"):
        plan_sequences({101: 1}, 100)


def test_packed_sequences_contain_each_token_once_without_gaps(spark):
    rng = random.Random(3)
    encoder = Encoder(read_tokenizer(queries.PACKING_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(prose(rng, rng.randint(1, 70)) for _ in range(150)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(7_000, "a row that is repeated")] * 70,
    ]
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_encode(encoder.definition, [text for _, text in rows])
    ):
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [
            (doc_id, index, start, end - start, as_bytes(ids[start:end]))
            for index, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    chunks_df = packing.chunk_documents(documents(spark, rows, "length"), encoder, 64)
    packed_df = packing.pack_sequences(
        chunks_df.selectExpr("*", "0 AS rank", "'x' AS offset"), 64
    )
    assert_same_rows(packed_df.select(chunks_df.columns), expected)
    sequences = {}
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert (
            4 * row.offset
            == len(sequences.setdefault(row.sequence_id, b""))
            <= 4 * (64 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert_same_rows(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"),
        sequences.items(),
    )
    assert len(sequences) <= 1.01 * sum(row[3] for row in expected) / 64 + 1


def test_token_queries_match_reference_tokenizer_on_sample_tables(spark, samples):
    data_dir = str(samples / "sf0.001")
    doc_ids, texts = zip(
        *run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir)[1]
    )
    ids = reference_encode(read_tokenizer(queries.FILE_TOKENIZER), texts)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(as_bytes, ids)),
    )
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)

    ids = dict(
        zip(doc_ids, reference_encode(read_tokenizer(queries.PACKING_TOKENIZER), texts))
    )
    chunks = queries.packed_pieces(spark, data_dir).collect()
    assert sum(row.length for row in chunks) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(as_bytes(ids[row.doc_id][row.start :][: row.length]))
        for row in chunks
    )

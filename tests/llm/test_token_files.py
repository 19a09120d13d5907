"""Round-trip tests for token files against the reference tokenizer, using synthetic text and corruption."""

import io
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from survey_lake.llm import queries
from survey_lake.llm.token_encoding import CachingEncoder, read_tokenizer
from survey_lake.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from survey_lake.llm.token_frames import CorruptTokenFileError, FrameReader, FrameWriter
from tests.compare import assert_same_rows, sorted_column_values, frame, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_exported_rows,
    assign_random_ids,
    generate_text,
)

TEXT_FRAGMENTS = [
    *EDGE_CASE_TEXTS[1:],
    "'s",
    "'",
    "S",
    "Σ",
    "\u0301",
    "\xa0",
    "\u2000",
    "\x1f",
    "\v",
    "\a",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_stream(rows, encode, end_id):
    offset = 0
    for doc_id, text in sorted(rows):
        token_ids = np.array([*encode(text), end_id], "<u4")
        yield {
            "doc_id": doc_id,
            "start": offset,
            "n_tokens": len(token_ids),
            "ids": token_ids.tobytes(),
        }
        offset += len(token_ids)


def build_token_file(tokenized_docs, frame_tokens):
    stream = io.BytesIO()
    writer = FrameWriter(stream, 2, frame_tokens, level=3)
    for doc_id, token_ids in enumerate(tokenized_docs):
        writer.add(doc_id, token_ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_reference_tokenizer(name, by_words):
    rng = random.Random(1)
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = CachingEncoder(definition, max_words=300)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.by_words == by_words
    for _ in range(20):
        texts = [
            "".join(
                rng.choices(
                    [*TEXT_FRAGMENTS, generate_text(rng, 3)], k=rng.randrange(12)
                )
            )
            for _ in range(60)
        ] + [None]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(["left out", *texts])[1:]).to_pylist() == expected
        )


def test_random_access_reads_only_required_frames():
    class CountingStream(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    rng = np.random.default_rng(1)
    tokenized_docs = [
        rng.integers(0, 1 << 16, size)
        for size in [*rng.integers(0, 90, 300), 100, 1000, 0]
    ]
    stream = CountingStream(build_token_file(tokenized_docs, frame_tokens=100))
    reader = FrameReader(stream)
    for index in rng.permutation(len(tokenized_docs)):
        stream.n_read = 0
        assert reader.ids(index).tolist() == tokenized_docs[index].tolist()
        assert stream.n_read <= 2.2 * max(len(tokenized_docs[index]), 100)


def test_corrupt_file_never_returns_incorrect_token_ids():
    tokenized_docs = [np.arange(size) % 7 for size in (30, 5, 120)]
    content = build_token_file(tokenized_docs, frame_tokens=50)
    n_detected = 0
    bit_flips = [
        (offset, bytes([byte ^ mask]))
        for offset, byte in enumerate(content)
        for mask in (1, 64)
    ]
    flipped = [
        content[:offset] + byte + content[offset + 1 :] for offset, byte in bit_flips
    ]
    for corrupted in [
        *flipped,
        *[content[:end] for end in range(len(content))],
        content[1:],
    ]:
        try:
            reader = FrameReader(io.BytesIO(corrupted))
            actual = {
                doc_id: reader.ids(index).tolist()
                for index, doc_id in enumerate(reader.doc_ids)
            }
        except CorruptTokenFileError:
            n_detected += 1
        else:
            assert actual == {
                doc_id: token_ids.tolist()
                for doc_id, token_ids in enumerate(tokenized_docs)
            }
    assert n_detected > 2.5 * len(content)


@pytest.mark.parametrize(("end_id", "width"), [(1, 2), (70_000, 4)])
def test_full_and_filtered_reads_preserve_document_order(
    spark, tmp_path, definition, encode, end_id, width
):
    rng = random.Random(end_id)
    output_dir = str(tmp_path / "with space")
    rows = assign_random_ids(
        rng,
        [
            *[generate_text(rng, rng.randrange(60)) for _ in range(200)],
            *EDGE_CASE_TEXTS * 2,
            generate_text(rng, 60_000),
        ],
    )
    layout = TokenFileLayout(frame_tokens=256, file_tokens=1500, file_documents=12)
    files_df = write_tokens(
        documents(spark, rows), output_dir, definition, end_id, layout
    )
    expected = list(expected_token_stream(rows, encode, end_id))
    assert_same_rows(read_tokens(spark, output_dir), expected)

    paths = sorted(Path(output_dir, "tokens").iterdir())
    assert (
        sorted_column_values(files_df, "file") == [path.name for path in paths]
        and len(paths) > 16
    )
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in paths))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{width}").astype(
        "<u4"
    ).tobytes() == b"".join(row["ids"] for row in expected)

    paths[0].write_bytes(paths[0].read_bytes()[:-1])
    subset = expected[20::17]
    doc_ids_df = frame(spark, [*subset, *subset, {}, {"doc_id": 10**9}], "doc_id long")
    assert_same_rows(read_tokens(spark, output_dir, doc_ids_df), subset)
    with pytest.raises(PythonException, match="does not end in a seek table"):
        read_tokens(spark, output_dir).collect()


def test_duplicate_and_null_ids_are_ordered_deterministically(
    spark, tmp_path, definition
):
    rows = [
        (1, "same"),
        (1, "same"),
        (1, "other words"),
        (1, None),
        (None, "b"),
        (None, "a a"),
        (0, "first"),
    ]
    results = []
    for name, docs_df in {
        "a": documents(spark, rows),
        "b": documents(spark, rows[::-1]).coalesce(1),
    }.items():
        write_tokens(docs_df, str(tmp_path / name), definition, 1)
        results.append(
            records(read_tokens(spark, str(tmp_path / name)).toArrow().sort_by("start"))
        )
    assert results[0] == results[1]
    assert [row["doc_id"] for row in results[0]] == [None, None, 0, 1, 1, 1, 1]


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path, definition):
    assert write_tokens(documents(spark, []), str(tmp_path), definition, 1).count() == 0
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path), definition, 1)


def test_stored_tokens_query_matches_reference(spark, small, encode):
    rows = [
        (row["doc_id"], row["text"]) for row in read_exported_rows(small, "documents")
    ]
    expected = list(expected_token_stream(rows, encode, 1))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    assert_same_rows(queries.stored_tokens(spark, small), expected)

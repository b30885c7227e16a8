"""Test that token files round-trip exactly, using the tokenizers library and a plain Zstandard reader as references."""

import io
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from starcast.errors import IncompleteOutputError
from starcast.llm import word_memory
from starcast.llm.corpus import WORD_TOKENIZER, tokenizer_path
from starcast.llm.seekable import DamagedFile, FrameReader, FrameWriter
from starcast.llm.token_files import (
    TokenEncoder,
    TokenFormat,
    read_token_files,
    write_token_files,
)
from starcast.session import create_local_df
from tests.helpers import assert_rows_equal, session_conf
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
PLAIN_ROWS = [(i * 37 % 100 + 100, generate_text(i), None, None) for i in range(100)]


def encode_token_bytes(tokenizer_name, rows, eos_id):
    texts = [row[1] or "" for row in rows]
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + PLAIN_ROWS
    output_dir = tmp_path / "with space"
    token_format = TokenFormat(
        tokenizer_path(WORD_TOKENIZER), 2, by_word=True, file_bytes=1000
    )
    with session_conf(spark, {"spark.sql.adaptive.enabled": False}):
        write_token_files(documents(spark, rows), str(output_dir), token_format)
    files = sorted((output_dir / "tokens").glob("*.zst"))
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "tokens" / "00000000-000000-0.zst").write_bytes(b"half a file")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = zip(
        [row[0] for row in rows], encode_token_bytes(WORD_TOKENIZER, rows, 2)
    )
    assert_rows_equal([(row.doc_id, row.packed_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(files) > 8
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        row.packed_ids for row in actual
    )


def test_word_encoding_handles_cache_overflow_and_embedded_separators(monkeypatch):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", 30)
    path = tokenizer_path(WORD_TOKENIZER)
    texts = ["~", "a ~ b c~d ~~ e~", f"{'long' * 20} \u00a0 x {'long' * 20}"]
    rows = [*PLAIN_ROWS, *enumerate(texts), *EDGE_CASE_DOCUMENTS[:8]]
    encoder = TokenEncoder(
        Path(path).read_text(encoding="utf-8"), TokenFormat(path, 2, by_word=True)
    )
    encoded = [
        np.frombuffer(encoder((row[1] or "").encode()), encoder.id_type) for row in rows
    ]
    assert [ids.astype("<u4").tobytes() for ids in encoded] == encode_token_bytes(
        WORD_TOKENIZER, rows, 2
    )


def test_reads_only_requested_frames(spark, tmp_path):
    token_format = TokenFormat(tokenizer_path(BYTE_TOKENIZER), end_id=70_000)
    write_token_files(documents(spark, PLAIN_ROWS), str(tmp_path), token_format)
    first_file = min((tmp_path / "tokens").glob("*.zst"))
    # Deliberately corrupt the first document's frame.
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])

    requested_ids_df = create_local_df(
        spark, [(137,), (137,), (999,), (None,)], "doc_id long"
    )
    (row,) = read_token_files(spark, str(tmp_path), requested_ids_df).collect()
    assert [row.packed_ids] == encode_token_bytes(
        BYTE_TOKENIZER, PLAIN_ROWS[1:2], 70_000
    )
    with pytest.raises(Exception, match="DamagedFile"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, PLAIN_ROWS), str(tmp_path), token_format)


def test_detects_corrupt_or_truncated_files():
    file = io.BytesIO()
    writer = FrameWriter(file, level=3)
    assert [writer.add(content) for content in (b"first", b"second")] == [0, 1]
    writer.finish()
    # Corrupt the payload in a way that still decompresses.
    reader = FrameReader(io.BytesIO(file.getvalue().replace(b"first", b"frist")))
    assert (reader.read(1), reader.content_offset(1)) == (b"second", 5)
    with pytest.raises(DamagedFile, match="checksum"):
        reader.read(0)
    for truncated in (file.getvalue()[:-1], file.getvalue()[1:], b""):
        with pytest.raises(DamagedFile):
            FrameReader(io.BytesIO(truncated))


def test_rejects_incomplete_output_and_incompatible_tokenizers(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        read_token_files(spark, str(tmp_path))
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            TokenFormat(tokenizer_path(BYTE_TOKENIZER), 2, True),
        )

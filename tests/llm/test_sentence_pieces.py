"""Test token IDs, offsets and decoding against the sentencepiece library."""

from functools import cache
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starcast.llm import sentence_pieces
from starcast.llm.corpus import PIECE_MODEL, tokenizer_path
from starcast.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from starcast.session import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, documents

FRAGMENTS = [
    *"ae .\t\n\x00\x01é▁ﬁ①㍿ｶﾞ𝄞漢¨\u0301\u0323\u0302\u00a0\u3000\u200b\u1100\u1161\u11a8",
    "  ",
    "the",
    "<s>",
    "ﬁ!",
]


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protocol buffer field."""
    length, varint_bytes = len(payload), bytearray()
    while length >= 0x80:
        length, low_bits = divmod(length, 0x80)
        varint_bytes.append(low_bits | 0x80)
    return bytes([field_number << 3 | 2, *varint_bytes, length]) + payload


@cache
def variant(name):
    """Return a codec and a reference processor for the stored model with the named settings or pieces appended."""
    nfkc_spec = encode_protobuf_field(
        3, SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    whitespace_specs = {
        flags: encode_protobuf_field(3, bytes([24, flags[0], 32, flags[1], 40, 1]))
        for flags in [(1, 1), (1, 0), (0, 1)]
    }
    model = (
        Path(tokenizer_path(PIECE_MODEL)).read_bytes()
        + {
            "as stored": b"",
            "folded": nfkc_spec + whitespace_specs[1, 0],
            "folded and squeezed": nfkc_spec + whitespace_specs[1, 1],
            "no dummy space": whitespace_specs[0, 1],
            "own symbol": nfkc_spec
            + whitespace_specs[1, 1]
            + encode_protobuf_field(
                1, encode_protobuf_field(1, "ﬁ!".encode()) + bytes([24, 4])
            ),
            "piece across words": encode_protobuf_field(
                1, encode_protobuf_field(1, "▁a▁the".encode())
            ),
            "unigram": encode_protobuf_field(2, bytes([24, 1])),
        }[name]
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "name",
    ["as stored", "folded", "folded and squeezed", "no dummy space", "own symbol"],
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_ids_and_byte_offsets_match_sentencepiece(name, text):
    codec, reference = variant(name)
    ids, offsets = codec.encode(text.encode(), add_markers=False)
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets[:-1], offsets[1:])) == expected["offsets"]


@pytest.mark.parametrize(
    "name",
    ["as stored", "no dummy space", "own symbol", "piece across words", "unigram"],
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(st.sampled_from([*FRAGMENTS, " a the", " " * 20]), max_size=20).map(
        "".join
    )
)
def test_chunking_preserves_ids_and_offsets(name, text):
    codec, reference = variant(name)
    with patch.object(sentence_pieces, "STRETCH_BYTES", 1):
        ids, offsets = codec.encode(text.encode(), add_markers=False)
    expected = reference.encode_as_offset_mapping(text.encode())
    assert (ids.tolist(), list(zip(offsets[:-1], offsets[1:]))) == (
        expected["ids"],
        expected["offsets"],
    )


def test_long_text_is_encoded_in_bounded_chunks():
    codec, reference = variant("as stored")
    with patch.object(codec, "_cut", wraps=codec._cut) as tokenize_spy:
        ids, _ = codec.encode(VERY_LONG_TEXT.encode(), add_markers=False)
    assert ids.tolist() == reference.encode(VERY_LONG_TEXT)
    assert (
        max(len(call.args[0]) for call in tokenize_spy.call_args_list)
        < sentence_pieces.STRETCH_BYTES + 20
    )


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark):
    path, (_, reference) = tokenizer_path(PIECE_MODEL), variant("as stored")
    rows = (
        decode_pieces(encode_pieces(documents(spark, EDGE_CASE_DOCUMENTS), path), path)
        .toArrow()
        .to_pylist()
    )
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in rows],
        [row[:2] for row in EDGE_CASE_DOCUMENTS],
    )
    for row in rows:
        text = (row["text"] or "").encode()
        assert row["ids"] == reference.encode(text, add_bos=True, add_eos=True)
        assert (
            row["decoded"] == reference.decode(row["ids"]) and row["score"] == "extra"
        )
        spans = [
            text[start:end]
            for start, end in zip(row["starts"], row["ends"], strict=True)
        ]
        assert (
            len(spans) == len(row["ids"])
            and b"".join(spans) == text
            and spans[0] == spans[-1] == b""
        )


def test_handles_invalid_utf8_and_null_ids(spark):
    path = tokenizer_path(PIECE_MODEL)
    # The middle byte is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert (
        encode_pieces(malformed_df, path, ["decoded"]).select("decoded").first().decoded
        == "a\ufffdb"
    )
    ids_df = create_local_df(
        spark, [(None,), ([],), ([1, None, 264],)], "ids array<int>"
    )
    assert_rows_equal(
        decode_pieces(ids_df, path).select("decoded"), [("",), ("",), ("a",)]
    )

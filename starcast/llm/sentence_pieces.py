"""SentencePiece encoding and decoding, with source offsets for encoded tokens.

This module normalises the text and tracks its alignment to the source. The sentencepiece library only
tokenizes the normalised text, and token boundaries are mapped back to byte offsets in the original.
The ids match the library's output for the original text exactly. When no piece can cross a word boundary,
long texts are tokenized in chunks, because the library's memory use and time per byte grow with input size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starcast.llm.batches import to_list_array, apply_text_udf
from starcast.llm.piece_normalizer import (
    NO_NORMALIZATION,
    SPACE_MARK,
    Normalizer,
    is_bpe_model,
)
from starcast.session import distribute_library

OUTPUT_TYPES = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}

STRETCH_BYTES = 1 << 16

# Matches the first whitespace marker in a consecutive run.
_WORD_START = re.compile(b"%s(?<!%s)" % (SPACE_MARK, 2 * SPACE_MARK))


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
    add_markers: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and add the columns in `outputs`, replacing existing columns with the same names.

    ids           token ids, wrapped in the model's BOS and EOS ids unless `add_markers` is False
    starts, ends  each token's UTF-8 byte span in the text, end exclusive; BOS and EOS have empty spans,
                  and a character split across several tokens is assigned to the last one
    packed_ids    token ids as little-endian unsigned 32-bit integers
    decoded       the text the library decodes from the token ids

    Null text is treated as empty and yields only the BOS and EOS markers. Each row is encoded in full and
    independently, so document ids, ties and duplicates have no effect, and empty input produces empty
    output. Executors do not need access to `model_path`.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    result_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    encoded = apply_text_udf(
        lambda texts: _get_codec(model.value).columns(texts, outputs, add_markers),
        text_col,
        result_type,
    )
    return docs.withColumns({name: encoded[name] for name in outputs})


def decode_pieces(rows: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace `decoded` with each row's decoded text. Null arrays count as empty; null ids are skipped."""
    model = rows.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        codec = _get_codec(model.value)
        return pa.array(
            (codec.decode(ids.values.to_numpy()) for ids in id_lists), pa.string()
        )

    distribute_library()
    ids = F.coalesce(F.array_compact(ids_col), F.array())
    return rows.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


class PieceCodec:
    def __init__(self, model: bytes) -> None:
        self._normalize = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._cutter = encoder = SentencePieceProcessor(
            model_proto=model + NO_NORMALIZATION
        )
        self._widths = np.array(
            [
                (
                    1
                    if encoder.is_byte(piece)
                    else len(encoder.id_to_piece(piece).encode())
                )
                for piece in range(len(encoder))
            ]
        )
        self._begin, self._end = (
            np.array([m] * (m >= 0), np.int32)
            for m in (encoder.bos_id(), encoder.eos_id())
        )
        self._unknown = encoder.unk_id()
        self._cuts_by_word = is_bpe_model(model) and _can_tokenize_by_word(encoder)

    def encode(self, text: bytes, add_markers: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their source offsets: each token's start, then the last token's end."""
        normalized, source_offsets = self._normalize(text)
        ids, byte_lengths = map(
            np.concatenate, zip(*map(self._cut, self._stretches(normalized)))
        )
        if add_markers:
            ids = np.concatenate([self._begin, ids, self._end])
            byte_lengths = np.concatenate(
                [np.zeros_like(self._begin), byte_lengths, np.zeros_like(self._end)]
            )
        return ids, source_offsets[np.append(0, np.cumsum(byte_lengths))]

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids.tolist())

    def columns(
        self, texts: list[bytes], outputs: Sequence[str], add_markers: bool
    ) -> pa.StructArray:
        ids, offsets = zip(*(self.encode(text, add_markers) for text in texts))
        column_builders = {
            "ids": lambda: to_list_array(ids, np.int32),
            "starts": lambda: to_list_array([row[:-1] for row in offsets], np.int32),
            "ends": lambda: to_list_array([row[1:] for row in offsets], np.int32),
            "packed_ids": lambda: pa.array(
                [row.astype("<u4").tobytes() for row in ids], pa.binary()
            ),
            "decoded": lambda: pa.array([self.decode(row) for row in ids], pa.string()),
        }
        return pa.StructArray.from_arrays(
            [column_builders[name]() for name in outputs], list(outputs)
        )

    def _cut(self, normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalised text and return the token ids and their byte lengths."""
        ids = np.array(self._cutter.encode(normalized), np.int32)
        byte_lengths = self._widths[ids]
        if self._unknown in ids:
            pieces = self._cutter.encode(normalized.decode(), out_type=str)
            unk_indices = np.flatnonzero(ids == self._unknown)
            byte_lengths[unk_indices] = [len(pieces[i].encode()) for i in unk_indices]
        return ids, byte_lengths

    def _stretches(self, normalized: bytes) -> Iterator[bytes]:
        """Yield the full text in chunks, splitting only at boundaries that no piece can cross."""
        start = 0
        while self._cuts_by_word and (
            boundary := _WORD_START.search(normalized, start + STRETCH_BYTES)
        ):
            yield normalized[start : boundary.start()]
            start = boundary.start()
        yield normalized[start:]


def _can_tokenize_by_word(encoder: SentencePieceProcessor) -> bool:
    """Return whether each word is tokenized independently of its context.

    This is false if a piece contains the start of a later word, if an unknown whitespace marker can merge
    with preceding unknown text, or if any piece is marked unused. The library splits an unused piece
    according to its most recent merge in the text.
    """
    piece_ids = range(len(encoder))
    crosses_words = any(
        _WORD_START.search(encoder.id_to_piece(piece_id).encode(), 1)
        for piece_id in piece_ids
    )
    is_space_unknown = encoder.piece_to_id(SPACE_MARK.decode()) == encoder.unk_id()
    return not (
        crosses_words or is_space_unknown or any(map(encoder.is_unused, piece_ids))
    )


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)

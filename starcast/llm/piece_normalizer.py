"""Normalise text using a SentencePiece model's rules, tracking the source offset of every output byte."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import numpy as np

SPACE_MARK = "▁".encode()

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, followed by enum values.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL, _USER_DEFINED_TYPE = 2, 4

# Later protobuf fields override earlier ones, so appending this to a model disables its character map,
# dummy prefix and extra whitespace removal.
NO_NORMALIZATION = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADD_DUMMY_SPACE << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)

# Maps the start offset of a source span to (end offset, replacement).
Rewrites = dict[int, tuple[int, bytes]]


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over source bytes whose leaves point to replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._has_leaf = (units & 0x100) != 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._replacements = compiled[4 + trie_size :]

    def longest_matches(self, source: np.ndarray) -> Rewrites:
        """Return the longest matching rule, if any, at each position. Trie traversal is vectorised over positions."""
        matches = {}
        starts = np.arange(len(source) if len(self._labels) else 0)
        nodes = np.repeat(self._offsets[:1], len(starts))
        length = 0
        while len(starts := starts[starts + length < len(source)]):
            labels = source[starts + length]
            children = nodes[: len(starts)] ^ labels
            matched = self._labels[children] == labels
            starts = starts[matched]
            children = children[matched]
            length = length + 1
            nodes = children ^ self._offsets[children]
            has_leaf = self._has_leaf[children]
            for start, offset in zip(
                starts[has_leaf].tolist(), self._values[nodes[has_leaf]].tolist()
            ):
                matches[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    def __init__(self, model: bytes) -> None:
        fields = list(_iter_protobuf_fields(model))
        trainer_spec = _settings(fields, _TRAINER)
        normalizer_spec = _settings(fields, _NORMALIZER)
        pieces = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED_TYPE
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%s))" % symbol_pattern) if symbols else None
        self._map = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""))
        self._adds_space = normalizer_spec.get(_ADD_DUMMY_SPACE, True)
        self._space_comes_last = trainer_spec.get(_SPACE_AS_SUFFIX, False)
        self._squeezes = normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)
        self._space = SPACE_MARK if normalizer_spec.get(_ESCAPE_SPACES, True) else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's offset in `text`, plus a final end offset."""
        rewrites, start = self._rewrites(text), 0
        while (
            self._squeezes
            and (rewrite := rewrites.get(start, (start + 1, text[start : start + 1])))[
                1
            ]
            == b" "
        ):
            start = rewrite[0]
        if start == len(text):
            return b"", np.array([start])
        normalized, offsets = _apply_rewrites(text, rewrites, start)
        if self._squeezes:
            normalized, offsets = self._squeeze(normalized, offsets)
        if self._adds_space and self._space_comes_last:
            normalized = normalized + b" "
            offsets = np.append(offsets, offsets[-1])
        elif self._adds_space and (normalized or not self._squeezes):
            normalized = b" " + normalized
            offsets = np.append(np.int32(start), offsets)
        widths = np.where(
            np.frombuffer(normalized + b"\0", np.uint8) == ord(" "), len(self._space), 1
        )
        return normalized.replace(b" ", self._space), np.repeat(offsets, widths)

    def _rewrites(self, text: bytes) -> Rewrites:
        """Find the rewrites for `text`. User-defined symbols override the character map and are left unchanged."""
        rewrites = self._map.longest_matches(np.frombuffer(text, np.uint8))
        if self._symbols:
            rewrites |= {
                match.start(): (match.end(1), match[1])
                for match in self._symbols.finditer(text)
            }
        return rewrites

    def _squeeze(
        self, normalized: bytes, offsets: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        """Strip leading and trailing spaces, and drop spaces that follow one from an earlier source offset."""
        end = len(normalized.decode().rstrip(" " + self._space.decode()).encode())
        data = np.frombuffer(normalized[:end], np.uint8)
        offsets = offsets[: end + 1]
        is_space = data == ord(" ")
        run_starts = np.maximum.accumulate(np.where(is_space, 0, np.arange(1, end + 1)))
        keep_mask = ~is_space | (
            (run_starts > 0) & (offsets[run_starts] == offsets[:-1])
        )
        return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def is_bpe_model(model: bytes) -> bool:
    """Return whether the model tokenises with byte-pair encoding (BPE)."""
    return (
        _settings(_iter_protobuf_fields(model), _TRAINER).get(_MODEL_TYPE) == _BPE_MODEL
    )


def _apply_rewrites(
    text: bytes, rewrites: Rewrites, position: int
) -> tuple[bytes, np.ndarray]:
    """Apply rewrites left to right, mapping each output byte to the start offset of its source character or span."""
    is_continuation = np.frombuffer(text + b"\0", np.uint8) & 0xC0 == 0x80
    char_starts = np.maximum.accumulate(
        np.where(is_continuation, 0, np.arange(len(is_continuation), dtype=np.int32))
    )
    parts, offsets = [], []
    for start, (end, replacement) in sorted(rewrites.items()):
        if start >= position:
            parts += [text[position:start], replacement]
            offsets += [
                char_starts[position:start],
                np.full(len(replacement), start, np.int32),
            ]
            position = end
    return b"".join([*parts, text[position:]]), np.concatenate(
        [*offsets, char_starts[position:]]
    )


def _settings(
    fields: Iterable[tuple[int, bytes]], field_number: int
) -> dict[int, int | bytes]:
    return dict(
        _iter_protobuf_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are decoded; other values stay as bytes."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        yield number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )

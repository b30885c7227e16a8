"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np

from starcast.llm.batches import CHUNK_BYTES, iter_word_chunks

# Byte classes, each measured as a fraction of the text's total bytes.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,!?"),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_MAX_SHORT_WORD_LENGTH = 3

STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "commonest_word",
    "stutter",
    "repeated_words",
    "repeated_lines",
    "finished_lines",
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute STATISTICS for the full text: two log-scaled values, then ratios.

    Ratios are square-root transformed to spread out small values. Empty text returns all zeros.
    """
    data = np.frombuffer(text, np.uint8)
    byte_counts = np.zeros(256)
    for start in range(0, len(data), CHUNK_BYTES):
        byte_counts += np.bincount(data[start : start + CHUNK_BYTES], minlength=256)

    frequencies = Counter()
    adjacent_repeats = 0
    prev_word = [b""]
    for words in iter_word_chunks(text.lower()):
        frequencies.update(words)
        adjacent_repeats += sum(map(operator.eq, prev_word + words, words))
        prev_word = words[-1:] or prev_word
    counts = np.fromiter(frequencies.values(), np.int64)
    lengths = np.fromiter(map(len, frequencies), np.int64)
    num_words = int(counts.sum())
    word_stats = [
        counts @ (lengths <= _MAX_SHORT_WORD_LENGTH),
        counts.max(initial=0),
        adjacent_repeats,
        num_words - len(counts),
    ]

    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    line_stats = [
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    ]

    ratios = [
        *(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
        *(count / max(num_words, 1) for count in word_stats),
        *(count / max(len(lines), 1) for count in line_stats),
    ]
    return np.array(
        [
            math.log1p(num_words),
            math.log1p(counts @ lengths / max(num_words, 1)),
            *map(math.sqrt, ratios),
        ]
    )

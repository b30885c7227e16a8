"""Byte-level prediction by partial matching (PPM) with static counts.

Uses escape method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990).
In a context seen n times with d distinct successors, a byte seen c times has probability c / (n + d),
and escaping to the next shorter context has probability d / (n + d). After an escape, the excluded
bytes no longer count towards n. Below the empty context, all remaining bytes are equally likely.

An n-gram packs a byte and its context into one integer, with the most recent byte least significant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Pads the context before the start of a text. This byte never occurs in UTF-8.
PAD = 0xFF

MAX_ORDER = 6

_WINDOW_BYTES = 2 << 20


class _LookupTable(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and each key's value, with 0 for missing keys."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return found, self.values[indices] * found


class ContextTree:
    """PPM model for one language, with the code length in bits of each byte and escape per context order."""

    def __init__(
        self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the lookup tables. For each n-gram, the counts must also cover all of its shorter suffixes."""
        self._levels: list[tuple[_LookupTable, _LookupTable]] = []
        backoff_probs = _LookupTable(np.arange(256), np.full(256, 1 / 256))
        for order in range(orders.max(initial=-1) + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            level_ngrams = ngrams[indices]
            level_counts = counts[indices]
            contexts, context_ids, num_successors = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            total = np.bincount(context_ids, level_counts) + num_successors
            # Excluding bytes from the shorter context renormalizes its remaining probabilities by a common factor.
            excluded_mass = np.bincount(
                context_ids,
                backoff_probs.look_up(level_ngrams & ngram_mask(max(order - 1, 0)))[1],
            )
            backoff_probs = _LookupTable(
                level_ngrams, level_counts / total[context_ids]
            )
            escapes = _LookupTable(
                contexts, -np.log2(num_successors / total / (1 - excluded_mass))
            )
            self._levels.append(
                (_LookupTable(level_ngrams, -np.log2(backoff_probs.values)), escapes)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. Unseen contexts are skipped with no escape cost."""
        bits = np.zeros(len(ngrams))
        uncoded = np.arange(len(ngrams))
        for order, (successors, escapes) in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[uncoded] & ngram_mask(order)
            found, cost = successors.look_up(suffixes)
            bits[uncoded] += cost
            uncoded = uncoded[~found]
            bits[uncoded] += escapes.look_up(suffixes[~found] >> 8)[1]
        bits[uncoded] += 8
        return bits


def ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def iter_ngram_batches(texts: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte, in order and in bounded batches. Contexts never span two texts."""
    padding = bytes([PAD]) * 7
    stream = padding + padding.join(texts)
    sliding_windows = np.ndarray(
        len(stream) - len(padding), ">i8", stream, strides=(1,)
    )
    for start in range(0, len(sliding_windows), _WINDOW_BYTES):
        ngrams = sliding_windows[start : start + _WINDOW_BYTES] & ngram_mask(order)
        yield ngrams[ngrams.astype(np.uint8) != PAD]

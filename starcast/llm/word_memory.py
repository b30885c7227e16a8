"""Per-worker cache of encoded words, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import filterfalse, islice

REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 40


class WordCache:
    """A bounded cache of packed token ids for short words. Eviction affects performance but never results."""

    def __init__(self, encode_batch: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode_each = encode_batch
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: list[bytes]) -> bytes:
        """Return the packed token ids of `words`, concatenated in order."""
        if len(self._known) >= REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        misses = list(set(filterfalse(self._known.__contains__, words)))
        if misses:
            self._known.update(zip(misses, self._encode_each(misses)))
        token_ids = b"".join(map(self._known.__getitem__, words))
        for word in misses:
            if len(word) > MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return token_ids

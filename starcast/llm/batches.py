"""Process texts in size-bounded chunks so that Python worker memory does not grow with partition size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.text import utf8_bytes
from starcast.session import distribute_library

CHUNK_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most `chunk_bytes` bytes each, excluding the slice's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return iter_run_slices((np.cumsum(sizes) - sizes) // chunk_bytes)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def iter_word_chunks(
    text: bytes, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the words of an arbitrarily long text in chunks of about `chunk_bytes` bytes."""
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + chunk_bytes)
        end = whitespace.end() if whitespace else len(text)
        yield text[start:end].split()
        start = end


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array], column: str, result_type: str
) -> Column:
    """Apply `func` to chunks of UTF-8 texts from `column` as an Arrow UDF. Null texts are treated as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield func(texts[chunk_slice].to_pylist())

    distribute_library()
    return F.arrow_udf(process_batches, result_type)(utf8_bytes(column))


def to_list_array(vectors: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert one or more NumPy vectors to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(vectors).astype(dtype, copy=False)
    )

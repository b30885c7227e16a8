"""Store token ids in seekable Zstandard files, with one frame per document.

    tokens/<partition>-<number>-<attempt>.zst   little-endian token ids; file name order gives document id order
    documents/                                  Parquet: id, file, frame, n_tokens
    files/                                      Parquet: file, first_token, id_bytes; written last

Each task attempt writes to unique file names, and only files referenced by the committed `documents` table
are read. A failed or duplicate attempt can leave orphaned files but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starcast.errors import IncompleteOutputError
from starcast.llm.batches import CHUNK_BYTES, iter_chunk_slices, iter_word_chunks
from starcast.llm.seekable import FrameReader, FrameWriter
from starcast.llm.text import utf8_bytes
from starcast.llm.word_memory import WordCache
from starcast.operators.ordering import running_totals
from starcast.session import distribute_library, get_parallelism
from starcast.sources import storage

_INDEX_BATCH_SIZE = 10_000
_SEPARATOR = b" ~ "
_WORD_PROBE = " One, two  three\tit's\n\n4 5\x0b\x0cé ́e. \r\n".encode()


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and output file settings.

    `by_word` requires a tokenizer that discards whitespace. Each worker then encodes each distinct word
    only once, which is several times faster and bounds memory use for long texts.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False
    file_bytes: int = 256 << 20
    compression_level: int = 3


def write_token_files(
    docs: DataFrame,
    folder: str,
    token_format: TokenFormat,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens to a new folder by ascending document id.

    Null text is treated as empty and yields only `end_id`. Every row gets a frame: null ids sort first, and
    ties are broken by text hash. Other columns are ignored, and empty input produces a corpus with no
    token files. Executors access `folder` through PyArrow's file systems.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/documents"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = Path(token_format.tokenizer_path).read_text(encoding="utf-8")
    id_bytes = TokenEncoder(tokenizer, token_format).id_type.itemsize
    distribute_library()
    write = partial(
        _write_partition,
        uri=storage.qualify_path(spark, f"{folder}/tokens"),
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        token_format=token_format,
    )
    df = docs.select(F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    # The last key reduces skew by letting range partitioning split large groups of identical rows.
    sort_cols = ["id", "text_hash", "origin"]
    keyed_docs = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .select("id", "text")
    )
    schema = _schema_with_id(df, "file string, frame int, n_tokens long")
    sorted_docs.mapInArrow(
        partial(write, schema=to_arrow_schema(schema)), schema
    ).write.parquet(f"{folder}/documents")

    token_counts = (
        spark.read.parquet(f"{folder}/documents")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    file_index = running_totals(token_counts, [], ["file"], ["tokens"]).select(
        "file",
        (F.col("tokens_so_far") - F.col("tokens")).alias("first_token"),
        F.lit(id_bytes).alias("id_bytes"),
    )
    file_index.write.parquet(f"{folder}/files")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Read id, `start`, `n_tokens` and `packed_ids` for the documents in `doc_ids`, or all documents by default.

    `start` is the document's token offset in the corpus, and `packed_ids` holds its token ids as
    little-endian unsigned 32-bit integers. Only the requested documents' frames are read. A checksum
    mismatch raises DamagedFile.
    """
    if not storage.exists(spark, f"{folder}/files/_SUCCESS"):
        raise IncompleteOutputError(f"{folder} holds no finished token files")
    distribute_library()
    doc_index = spark.read.parquet(f"{folder}/documents")
    if doc_ids is not None:
        distinct_ids = doc_ids.select(F.col(id_col).alias("wanted")).distinct()
        doc_index = doc_index.join(
            distinct_ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"
        )
    requests = (
        doc_index.join(spark.read.parquet(f"{folder}/files"), "file")
        .select("file", "frame", "id", "first_token", "id_bytes")
        .repartitionByRange(get_parallelism(spark), "file", "frame")
        .sortWithinPartitions("file", "frame")
    )
    schema = _schema_with_id(doc_index, "start long, n_tokens long, packed_ids binary")
    read = partial(
        _read_partition,
        uri=storage.qualify_path(spark, f"{folder}/tokens"),
        schema=to_arrow_schema(schema),
    )
    return requests.mapInArrow(read, schema).withColumnRenamed("id", id_col)


class TokenEncoder:
    """Encode text as token ids followed by `end_id`, using uint16 if all ids fit and uint32 otherwise."""

    def __init__(self, tokenizer: str, token_format: TokenFormat) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._by_word = token_format.by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(token_format.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array(token_format.end_id, self.id_type).tobytes()
        self._words = WordCache(self._encode_each)
        self._separator = self._encode(_SEPARATOR)
        if (
            self._by_word
            and self(_WORD_PROBE) != self._encode(_WORD_PROBE).tobytes() + self._end
        ):
            raise ValueError(
                "white space matters to this tokenizer, so it cannot encode by word"
            )

    def __call__(self, text: bytes) -> bytes:
        chunks = (
            map(self._words.encode, iter_word_chunks(text))
            if self._by_word
            else [self._encode(text).tobytes()]
        )
        return b"".join([*chunks, self._end])

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, using one tokenizer call if the separator is a single token not in any word."""
        if len(self._separator) == 1:
            ids = self._encode(_SEPARATOR.join(words))
            boundaries = np.flatnonzero(ids == self._separator).tolist()
            if len(boundaries) == len(words) - 1:
                return [
                    ids[prev_end + 1 : end].tobytes()
                    for prev_end, end in pairwise([-1, *boundaries, len(ids)])
                ]
        return [self._encode(word).tobytes() for word in words]


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer: str, token_format: TokenFormat) -> TokenEncoder:
    return TokenEncoder(tokenizer, token_format)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Broadcast,
    token_format: TokenFormat,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    rows = _iter_row_tuples(
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )
    for file_number, first_row in enumerate(rows):
        encoder = _get_worker_encoder(tokenizer.value, token_format)
        index_rows = []
        file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid.uuid4().hex}.zst"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            writer = FrameWriter(file, token_format.compression_level)
            for doc_id, text in chain([first_row], rows):
                packed_ids = encoder(text)
                index_rows.append(
                    (
                        doc_id,
                        file_name,
                        writer.add(packed_ids),
                        len(packed_ids) // encoder.id_type.itemsize,
                    )
                )
                if len(index_rows) == _INDEX_BATCH_SIZE:
                    yield _to_record_batch(index_rows, schema)
                    index_rows = []
                if file.tell() >= token_format.file_bytes:
                    break
            writer.finish()
        if index_rows:
            yield _to_record_batch(index_rows, schema)


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for file_name, requests in groupby(_iter_row_tuples(batches), key=itemgetter(0)):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            reader = FrameReader(file)
            for _, frame, doc_id, first_token, id_bytes in requests:
                ids = np.frombuffer(reader.read(frame), f"<u{id_bytes}").astype("<u4")
                rows.append(
                    (
                        doc_id,
                        first_token + reader.content_offset(frame) // id_bytes,
                        len(ids),
                        ids.tobytes(),
                    )
                )
                buffered_bytes += ids.nbytes
                if buffered_bytes >= CHUNK_BYTES:
                    yield _to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, schema)


def _schema_with_id(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["id"], *StructType.fromDDL(ddl)])


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

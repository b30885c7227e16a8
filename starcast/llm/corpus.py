"""Parquet corpus tables and the settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.quality import QualityModel, fit_quality_model
from starcast.llm.simhash import SimHash
from starcast.llm.url_rules import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
QUALITY_THRESHOLD = 0.7
SIMHASH = SimHash(shingle_words=3, max_distance=2)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the following tables from `<name>.parquet` in `folder`.

    documents   doc_id, text, lang, source
    labels      doc_id, quality
    pages       page_id, url, html
    embeddings  vec_id, embedding
    """
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def held_out() -> Column:
    """Flag the deterministic 25% of `doc_id` values held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on `docs` using the labels in `folder`, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~held_out())
    )


def piece_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of `packed_ids` and `decoded`, for comparing encodings."""
    return [
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]

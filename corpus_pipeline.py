"""Turns raw documents into a cleaned, deduplicated, mixed and tokenised training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT

Each stage reads the full output of the previous stage and is materialised before the next one starts.
All stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import corpus
from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.mixing import mix_sources
from starcast.llm.sentence_pieces import OUTPUT_TYPES, encode_pieces
from starcast.llm.simhash import drop_near_duplicates
from starcast.session import build_session, new_temp_path
from starcast.sources import storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text-only quality score meets the threshold. If no row is labelled, keep all rows."""
    return docs.filter(
        corpus.train_quality_model(docs, sf_dir).score() >= corpus.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs, corpus.SIMHASH)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, using the input word count as the budget. The null source sorts last.

    Each row appears zero to three times. Rows without words are always dropped.
    """
    return mix_sources(
        docs, corpus.SOURCE_WEIGHTS, max_epochs=corpus.MAX_EPOCHS
    ).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates.

    Returns `doc_id`, digests of the token ids and decoded text, the token ids, and their byte offsets.
    """
    encoded = encode_pieces(
        docs, corpus.tokenizer_path(corpus.PIECE_MODEL), list(OUTPUT_TYPES)
    )
    return encoded.select("doc_id", *corpus.piece_digests(), "ids", "starts", "ends")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final output.

    Each stage writes to a subdirectory of `output_path` named after the stage. `output_path` defaults to
    a new path in shared storage. Rerunning with the same input and output path skips completed stages.
    """
    output_path = output_path or new_temp_path(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(
            _get_or_compute_result(
                spark, f"{output_path}/{name}", partial(stage, spark, docs, sf_dir)
            )
        )
    return docs


def _get_or_compute_result(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the successful attempt in `folder`, computing it if needed. Partial output is never read."""
    attempt_paths = [f"{folder}/{name}" for name in storage.list_names(spark, folder)]
    if not attempt_paths or not storage.exists(spark, f"{attempt_paths[-1]}/_SUCCESS"):
        attempt_paths.append(f"{folder}/attempt-{len(attempt_paths) + 1:04d}")
        compute().write.parquet(attempt_paths[-1])
    return attempt_paths[-1]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    print(
        f"wrote {run(build_session(), args.tables, args.output).count()} tokenised documents"
    )


if __name__ == "__main__":
    main()

"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full hash.

A document that is unique at any stage has no duplicates and skips the later stages. Only the remaining
candidates are fully normalized and hashed, map-side, so finding duplicates does not shuffle any text.

Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row is kept per
duplicate group, even if rows are identical: one with the largest id, with null ids ranked lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.joins import salted_join
from starcast.llm.text import ascii_lower, text_or_empty
from starcast.operators.ordering import top_per_group
from starcast.operators.sieve import BloomFilter
from starcast.session import materialize, materialized_briefly

PREFIX_CHARS = 128


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    digest_all: bool = False,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each row. Other columns are ignored.

    `text_sha256` is null for texts found to be unique by length or prefix, unless `digest_all` is set.
    Empty input produces an empty result.
    """
    flagged = _flag_duplicate_candidates(docs, F.col(id_col), text_col, prefix_chars)
    singleton_digest = F.when(F.lit(digest_all) & ~F.col("survives"), _text_digest())
    hashed = materialize(
        flagged.select(
            F.struct(
                F.col("payload").alias("id"),
                F.monotonically_increasing_id().alias("number"),
            ).alias("row"),
            F.when(F.col("survives"), _text_digest()).alias("digest"),
            singleton_digest.alias("lone_digest"),
        )
    )
    candidates = hashed.filter(F.col("digest").isNotNull()).drop("lone_digest")
    groups = candidates.groupBy("digest").agg(
        F.max("row").alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = hashed.filter(F.col("digest").isNull()).select(
        "row",
        F.col("lone_digest").alias("digest"),
        F.col("row").alias("keeper"),
        F.lit(1).alias("group_size"),
    )
    return (
        salted_join(candidates, groups, "digest")
        .unionByName(singletons)
        .select(
            F.col("row.id").alias(id_col),
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            (F.col("row.number") == F.col("keeper.number")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names.

    Only texts that reach the full-hash stage are shuffled, and only one per group from each task.
    """
    flagged = _flag_duplicate_candidates(docs, F.struct("*"), text_col, prefix_chars)
    candidates = flagged.filter("survives").select(
        "payload", _text_digest().alias("digest")
    )
    deduped = top_per_group(
        candidates, ["digest"], [F.col("payload")[id_col].desc_nulls_last()], 1, "place"
    )
    return (
        flagged.filter(~F.col("survives"))
        .select("payload")
        .union(deduped.select("payload"))
        .select("payload.*")
    )


def _flag_duplicate_candidates(
    docs: DataFrame, payload: Column, text_col: str, prefix_chars: int
) -> DataFrame:
    """Return `payload`, `text` and `survives`, which is true for every row sharing length and prefix with another."""
    text = text_or_empty(text_col)
    prefix_hash = F.xxhash64(ascii_lower(F.substring(text, 1, prefix_chars)))
    keyed_docs = docs.select(
        payload.alias("payload"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
        prefix_hash.alias("prefix"),
    )
    length = F.col("length")
    key = F.struct("length", "prefix")
    with materialized_briefly(keyed_docs.select("length", "prefix")) as keys_df:
        same_length = BloomFilter.of(
            _find_duplicate_keys(keys_df, "length"), length
        ).sift(keys_df, length)
        prefix_filter = BloomFilter.of(
            _find_duplicate_keys(same_length, "length", "prefix"), key
        ).stored()
    return prefix_filter.attach(keyed_docs, key).select(
        "payload", "text", BloomFilter.passes(key).alias("survives")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def _text_digest() -> Column:
    return F.sha2(ascii_lower(F.col("text")), 256)

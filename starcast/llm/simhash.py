"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Each text is ASCII-lowercased and split into word shingles, including repeats. A text shorter than the
shingle size forms a single shingle. A fingerprint bit is set if it is set in more than half of the
shingles' XXH64 hashes. Null texts and texts without words have fingerprint zero and are clustered like any
other. Documents are near duplicates if they fall in the same connected component of similar fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starcast.llm.batches import apply_text_udf, iter_word_chunks
from starcast.llm.hamming import BITS, hamming_components
from starcast.llm.joins import salted_join, lookup_documents, identity
from starcast.llm.text import text_or_empty
from starcast.operators.sieve import BloomFilter
from starcast.session import Workspace, materialize


@dataclass(frozen=True)
class SimHash:
    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= BITS:
            raise ValueError(
                f"a shingle needs a word, and the distance must lie between 0 and {BITS}"
            )

    def fingerprints(self, text_col: str) -> Column:
        """Return each text's fingerprint as a signed 64-bit integer."""
        return apply_text_udf(
            lambda texts: pa.array(map(self._fingerprint, texts), pa.int64()),
            text_col,
            "long",
        )

    def _fingerprint(self, text: bytes) -> int:
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield all shingles in batches of bounded size."""
        overlap, num_words = [], 0
        for new_words in iter_word_chunks(text.lower()):
            words, num_words = overlap + new_words, num_words + len(new_words)
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
            overlap = words[max(0, len(words) - self.shingle_words + 1) :]
        if 0 < num_words < self.shingle_words:
            yield iter([b" ".join(overlap)])


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its near-duplicate cluster.

    Duplicate rows are preserved, and other columns are ignored. Null ids sort last, so `component_id`
    is null only if every id in the cluster is null. Empty input produces empty output.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, simhash, id_col, text_col
    )
    return salted_join(fingerprints, representatives, "fingerprint").select(
        F.col("identity.id").alias(id_col),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns regardless of name.

    Singleton clusters generally bypass the shuffle, so most shuffled texts are those with near duplicates.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, simhash, id_col, text_col
    )
    key_expr = identity(id_col, text_or_empty(text_col))
    key_col = F.col("identity")
    duplicates = salted_join(
        fingerprints,
        representatives.filter(~F.col("alone")),
        "fingerprint",
        "left_semi",
    )
    duplicate_filter = BloomFilter.of(duplicates, key_col).stored()
    keyed_docs = duplicate_filter.attach(
        docs.select(key_expr.alias("identity"), F.struct("*").alias("document")),
        key_col,
    )
    singletons = keyed_docs.filter(~BloomFilter.passes(key_col)).select("document.*")
    candidates = keyed_docs.filter(BloomFilter.passes(key_col)).select("document.*")
    keys_to_keep = representatives.filter(
        F.col("fingerprint") == F.col("component")
    ).select(F.col("keeper").alias("identity"))
    return singletons.union(
        lookup_documents(
            materialize(duplicate_filter.sift(keys_to_keep, key_col)),
            candidates,
            key_expr,
        ).select("document.*")
    )


def _cluster_fingerprints(
    docs: DataFrame, simhash: SimHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return `identity, fingerprint` per row and `fingerprint, component, keeper, alone` per distinct fingerprint.

    Fingerprints are deduplicated before comparison, so a group of exact copies costs the same as one document.
    """
    key_expr = identity(id_col, text_or_empty(text_col))
    fingerprints = materialize(
        docs.select(
            key_expr.alias("identity"),
            simhash.fingerprints(text_col).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("identity.id").isNull().alias("unnamed"), "identity")
    with Workspace() as workspace:
        agg_exprs = F.min(sort_key).alias("first"), (F.count("*") == 1).alias("alone")
        distinct_fingerprints = workspace.materialize(
            fingerprints.groupBy("fingerprint").agg(*agg_exprs)
        )
        components = hamming_components(
            distinct_fingerprints.select("fingerprint"), simhash.max_distance
        )
        assignments = workspace.materialize(
            distinct_fingerprints.join(components, "fingerprint", "left")
        )
        connected = assignments.filter(F.col("component").isNotNull()).withColumn(
            "alone", F.lit(False)
        )
        min_keys = connected.groupBy("component").agg(F.min("first").alias("first"))
        isolated = assignments.filter(F.col("component").isNull()).withColumn(
            "component", F.col("fingerprint")
        )
        representatives = salted_join(
            connected.drop("first"), min_keys, "component"
        ).unionByName(isolated)
        return fingerprints, materialize(
            representatives.selectExpr(
                "fingerprint", "component", "first.identity AS keeper", "alone"
            )
        )

"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.batches import CHUNK_BYTES, apply_text_udf, iter_chunk_slices
from starcast.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    ngram_mask,
    iter_ngram_batches,
)
from starcast.llm.text import utf8_bytes
from starcast.session import materialized_briefly, distribute_library

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Bit costs are summed as fixed-point integers so a text's code length does not depend on the rest of its batch.
_UNITS_PER_BIT = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, `score` and `code_bits` columns, replacing any existing columns with those names.

        `code_bits` is the code length of the full text in the predicted language, and `score` is that
        language's posterior probability under a uniform prior. Ties are broken by language label in code point order.
        Texts that are null or contain no letters get `und`, a score of 0 and null `code_bits`, as do all texts if
        the model has no languages. Each row's result depends only on its text. Empty input returns no rows.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        result_type = "lang_pred string, score double, code_bits double"
        prediction = apply_text_udf(
            lambda texts: model.value._verdicts(texts), text_col, result_type
        )
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "code_bits")}
        )

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        offsets = np.cumsum([0, *map(len, texts)])
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams in iter_ngram_batches(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            starts = np.clip(offsets, 0, len(ngrams))
            batch_rows = np.flatnonzero(np.diff(starts))
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(unique_ngrams) * _UNITS_PER_BIT).astype(
                    np.int64
                )
                total_costs[batch_rows, lang_idx] += np.add.reduceat(
                    costs[indices], starts[batch_rows]
                )
            offsets -= len(ngrams)
        return total_costs / _UNITS_PER_BIT

    def _verdicts(self, texts: list[bytes]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(
            pa.array(texts, pa.string()), r"\pL"
        ).to_numpy(zero_copy_only=False)
        scorable = has_letter & bool(self.trees)
        if scorable.any():
            bits = self.code_lengths(texts)[scorable]
            labels[scorable] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            min_bits[scorable] = bits.min(axis=1)
            scores[scorable] = 1 / np.exp2(min_bits[scorable, None] - bits).sum(axis=1)
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(min_bits, mask=~scorable),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int = 2_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a context tree per language from byte n-gram counts, using contexts of up to `order` bytes.

    Rows with a null language or no text are ignored, and duplicate rows are counted each time. The model is
    broadcast to every executor, so it is capped at `max_nodes` counts, split evenly across languages. A
    language over its limit keeps its most frequent n-grams and backs off to shorter contexts for the rest.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    distribute_library()
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), utf8_bytes(text_col).alias("text")
    )
    counts = labelled.dropna().mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    masks = F.posexplode(
        F.lit([ngram_mask(context_len) for context_len in range(order + 1)])
    ).alias("order", "mask")
    nodes = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("*", masks)
        .groupBy("lang", "order", F.col("gram").bitwiseAND(F.col("mask")).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    with materialized_briefly(nodes) as materialized_nodes:
        retained_nodes = _prune_by_frequency(materialized_nodes, max_nodes).toArrow()
    trees = {}
    for language in sorted(pc.unique(retained_nodes["lang"]).to_pylist()):
        language_nodes = retained_nodes.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            *(language_nodes[name].to_numpy() for name in ("order", "gram", "count"))
        )
    return LanguageModel(order, trees)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk_slice in iter_chunk_slices(texts, 8 * CHUNK_BYTES):
                for ngram_batch in iter_ngram_batches(
                    texts[chunk_slice].to_pylist(), order
                ):
                    ngrams, counts = np.unique(ngram_batch, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )


def _prune_by_frequency(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's most frequent nodes. Shorter contexts are never less frequent, so the tree stays valid."""
    num_languages = nodes.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} different labels are too many to be languages"
        )
    binned = nodes.withColumn("grade", F.floor(8 * F.log2("count")))
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    bins = (
        binned.groupBy("lang", "grade")
        .count()
        .withColumn("fits", cumulative_nodes * num_languages <= max_nodes)
    )
    # Safe to broadcast: there are at most 504 frequency bins per language.
    return binned.join(
        F.broadcast(bins.filter("fits")), ["lang", "grade"], "left_semi"
    ).drop("grade")

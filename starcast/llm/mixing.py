"""Mix data sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in pseudorandom order, once per allowed epoch. A document's virtual
finish time is its queue's cumulative word count, including itself, divided by the source's target. All
queues are range-sorted by finish time and truncated at the budget, so the target proportions hold both
overall and within any contiguous range of the output. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.joins import salted_join, lookup_documents, identity
from starcast.llm.text import text_or_empty, word_count
from starcast.operators.ordering import running_totals
from starcast.session import materialize, materialized_briefly, create_local_df

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. `_schedule` has one row per sampled occurrence of a document."""

    _docs: DataFrame
    _id_col: str
    _identity: Column
    _sized: DataFrame
    _schedule: DataFrame

    def report(self) -> DataFrame:
        """Return the id, `size`, `source_size`, `target`, `taken` and `source` of each input row.

        `taken` is the number of words sampled from the row, including repeats.
        """
        sampled_words = self._schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return self._sized.join(sampled_words, "row", "left").select(
            F.col("identity.id").alias(self._id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in schedule order, once per occurrence, with all input columns."""
        sampled_keys = self._schedule.select("identity", "position")
        return (
            lookup_documents(sampled_keys, self._docs, self._identity)
            .orderBy("position")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times the word count of `docs`. Deterministic for a given input and seed.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order. Null is a separate source and sorts last. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources by weight.

    Documents are never split, and the mix stops before the first one that would exceed the budget. Null and
    empty texts have no words and are never sampled. Every row counts as a document, even with a null or
    duplicate id, and rows with the same id, source and text are interchangeable. Ties in finish time are
    broken by source order. Other columns do not affect the plan. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or max_epochs < 1
        or not all(0 <= x < math.inf for x in [*weight_values, budget_share])
    ):
        raise ValueError(
            "weights and budget must be finite and not negative, and there must be an epoch"
        )
    source = F.col(source_col).cast("string")
    key = identity(id_col, source.isNull(), source, text_or_empty(text_col))
    doc_sizes = materialize(
        docs.select(
            key.alias("identity"),
            F.monotonically_increasing_id().alias("row"),
            F.struct(source.alias("name")).alias("source"),
            word_count(text_or_empty(text_col)).alias("size"),
        )
    )
    with materialized_briefly(_weighted_sources(doc_sizes, weights)) as sources:
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sized_docs = salted_join(
            doc_sizes,
            materialize(_with_target_sizes(sources, budget, max_epochs)),
            "source",
        )
    schedule = _schedule_within_budget(
        _compute_finish_times(sized_docs, max_epochs, seed), budget
    )
    return MixPlan(docs, id_col, key, sized_docs, materialize(schedule))


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return `source, source_size, queue, weight`, where `queue` is the source's 0-based index in sort order."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(1).alias("sources")
    )
    indexed = running_totals(
        source_sizes, [], [F.col("source.name").asc_nulls_last()], ["sources"]
    )
    sources = indexed.select(
        "source", "source_size", (F.col("sources_so_far") - 1).alias("queue")
    )
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            doc_sizes.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            weights_df.select(F.struct("name").alias("source"), "weight"),
            "source",
            "left",
        ).fillna(0.0)
    weight_array = F.lit([float(weight) for weight in weights])
    return sources.withColumn(
        "weight", weight_array[(F.col("queue") % len(weights)).cast("int")]
    )


def _with_target_sizes(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target`: the source's weight times a shared scale factor, capped at `max_epochs` times its size.

    This is water-filling: sources saturate in order of cap-to-weight ratio. Assuming that only a given prefix
    is saturated never overestimates the scale factor, so the true value is the maximum over all prefixes.
    """
    size_cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    active_sources = sources.filter(weight > 0).select(
        "queue", "weight", size_cap.alias("ceiling")
    )
    totals = running_totals(
        active_sources,
        [],
        [(F.col("ceiling") / weight).desc(), "queue"],
        ["ceiling", "weight"],
    )
    remaining_budget = budget - (F.col("ceiling_total") - F.col("ceiling_so_far"))
    scale = (
        totals.agg(F.max(remaining_budget / F.col("weight_so_far"))).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(size_cap.cast("double"), weight * scale)
    )


def _compute_finish_times(
    sized_docs: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the virtual finish time per document and epoch. All epochs use the same order to space out repeats."""
    eligible = sized_docs.filter((F.col("size") > 0) & (F.col("target") > 0)).drop(
        "source", "weight"
    )
    hashed = eligible.withColumn("draw", F.xxhash64(F.lit(seed), "identity"))
    queued = running_totals(hashed, ["queue"], ["draw", "identity", "row"], ["size"])
    doc_epochs = queued.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    finish_time = (
        F.col("epoch") * F.col("source_size") + F.col("size_so_far")
    ) / F.col("target")
    return doc_epochs.select(
        "identity", "row", "size", "queue", finish_time.alias("finish")
    )


def _schedule_within_budget(queued: DataFrame, budget: float) -> DataFrame:
    """Select rows in finish-time order up to the budget. `position` is each row's word offset in the mix."""
    scheduled = running_totals(queued, [], ["finish", "queue"], ["size"]).filter(
        F.col("size_so_far") <= budget
    )
    return scheduled.select(
        "identity",
        "row",
        "size",
        (F.col("size_so_far") - F.col("size")).alias("position"),
    )

"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.datasets import explode_by_entity
from starcast.operators.features import labelled
from starcast.schema import ENTITY_KEYS, PAIR_KEYS
from starcast.session import get_parallelism

# 2**13 registers give a standard error of about 1.1%.
DISTINCT_REGISTER_BITS = 13


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return each business's exact rating count and a HyperLogLog estimate of its distinct raters."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), DISTINCT_REGISTER_BITS)
    agg_exprs = F.count("*").alias("rating_rows"), F.hll_sketch_estimate(sketch).alias(
        "raters"
    )
    return labelled(ratings).groupBy("business_id").agg(*agg_exprs)


def find_heavy_hitters(ratings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the users and businesses that account for at least a `min_support` fraction of rating rows.

    A frequent-items sketch yields at most 2 / min_support candidates of each kind, with no false negatives.
    A second pass counts only those candidates, so shuffle size does not grow with the number of ids.
    """
    # A single task merges the sketches, so build one per task slot rather than one per file.
    candidates = (
        ratings.coalesce(get_parallelism(ratings.sparkSession))
        .freqItems(list(PAIR_KEYS), min_support / 2)
        .first()
    )
    candidate_cols = (
        F.when(F.col(key).isin(ids), F.col(key)).alias(key)
        for key, ids in zip(PAIR_KEYS, candidates)
    )
    counts = (
        explode_by_entity(ratings.select(*candidate_cols))
        .groupBy(*ENTITY_KEYS)
        .agg(F.count("*").alias("estimated_rows"))
    )
    # Non-candidate ids are grouped under null, so the counts for each kind sum to the total row count.
    with_totals = counts.withColumn(
        "total", F.expr("sum(estimated_rows) OVER (PARTITION BY kind)")
    )
    return with_totals.filter(
        f"entity_id IS NOT NULL AND estimated_rows >= {min_support} * total"
    ).drop("total")

"""Salted joins for data with skewed join keys.

AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of a lookup
table already joined or aggregated on the key. AQE is also disabled in stateful streams. Salting the
hot keys works in all of these cases, and AQE remains available as a fallback.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import estimate_min_partitions, get_parallelism

# Maps the hash of each hot key to its number of salts.
HotKeys = Mapping[int, int]

# A key with at least this many rows is hot.
HOT_KEY_ROWS_CONF = "spark.starcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000

# Any key outside the top 1000 holds under 0.1% of the rows and is joined without salting.
MAX_SALTED_KEYS = 1000

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

_SAMPLED_ROWS_PER_HOT_KEY = 1000


def hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Find the keys with at least `min_rows` rows. This triggers a Spark job, so `df` should be materialized."""
    return find_hot_keys_per_table([df.select(*keys)], min_rows)[0]


def find_hot_keys_per_table(
    tables: Sequence[DataFrame], min_rows: int | None = None
) -> list[HotKeys]:
    """Find the hot keys of several tables in one job. Each table must contain only key columns.

    Hot keys only affect partitioning, so a sample is sufficient. A fixed number of salts is allocated
    in proportion to row count, which bounds row replication in the join.
    """
    spark = tables[0].sparkSession
    min_rows = min_rows or int(
        spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    hashes = (
        df.selectExpr(f"{index} AS table", "xxhash64(*) AS key")
        for index, df in enumerate(tables)
    )
    counts = (
        reduce(DataFrame.union, hashes)
        .sample(fraction, seed=0)
        .groupBy("table", "key")
        .count()
    )
    top_keys = (
        counts.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    num_salts = SALTS_PER_TASK * get_parallelism(spark)
    totals = Counter()
    hot_keys_by_table = [{} for _ in tables]
    for table, _, count in top_keys:
        totals[table] += count
    for table, key, count in top_keys:
        hot_keys_by_table[table][key] = math.ceil(num_salts * count / totals[table])
    return hot_keys_by_table


def spread_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `df.join(lookup, keys, how)` with hot keys salted. Supports inner and all left join types.

    The lookup rows of a hot key are replicated once per salt. If `df` is not materialized, pass the
    hot keys of its source table as `hot`.
    """
    keys = list(keys)
    hot = hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, keys, how)
    return (
        _add_salt(df, keys, hot)
        .join(_replicate_per_salt(lookup, keys, hot), [*keys, "_salt"], how)
        .drop("_salt")
    )


def two_sided_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    known: Sequence[HotKeys] = (),
) -> DataFrame:
    """Run an inner or left `spread_join` where the lookup may also be skewed.

    Keys that are hot in the lookup are joined with the sides swapped, so that the lookup rows are salted.
    Pass the hot keys of `df` and `lookup` as `known` unless both are materialized.
    """
    left_hot_keys, lookup_hot_keys = known or find_hot_keys_per_table(
        [df.select(*keys), lookup.select(*keys)]
    )
    if not lookup_hot_keys:
        return spread_join(df, lookup, keys, how, left_hot_keys)
    is_hot_in_lookup = F.xxhash64(*keys).isin(list(lookup_hot_keys))
    skewed_lookup = lookup.filter(is_hot_in_lookup)
    left_subset = df.filter(is_hot_in_lookup)
    joined = spread_join(
        df.filter(~is_hot_in_lookup),
        lookup.filter(~is_hot_in_lookup),
        keys,
        how,
        left_hot_keys,
    )
    joined = joined.unionByName(
        spread_join(skewed_lookup, left_subset, keys, hot=lookup_hot_keys)
    )
    if how == "inner":
        return joined
    unmatched = spread_join(
        left_subset,
        skewed_lookup.select(*keys).distinct(),
        keys,
        "left_anti",
        left_hot_keys,
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


@contextmanager
def pinned_for_joins(
    df: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache `df` salted, partitioned and sorted by `key`, and yield a function that joins a lookup to it.

    An iterative job then only needs to shuffle the lookup in each iteration.
    """
    hot = hot_keys(df, [key])
    join_keys = [key, "_salt"]
    cached_df = (
        _add_salt(df, [key], hot)
        .repartition(estimate_min_partitions(df), *join_keys)
        .sortWithinPartitions(join_keys)
    )
    cached_df.persist()
    try:
        yield lambda lookup: cached_df.join(
            _replicate_per_salt(lookup, [key], hot).hint("merge"), join_keys
        ).drop("_salt")
    finally:
        cached_df.unpersist()


def repartition_with_salt(
    df: DataFrame, key: str, hot: HotKeys, num_partitions: int
) -> DataFrame:
    """Repartition by `key` with hot keys salted, for aggregations that are wider than their input rows."""
    if not hot:
        return df.repartition(num_partitions, key)
    return (
        _add_salt(df, [key], hot)
        .repartition(num_partitions, key, "_salt")
        .drop("_salt")
    )


def _salt_count(keys: Sequence[str], hot: HotKeys) -> Column:
    key_hash = F.xxhash64(*keys)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot)).cast("array<bigint>"),
        F.lit(list(hot.values())).cast("array<int>"),
    )
    # Map lookups are linear scans, so rule out non-hot keys with a set membership check first.
    return F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)


def _add_salt(df: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    # The partition id separates exact duplicates and, unlike a random salt, is stable across task retries.
    hash_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "bigint")
    ]
    return df.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *hash_cols), _salt_count(keys, hot)),
    )


def _replicate_per_salt(
    lookup: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    return lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _salt_count(keys, hot) - 1))
    )

"""Join results computed on narrow tables back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import hot_keys, spread_join
from starcast.session import get_parallelism

_MIN_HOT_KEY_ROWS = 100


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with unique keys, salting keys in `df` that exceed half the average rows per task.

    `df` is counted and sampled before the join, so it should be materialized.
    """
    skew_threshold = df.count() // (2 * get_parallelism(df.sparkSession))
    return spread_join(
        df,
        lookup_df,
        [key],
        how,
        hot_keys(df, [key], max(skew_threshold, _MIN_HOT_KEY_ROWS)),
    )


def identity(id_col: str, *content: Column) -> Column:
    """Build a compact, non-null key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*content).alias("content"))


def lookup_documents(selected_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each row of `selected_df` to one row of `docs` where `identity` equals `key`, as a `document` struct."""
    # Match the key type of `selected_df` exactly so that the join can reuse the partitioning from dropDuplicates.
    key = key.cast(selected_df.schema["identity"].dataType)
    unique_docs = docs.select(
        key.alias("identity"), F.struct("*").alias("document")
    ).dropDuplicates(["identity"])
    return salted_join(selected_df, unique_docs, "identity")

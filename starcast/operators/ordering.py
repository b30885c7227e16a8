"""Running totals and top-k over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running total `<col>_so_far` (including the current row if `inclusive`) and `<col>_total` per group.

    A window over `keys` would sort an entire group in one task. Instead, rows are range-partitioned
    evenly, each partition is summed independently, and only one subtotal per partition and group is
    accumulated across partitions. `order` must have no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *range_keys,
            *(
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    local_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    local_sums = {
        f"{name}_so_far": F.coalesce(F.sum(name).over(local_window), F.lit(0))
        for name in sum_cols
    }
    cumulative_sums = {
        column: F.col(column) + local_sum for column, local_sum in local_sums.items()
    }
    return (
        partitioned.join(offsets, range_keys)
        .withColumns(cumulative_sums)
        .drop("_range")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the rank limit before the shuffle, so a large group shuffles only `k` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)

"""Aggregate expressions for prediction error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names for absolute error buckets, each one star wide except the last, which is unbounded.
ERROR_BUCKETS = ("errors_0_1", "errors_1_2", "errors_2_3", "errors_3_4", "errors_4_up")


def error_bucket(error: Column) -> Column:
    """Return the bucket index, from 0 for [0, 1) to 4 for 4 or more, or null for a negative or null error."""
    return F.when(error >= 0, F.least(error, F.lit(len(ERROR_BUCKETS) - 1)).cast("int"))


def mse(error: Column) -> Column:
    return F.avg(error * error)


def rmse(error: Column) -> Column:
    return F.sqrt(mse(error))


def bucket_counts(error: Column) -> list[Column]:
    """Return a count column for each of ERROR_BUCKETS. Pass the absolute error; negative values are not counted."""
    bucket = error_bucket(error)
    return [
        F.count_if(bucket == index).alias(name)
        for index, name in enumerate(ERROR_BUCKETS)
    ]


def midpoint_baseline() -> Column:
    """Return a baseline prediction: the mean of the supplied user and business average ratings."""
    return (F.col("avg_stars_user") + F.col("stars_biz")) / 2

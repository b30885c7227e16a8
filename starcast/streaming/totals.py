"""Streaming queries that maintain running aggregates in a KeyedTable.

Each `track_*` function returns a writer; choose a trigger and call `start()`. A micro-batch upserts only
the keys it changed, under its own change ID, so replaying it after a restart is idempotent. There are no
watermarks: late rows are always included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcast.functions.accuracy import ERROR_BUCKETS, bucket_counts, midpoint_baseline
from starcast.operators.datasets import FeatureTables, explode_by_entity
from starcast.operators.features import checkin_totals, labelled
from starcast.schema import ENTITY_KEYS, LABEL, PAIR_KEYS
from starcast.session import materialized_briefly
from starcast.sources.keyed_table import KeyedTable
from starcast.streaming.batches import (
    MaterializedLookups,
    for_each_batch,
    write_batches,
    read_stream_id,
)


def track_business_activity(
    checkins_df: DataFrame, photos_df: DataFrame, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain check-in and photo counts per business, summing across all of its check-in records."""
    checkin_counts_df = checkin_totals(checkins_df).withColumn("num_photos", F.lit(0))
    activity_df = checkin_counts_df.union(photos_df.selectExpr("business_id", "0", "1"))
    totals_df = activity_df.groupBy("business_id").agg(
        *_sums("num_checkin", "num_photos")
    )
    return _write_updates(
        totals_df, _activity_table(checkins_df.sparkSession, table_path), checkpoint
    )


def read_business_activity(spark: SparkSession, table_path: str) -> DataFrame:
    return _activity_table(spark, table_path).read()


def track_daily_error(
    ratings_df: DataFrame, tables: FeatureTables, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain the midpoint predictor's RMSE and error distribution per rating date."""
    spark = ratings_df.sparkSession
    lookups = MaterializedLookups(tables)
    table = _daily_table(spark, table_path)
    error = F.abs(F.col(LABEL) - midpoint_baseline())
    agg_exprs = (
        F.count("*").alias("n"),
        F.sum(error * error).alias("squared_error"),
        *bucket_counts(error),
    )

    def compute_daily_metrics(batch_df: DataFrame) -> DataFrame:
        stream_id = F.lit(read_stream_id(spark, checkpoint))
        daily_df = (
            lookups.narrowed_to(batch_df)
            .attach(batch_df)
            .groupBy("rated_on")
            .agg(*agg_exprs)
        )
        if table.exists():
            # A stream with a new checkpoint reprocesses all ratings, so ignore totals written by earlier streams.
            existing_df = (
                table.read(matching=batch_df)
                .filter(F.col("stream") == stream_id)
                .select(daily_df.columns)
            )
            daily_df = (
                daily_df.union(existing_df)
                .groupBy("rated_on")
                .agg(*_sums(*daily_df.columns[1:]))
            )
        return daily_df.withColumns(
            {"rmse": F.expr("sqrt(squared_error / n)"), "stream": stream_id}
        )

    dated_df = (
        labelled(ratings_df)
        .filter("rated_at IS NOT NULL")
        .selectExpr(*PAIR_KEYS, LABEL, "date(rated_at) AS rated_on")
    )
    return write_batches(dated_df, compute_daily_metrics, table, checkpoint)


def read_daily_error(spark: SparkSession, table_path: str) -> DataFrame:
    return (
        _daily_table(spark, table_path)
        .read()
        .select("rated_on", "n", "rmse", *ERROR_BUCKETS)
    )


def track_rating_averages(
    ratings_df: DataFrame, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain the count and average of current ratings for each user and business.

    The current rating of a (user, business) pair is its latest; null timestamps sort first, and ties go to
    the higher stars. A superseded rating must be retracted from both averages, which Spark's streaming
    aggregations do not support. Current ratings are therefore stored too, and each batch looks up only its own pairs.
    """
    spark = ratings_df.sparkSession
    current_table = KeyedTable(spark, f"{table_path}/current", PAIR_KEYS, hot={})
    averages_table = _averages_table(spark, table_path)

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        if not current_table.has(change_id):
            latest_df = batch_df.groupBy(*PAIR_KEYS).agg(
                F.max(F.struct("rated_at", LABEL)).alias("rating")
            )
            with materialized_briefly(latest_df) as incoming_df:
                current_table.upsert(
                    _get_rating_updates(incoming_df, current_table), change_id
                )
        if not averages_table.has(change_id):
            averages_table.upsert(
                _compute_updated_averages(
                    current_table.written_by(change_id), averages_table
                ),
                change_id,
            )

    return for_each_batch(labelled(ratings_df), upsert_batch, checkpoint)


def read_rating_averages(spark: SparkSession, table_path: str) -> DataFrame:
    return _averages_table(spark, table_path).read().drop("parts")


def _get_rating_updates(incoming_df: DataFrame, current_table: KeyedTable) -> DataFrame:
    """Return the pairs whose `rating` this batch inserts or updates, with the replaced stars, if any."""
    if current_table.exists():
        existing_df = current_table.read(matching=incoming_df).selectExpr(
            *PAIR_KEYS, "rating AS held"
        )
        incoming_df = incoming_df.join(existing_df, list(PAIR_KEYS), "left")
    else:
        incoming_df = incoming_df.withColumn(
            "held", F.lit(None).cast(incoming_df.schema["rating"].dataType)
        )
    return incoming_df.filter("held IS NULL OR rating > held").selectExpr(
        *PAIR_KEYS, "rating", "held.stars AS replaced"
    )


def _compute_updated_averages(
    updates_df: DataFrame, averages_table: KeyedTable
) -> DataFrame:
    """Return updated aggregates for the users and businesses in the output of `_get_rating_updates`.

    Every double is an integer multiple (`units`) of a power of two (`scale`). Sums are stored as one exact
    partial sum per scale in `parts`, so adding and retracting ratings accumulates no floating-point error.
    """
    signed_df = updates_df.selectExpr(
        *PAIR_KEYS, "stack(2, rating.stars, 1L, replaced, -1L) AS (stars, ratings)"
    )
    deltas_df = explode_by_entity(
        signed_df.filter("stars IS NOT NULL"), "stars", "ratings"
    )
    scaled_df = deltas_df.withColumn(
        "scale", F.expr("pow(2, greatest(floor(log2(abs(stars))) - 54, -1074))")
    )
    sums_df = scaled_df.selectExpr(
        *ENTITY_KEYS,
        "scale",
        "ratings",
        "(ratings * bigint(stars / scale))::decimal(38) AS units",
    )
    if averages_table.exists():
        sums_df = sums_df.unionByName(
            averages_table.read(matching=deltas_df).select(
                *ENTITY_KEYS, F.inline("parts")
            )
        )
    sums_df = (
        sums_df.groupBy(*ENTITY_KEYS, "scale")
        .agg(*_sums("ratings", "units"))
        .filter("ratings > 0")
    )
    agg_exprs = (
        "sum(ratings) AS review_count",
        "sort_array(collect_list(struct(scale, ratings, units))) AS parts",
    )
    total = F.expr(
        "reduce(parts, 0D, (total, part) -> total + double(part.units) * part.scale)"
    )
    return (
        sums_df.groupBy(*ENTITY_KEYS)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("average_stars", total / F.col("review_count"))
    )


def _sums(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def _write_updates(
    aggregates_df: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        if table.has(change_id):
            # This batch is already committed, but it must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, change_id)

    return for_each_batch(aggregates_df, upsert_batch, checkpoint).outputMode("update")


def _activity_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ("business_id",), hot={})


def _daily_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ("rated_on",), hot={})


def _averages_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/averages", ENTITY_KEYS, hot={})

"""Streaming jobs that append to a Parquet table.

Each job function returns a writer; choose a trigger and call `start()`. Every micro-batch is
committed atomically under its own id, so writes are exactly-once across restarts from the same
`checkpoint`, and the readers in this module never see a partial batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcast.boosting.model import BoostedModel
from starcast.operators.datasets import FeatureTables
from starcast.operators.features import labelled
from starcast.schema import LABEL, PAIR_KEYS
from starcast.sources import formats
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.tables import Inputs
from starcast.streaming.batches import MaterializedLookups, write_batches

_INGESTED_SCHEMA = (
    "user_id string, business_id string, stars double, line string, verdict string"
)


def ingest_ratings(
    lines: DataFrame, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Parse incoming rating lines, quarantining invalid lines verbatim in separate partitions.

    Valid and invalid rows share a table so they are committed together. `read_ingested_ratings` and
    `read_quarantined_lines` each scan only their own partitions.
    """
    classified_df = formats.RATINGS.classify(lines).filter(
        F.col("verdict") != formats.HEADER
    )
    output_df = classified_df.withColumn(
        "line", F.when(F.col("verdict") != formats.GOOD, F.col("line"))
    )
    writer = output_df.writeStream.format("parquet").partitionBy("verdict")
    return writer.options(path=table_path, checkpointLocation=checkpoint)


def read_ingested_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    ingested_df = spark.read.schema(_INGESTED_SCHEMA).parquet(table_path)
    return ingested_df.filter(F.col("verdict") == formats.GOOD).select(
        *PAIR_KEYS, LABEL
    )


def read_quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    ingested_df = spark.read.schema(_INGESTED_SCHEMA).parquet(table_path)
    return ingested_df.filter(F.col("verdict") != formats.GOOD).selectExpr(
        "line", "verdict AS reason"
    )


def append_to_training_set(
    ratings: DataFrame, tables: FeatureTables, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Enrich incoming ratings with features. Read the result with `read_appended_rows`."""
    lookups = MaterializedLookups(tables)
    table = KeyedTable(ratings.sparkSession, table_path)
    labelled_df = labelled(ratings).select(*PAIR_KEYS, "rated_at", LABEL)
    return write_batches(
        labelled_df,
        lambda batch: lookups.narrowed_to(batch).attach(batch),
        table,
        checkpoint,
    )


def score_pairs(
    pairs: DataFrame, inputs: Inputs, model_path: str, table_path: str, checkpoint: str
) -> DataStreamWriter:
    """Score every incoming pair with a saved model, using mean imputation for unknown ids.

    Read the result with `read_appended_rows`.
    """
    model = BoostedModel.load(inputs.spark, model_path)
    tables = FeatureTables.build(inputs, model.options)
    lookups = MaterializedLookups(tables)
    fill_values = tables.stand_ins()

    def score_batch(batch: DataFrame) -> DataFrame:
        return model.predict(
            lookups.narrowed_to(batch).attach_imputed(batch, fill_values)
        ).select(*PAIR_KEYS, "prediction")

    return write_batches(
        pairs.select(*PAIR_KEYS),
        score_batch,
        KeyedTable(inputs.spark, table_path),
        checkpoint,
    )


def read_appended_rows(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path).read()

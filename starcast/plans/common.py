"""Shared helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from starcast.boosting.settings import TreeSettings
from starcast.jobs.prediction import PredictionJob
from starcast.operators.datasets import FeatureTables
from starcast.schema import FeatureOptions
from starcast.sources import storage
from starcast.sources.tables import StoredTables

# Default as-of time for computing account age, fixed so that results are reproducible.
AS_OF = datetime(2019, 1, 1, 12)


def open_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> tuple[StoredTables, FeatureTables]:
    """Return the stored input tables and the feature tables derived from them. Both are lazily evaluated."""
    inputs = StoredTables(spark, data_dir)
    return inputs, FeatureTables.build(inputs, FeatureOptions(as_of))


def create_prediction_job(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings | None = None,
    as_of: datetime = AS_OF,
    strict: bool = False,
    model_path: str | None = None,
) -> PredictionJob:
    """Create a prediction job over the stored inputs. The model is trained on first use.

    If a saved model exists at `model_path`, it is used instead, along with its own as-of time.
    """
    model_exists = model_path and storage.exists(spark, model_path)
    inputs = StoredTables(spark, data_dir)
    return PredictionJob(
        inputs,
        settings,
        None if model_exists else as_of,
        strict=strict,
        model_path=model_path,
    )

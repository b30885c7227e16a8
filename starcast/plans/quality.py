"""Data quality and profiling reports for the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits, profiling, sketches
from starcast.plans.common import open_tables
from starcast.plans.features import training_set
from starcast.sources.tables import StoredTables


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and pairs dropped by unmatched join keys, and the rows added by duplicate keys."""
    inputs, tables = open_tables(spark, data_dir)
    return audits.join_coverage(inputs.ratings, inputs.pairs, tables)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user, business and check-in keys, which cause join fan-out in training and scoring."""
    return audits.find_duplicate_keys(StoredTables(spark, data_dir))


def supplied_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the supplied star averages with the training ratings to assess label leakage."""
    inputs, tables = open_tables(spark, data_dir)
    return audits.compare_supplied_averages(inputs.ratings, tables)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, exact median and standard deviation of the label and each training feature."""
    return profiling.feature_summary(training_set(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to identify predictive and redundant features."""
    return profiling.feature_correlations(training_set(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring sets."""
    inputs, tables = open_tables(spark, data_dir)
    return profiling.feature_drift(
        tables.labelled_set(inputs.ratings), tables.scoring_set(inputs.pairs)
    )


def stars_by_business_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by each of price tier, noise level, dress code and open status."""
    return profiling.stars_by_business_trait(training_set(spark, data_dir))


def approx_feature_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 31 approximate quantiles per feature, as tree split candidates and to reveal long tails."""
    return profiling.split_points(training_set(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each business."""
    return sketches.estimate_distinct_raters(StoredTables(spark, data_dir).ratings)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and businesses that each account for at least 0.2% of the ratings."""
    return sketches.find_heavy_hitters(StoredTables(spark, data_dir).ratings)

"""Feature tables: per user, per business, and joined to ratings and pairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features
from starcast.operators.deliveries import ProfileParts
from starcast.operators.history import prior_averages
from starcast.plans.common import AS_OF, open_tables
from starcast.sources.tables import StoredTables


def user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Return the seven model features for each valid user, including account age in days."""
    return features.user_features(StoredTables(spark, data_dir).users, as_of, strict)


def business_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Derive the fourteen model features for each valid business from its profile, attributes and categories."""
    return features.business_features(StoredTables(spark, data_dir).businesses, strict)


def checkin_totals(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Sum the time-slot counts of each valid check-in record."""
    return features.checkin_totals(StoredTables(spark, data_dir).checkins, strict)


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos of each business."""
    return features.photo_counts(StoredTables(spark, data_dir).photos)


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sixteen features per business: the fourteen base features plus check-in and photo counts."""
    inputs = StoredTables(spark, data_dir)
    return ProfileParts.of(inputs.businesses, inputs.checkins, inputs.photos).profile()


def user_means(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the seven means used to impute features for unknown users."""
    return features.user_means(user_features(spark, data_dir, as_of))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five means used to impute features for unknown businesses."""
    return features.business_means(business_features(spark, data_dir))


def attire_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business's dress code as an ordinal instead of three one-hot flags."""
    return features.attire_ordinal(StoredTables(spark, data_dir).businesses)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raw `categories` length, which the model uses, and its number of category names."""
    return features.category_counts(StoredTables(spark, data_dir).businesses)


def attribute_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each business attribute is present and true, to support feature selection."""
    return features.attribute_inventory(StoredTables(spark, data_dir).businesses)


def training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every labelled rating with a known user and business, joined to its 23 features."""
    inputs, tables = open_tables(spark, data_dir, as_of)
    return tables.labelled_set(inputs.ratings)


def scoring_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every pair with a known user and business, joined to the 23 features used in training."""
    inputs, tables = open_tables(spark, data_dir, as_of)
    return tables.scoring_set(inputs.pairs)


def scoring_set_imputed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every pair with its 23 features, imputing means and defaults for unknown users and businesses."""
    inputs, tables = open_tables(spark, data_dir, as_of)
    return tables.scoring_set(inputs.pairs, impute=True)


def prior_star_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped rating with its prior user and business averages, avoiding label leakage."""
    return prior_averages(StoredTables(spark, data_dir).ratings)

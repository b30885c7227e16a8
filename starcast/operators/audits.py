"""Data quality checks across the input tables, to catch issues that a model would mask."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.datasets import FeatureTables, explode_by_entity, look_up
from starcast.operators.features import labelled
from starcast.operators.skew import spread_join
from starcast.schema import ENTITY_KEYS, LABEL, PAIR_KEYS
from starcast.session import create_local_df
from starcast.sources.tables import Inputs


def with_match_counts(df: DataFrame, tables: FeatureTables) -> DataFrame:
    """Add `user_rows` and `business_rows`: the number of feature rows matching each id, or null if unmatched."""
    user_counts = tables.users.groupBy("user_id").agg(F.count("*").alias("user_rows"))
    business_counts = tables.profile.groupBy("business_id").agg(
        F.count("*").alias("business_rows")
    )
    return look_up(df, user_counts, business_counts, "left")


def join_coverage(
    ratings: DataFrame, pairs: DataFrame, tables: FeatureTables
) -> DataFrame:
    """Count the input and output rows of the feature joins, by source and by which join keys match."""
    keys_df = (
        labelled(ratings)
        .selectExpr("'ratings' AS source", *PAIR_KEYS)
        .union(pairs.selectExpr("'pairs'", *PAIR_KEYS))
    )
    match_counts = with_match_counts(keys_df, tables).selectExpr(
        "source",
        "isnotnull(user_rows)",
        "isnotnull(business_rows)",
        "1L",
        "user_rows * business_rows",
    )
    all_combinations = create_local_df(
        keys_df.sparkSession,
        product(("ratings", "pairs"), (True, False), (True, False), [0], [0]),
        "source string, user_known boolean, business_known boolean, input_rows bigint, output_rows bigint",
    )
    sums = (F.sum(name).alias(name) for name in ("input_rows", "output_rows"))
    return (
        all_combinations.union(match_counts)
        .groupBy("source", "user_known", "business_known")
        .agg(*sums)
    )


def find_duplicate_keys(inputs: Inputs) -> DataFrame:
    """Find duplicate ids in users, businesses and check-ins, and count the ratings and pairs they fan out."""
    ids = [
        inputs.users.selectExpr(
            "'user_profiles' AS source", "'user' AS kind", "user_id AS entity_id"
        ),
        inputs.businesses.selectExpr("'businesses'", "'business'", "business_id"),
        inputs.checkins.selectExpr("'checkins'", "'business'", "business_id"),
    ]
    key_counts = (
        reduce(DataFrame.union, ids)
        .groupBy("source", *ENTITY_KEYS)
        .agg(F.count("*").alias("copies"))
    )
    refs = inputs.ratings.selectExpr(*PAIR_KEYS, "true AS is_rating").union(
        inputs.pairs.selectExpr(*PAIR_KEYS, "false")
    )
    agg_exprs = F.expr("count_if(is_rating) AS rating_rows"), F.expr(
        "count_if(NOT is_rating) AS pair_rows"
    )
    ref_counts = (
        explode_by_entity(refs, "is_rating").groupBy(*ENTITY_KEYS).agg(*agg_exprs)
    )
    audit = (
        key_counts.filter("copies > 1")
        .join(ref_counts, list(ENTITY_KEYS), "left")
        .fillna(0)
    )
    return audit.select("source", "entity_id", "copies", "rating_rows", "pair_rows")


def compare_supplied_averages(ratings: DataFrame, tables: FeatureTables) -> DataFrame:
    """Compare each profile's supplied average and count with those observed in the ratings.

    If the ratings make up most of the supplied count, the supplied average already includes the
    labels. This target leakage makes a model that relies on it look more accurate than it is.
    """
    supplied = tables.users.selectExpr(
        "'user'", "user_id", "avg_stars_user", "num_reviews_user"
    ).union(
        tables.businesses.selectExpr(
            "'business'", "business_id", "stars_biz", "num_reviews_biz"
        )
    )
    agg_exprs = F.count("*").alias("observed_count"), F.avg(LABEL).alias(
        "observed_stars"
    )
    observed = (
        explode_by_entity(labelled(ratings), LABEL)
        .groupBy(*ENTITY_KEYS)
        .agg(*agg_exprs)
    )
    audit = spread_join(
        supplied.toDF(*ENTITY_KEYS, "supplied_stars", "supplied_count"),
        observed,
        ENTITY_KEYS,
        "left",
    )
    share = F.expr("if(supplied_count > 0, observed_count / supplied_count, NULL)")
    return audit.fillna(0, "observed_count").withColumn("observed_share", share)

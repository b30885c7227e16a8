"""User and business feature engineering. Duplicate rows are preserved.

Invalid rows are dropped. With `strict`, the input is validated first and any invalid row raises InvalidInputError.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.errors import InvalidInputError
from starcast.functions import attributes as attr
from starcast.functions.scalars import days_since, is_finite, parse_date
from starcast.operators.skew import (
    HotKeys,
    find_hot_keys_per_table,
    two_sided_salted_join,
    spread_join,
)
from starcast.schema import (
    ATTIRE_FLAGS,
    BUSINESS_FEATURES,
    LABEL,
    NOISE_FLAGS,
    PROFILE_FEATURES,
    USER_COUNTS,
    USER_FEATURES,
)

# Features that are mean-imputed for unknown businesses.
AVERAGED_BUSINESS_FEATURES = (
    "stars_biz",
    "num_reviews_biz",
    "num_attributes",
    "num_true_attributes",
    "num_categories",
)


def _filter_valid_rows(
    rows: DataFrame, is_valid: Column, record_type: str, strict: bool
) -> DataFrame:
    if strict:
        invalid_row = rows.filter(~is_valid.eqNullSafe(True)).first()
        if invalid_row:
            raise InvalidInputError(f"invalid {record_type}: {invalid_row!r:.300}")
    return rows.filter(is_valid)


def _all_not_null(*cols: str) -> Column:
    return reduce(operator.and_, map(F.isnotnull, cols))


def labelled(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Return the ratings or pairs with a finite label."""
    return _filter_valid_rows(rows, is_finite(LABEL), "rating", strict)


def user_features(users: DataFrame, as_of: datetime, strict: bool = False) -> DataFrame:
    """Build the seven features for each user with all numeric fields and a parseable signup date."""
    signup_date = parse_date(F.col("member_since"))
    is_valid = (
        is_finite("average_stars")
        & _all_not_null(*USER_COUNTS)
        & signup_date.isNotNull()
    )
    valid_users = _filter_valid_rows(users, is_valid, "user", strict)
    return valid_users.select(
        "user_id", "average_stars", *USER_COUNTS, days_since(signup_date, as_of)
    ).toDF("user_id", *USER_FEATURES)


def business_features(
    businesses: DataFrame, strict: bool = False, count_category_names: bool = False
) -> DataFrame:
    """Build the fourteen features for each business with stars, a review count and an open status.

    `num_categories` is the raw length of the categories, unless `count_category_names` is set.
    """
    attributes = F.col("attributes")
    count_categories = (
        attr.category_name_count if count_category_names else attr.category_length
    )
    is_valid = is_finite("stars") & _all_not_null("review_count", "is_open")
    parsed = _filter_valid_rows(businesses, is_valid, "business", strict).select(
        "business_id",
        "is_open",
        F.col("stars").alias("stars_biz"),
        F.col("review_count").alias("num_reviews_biz"),
        attr.price_tier(attributes).alias("pricing_biz"),
        attr.encode_ordinal_attribute(
            attributes, attr.NOISE_KEY, attr.NOISE_LEVELS
        ).alias("noise"),
        attr.encode_ordinal_attribute(
            attributes, attr.ATTIRE_KEY, attr.ATTIRE_LEVELS
        ).alias("attire"),
        attr.attribute_count(attributes).alias("num_attributes"),
        attr.true_attribute_count(attributes).alias("num_true_attributes"),
        count_categories(F.col("category_text"), F.col("category_list")).alias(
            "num_categories"
        ),
    )
    one_hot_exprs = {
        flag: f"int({ordinal_col} = {level}) AS {flag}"
        for ordinal_col, flag_cols in (("noise", NOISE_FLAGS), ("attire", ATTIRE_FLAGS))
        for level, flag in enumerate(flag_cols, start=1)
    }
    return parsed.selectExpr(
        "business_id", *(one_hot_exprs.get(name, name) for name in BUSINESS_FEATURES)
    )


def checkin_totals(checkins: DataFrame, strict: bool = False) -> DataFrame:
    """Sum each check-in record's counts. A null map or count is invalid; a total overflowing 64 bits is an error."""
    counts = F.map_values("time")
    valid_checkins = _filter_valid_rows(
        checkins,
        F.forall(counts, lambda count: count.isNotNull()),
        "check-in record",
        strict,
    )

    def sum_counts(data_type: str) -> Column:
        return F.aggregate(counts, F.lit(0).cast(data_type), F.try_add).try_cast(
            "bigint"
        )

    # Fall back to slower decimal arithmetic only when a partial sum overflows.
    overflow_error = F.raise_error(
        F.format_string("the check-ins of %s do not fit in 64 bits", "business_id")
    )
    total = F.coalesce(sum_counts("bigint"), sum_counts("decimal(38)"), overflow_error)
    return valid_checkins.select("business_id", total.alias("num_checkin"))


def photo_counts(photos: DataFrame) -> DataFrame:
    return photos.groupBy("business_id").agg(F.count("*").alias("num_photos"))


def business_profile(
    features: DataFrame,
    checkins: DataFrame,
    photos: DataFrame,
    hot_ids: Sequence[HotKeys] = (),
) -> DataFrame:
    """Join business features with check-in totals and photo counts, filling missing values with 0.

    Each business gets one row per check-in record. `hot_ids` optionally supplies the precomputed
    hot ids of `features` and of `checkins`.
    """
    keys = ["business_id"]
    hot_ids = hot_ids or find_hot_keys_per_table(
        [features.select(keys), checkins.select(keys)]
    )
    profile = two_sided_salted_join(
        spread_join(features, photos, keys, "left", hot_ids[0]),
        checkins,
        keys,
        "left",
        hot_ids,
    )
    return profile.fillna(0, ["num_checkin", "num_photos"]).select(
        "business_id", *PROFILE_FEATURES
    )


def user_means(features: DataFrame) -> DataFrame:
    """Return a single row with the mean of each user feature, not weighted by rating count."""
    return features.selectExpr(
        "count(*) AS user_rows", *(f"avg({name}) AS {name}" for name in USER_FEATURES)
    )


def business_means(features: DataFrame) -> DataFrame:
    """Return a single row with the means used to impute features for unknown businesses."""
    means = (f"avg({name}) AS {name}" for name in AVERAGED_BUSINESS_FEATURES)
    return features.selectExpr("count(*) AS business_rows", *means)


def attire_ordinal(businesses: DataFrame) -> DataFrame:
    """Encode the dress code as an ordinal: 1 casual, 2 dressy, 3 formal, 0 otherwise."""
    level = attr.encode_ordinal_attribute(
        F.col("attributes"), attr.ATTIRE_KEY, attr.ATTIRE_LEVELS
    )
    return businesses.select("business_id", level.alias("attire_level"))


def category_counts(businesses: DataFrame) -> DataFrame:
    """Return the raw length of each business's categories and the number of category names."""
    categories = F.col("category_text"), F.col("category_list")
    return businesses.select(
        "business_id",
        attr.category_length(*categories).alias("num_categories"),
        attr.category_name_count(*categories).alias("num_names"),
    )


def attribute_inventory(businesses: DataFrame) -> DataFrame:
    """Count the total, "True" and null values for each attribute path, including nested paths."""
    leaves = businesses.select(F.inline(attr.attribute_leaves(F.col("attributes"))))
    return leaves.groupBy(F.col("key").alias("path")).agg(
        F.count("*").alias("leaves"),
        F.count_if(attr.is_true_text(F.col("value"))).alias("true_leaves"),
        F.count_if(F.is_variant_null("value")).alias("null_leaves"),
    )

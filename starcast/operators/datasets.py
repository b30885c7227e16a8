"""Joins the 23 features onto ratings and pairs. Training, scoring and streaming share one builder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import DEFAULT_PRICE
from starcast.operators import features
from starcast.operators.skew import (
    HotKeys,
    hot_keys,
    find_hot_keys_per_table,
    two_sided_salted_join,
)
from starcast.schema import ENTITY_KEYS, FEATURES, LABEL, PAIR_KEYS, FeatureOptions
from starcast.session import materialize, run_concurrently
from starcast.sources.tables import Inputs


@dataclass(frozen=True)
class FeatureTables:
    """User features, business features, and the business profile that adds check-in and photo counts.

    `crowded` holds the heavily duplicated ids of `users` and of `profile`, in that order.
    """

    users: DataFrame
    businesses: DataFrame
    profile: DataFrame
    crowded: Sequence[HotKeys]

    @classmethod
    def build(
        cls, inputs: Inputs, options: FeatureOptions, strict: bool = False
    ) -> FeatureTables:
        users = features.user_features(inputs.users, options.as_of, strict)
        businesses = features.business_features(
            inputs.businesses, strict, options.count_category_names
        )
        activity = features.checkin_totals(
            inputs.checkins, strict
        ), features.photo_counts(inputs.photos)
        return cls.of_parts(
            users, (businesses, *activity), find_heavily_duplicated_ids(inputs)
        )

    @classmethod
    def of_parts(
        cls,
        users: DataFrame,
        parts: Sequence[DataFrame],
        duplicated_ids: Sequence[HotKeys],
    ) -> FeatureTables:
        """Build from user features, the three business profile parts and the `find_heavily_duplicated_ids` result."""
        user_hot_ids, business_hot_ids, checkin_hot_ids = duplicated_ids
        profile = features.business_profile(*parts, (business_hot_ids, checkin_hot_ids))
        return cls(
            users,
            parts[0],
            profile,
            (user_hot_ids, {**business_hot_ids, **checkin_hot_ids}),
        )

    def materialized(self) -> FeatureTables:
        """Materialize both lookup tables, for jobs that join against them repeatedly."""
        users, profile = run_concurrently(materialize, [self.users, self.profile])
        return replace(self, users=users, profile=profile)

    def attach(self, df: DataFrame, hot_ids: HotKeys | None = None) -> DataFrame:
        """Append the 23 feature columns to `df`, dropping rows with an unknown user or business.

        Unless `df` is a stored table, pass the `find_hot_ids` result for its source table as `hot_ids`.
        """
        joined = look_up(df, self.users, self.profile, "inner", hot_ids, self.crowded)
        return joined.selectExpr(*df.columns, *FEATURES)

    def attach_imputed(
        self, df: DataFrame, fill_values: dict[str, float] | None = None
    ) -> DataFrame:
        """Like `attach`, but flag unknown users and businesses and impute `fill_values` (default: `stand_ins()`)."""
        users = self.users.withColumn("user_known", F.lit(True))
        profile = self.profile.withColumn("business_known", F.lit(True))
        joined = look_up(df, users, profile, "left", crowded=self.crowded).selectExpr(
            *df.columns,
            "user_known",
            "business_known",
            *(f"double({name}) AS {name}" for name in FEATURES),
        )
        return joined.fillna(
            {
                "user_known": False,
                "business_known": False,
                **(fill_values or self.stand_ins()),
            }
        )

    def stand_ins(self) -> dict[str, float]:
        """Return imputation values: means over the entity rows where meaningful, the default price, otherwise 0."""
        fill_values = dict.fromkeys(FEATURES, 0) | {"pricing_biz": DEFAULT_PRICE}
        means = [
            features.user_means(self.users),
            features.business_means(self.businesses),
        ]
        for row in run_concurrently(lambda df: df.first(), means):
            fill_values |= row.asDict()
        return {
            name: float(fill_values[name])
            for name in FEATURES
            if fill_values[name] is not None
        }

    def labelled_set(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Return the ids, label and features of training ratings or held-out evaluation pairs."""
        return self.attach(features.labelled(df, strict).select(*PAIR_KEYS, LABEL))

    def scoring_set(self, pairs: DataFrame, impute: bool = False) -> DataFrame:
        """Return the ids and features of the pairs to score, without labels."""
        pairs = pairs.select(*PAIR_KEYS)
        return self.attach_imputed(pairs) if impute else self.attach(pairs)


def find_hot_ids(df: DataFrame) -> HotKeys:
    """Find the hot user and business ids in a stored table of ratings or pairs, in a single scan."""
    return hot_keys(df.select(F.explode(F.array(*PAIR_KEYS)).alias("id")), ["id"])


def find_heavily_duplicated_ids(inputs: Inputs) -> list[HotKeys]:
    """Find the heavily duplicated ids in the user, business and check-in tables, in a single job."""
    business_ids = (
        table.select("business_id") for table in (inputs.businesses, inputs.checkins)
    )
    return find_hot_keys_per_table([inputs.users.select("user_id"), *business_ids])


def look_up(
    df: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    how: str,
    hot_ids: HotKeys | None = None,
    crowded: Sequence[HotKeys] = ({}, {}),
) -> DataFrame:
    """Join `df` with a user lookup table and a business lookup table.

    Skewed keys are salted on both sides: `hot_ids` for `df` (detected if omitted) and `crowded` for
    the two lookup tables.
    """
    hot_ids = find_hot_ids(df) if hot_ids is None else hot_ids
    if hot_ids:
        # Salts derive from string columns. The source partition id distinguishes exact duplicates after the first join.
        df = df.withColumn("_origin", F.spark_partition_id().cast("string"))
    # Join the narrower user table first, since its columns must go through the second shuffle.
    for key, lookup, lookup_hot_ids in zip(PAIR_KEYS, (users, businesses), crowded):
        df = two_sided_salted_join(df, lookup, [key], how, (hot_ids, lookup_hot_ids))
    return df.drop("_origin")


def explode_by_entity(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row into two, with `kind` "user" or "business" and the corresponding id as `entity_id`."""
    renamed = df.withColumnsRenamed({"user_id": "user", "business_id": "business"})
    return renamed.unpivot(list(keep_cols), ["user", "business"], *ENTITY_KEYS)

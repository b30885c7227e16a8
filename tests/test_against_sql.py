"""Test each exact built-in query against its SQL equivalent."""

import pytest

from starcast.plans import (
    features,
    features_sql,
    quality,
    quality_sql,
)
from tests.helpers import assert_matches_sql, data_dir

SQL_BY_QUERY = {
    features.user_features: features_sql.USER_FEATURES_SQL,
    features.business_features: features_sql.BUSINESS_FEATURES_SQL,
    features.checkin_totals: features_sql.CHECKIN_TOTALS_SQL,
    features.photo_counts: features_sql.PHOTO_COUNTS_SQL,
    features.business_profile: features_sql.BUSINESS_PROFILE_SQL,
    features.user_means: features_sql.USER_MEANS_SQL,
    features.business_means: features_sql.BUSINESS_MEANS_SQL,
    features.attire_ordinal: features_sql.ATTIRE_ORDINAL_SQL,
    features.category_counts: features_sql.CATEGORY_COUNTS_SQL,
    features.attribute_inventory: features_sql.ATTRIBUTE_INVENTORY_SQL,
    features.training_set: features_sql.TRAINING_SET_SQL,
    features.scoring_set: features_sql.SCORING_SET_SQL,
    features.scoring_set_imputed: features_sql.SCORING_SET_IMPUTED_SQL,
    features.prior_star_averages: features_sql.PRIOR_STAR_AVERAGES_SQL,
    quality.join_coverage: quality_sql.JOIN_COVERAGE_SQL,
    quality.repeated_key_audit: quality_sql.REPEATED_KEY_AUDIT_SQL,
    quality.supplied_average_audit: quality_sql.SUPPLIED_AVERAGE_AUDIT_SQL,
    quality.feature_summary: quality_sql.FEATURE_SUMMARY_SQL,
    quality.feature_correlations: quality_sql.FEATURE_CORRELATIONS_SQL,
    quality.feature_drift: quality_sql.FEATURE_DRIFT_SQL,
    quality.stars_by_business_trait: quality_sql.STARS_BY_BUSINESS_TRAIT_SQL,
}

# These queries return a fixed set of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    features.user_means: 1,
    features.business_means: 1,
    quality.join_coverage: 8,
    quality.feature_summary: 24,
    quality.feature_correlations: 276,
    quality.feature_drift: 23,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_stored_tables(spark, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")), data_dir("sf0.01"), SQL_BY_QUERY[query]
    )


@parametrize_queries
def test_matches_sql_on_skewed_tables_with_salted_joins(
    spark, skewed, as_if_large, query
):
    assert_matches_sql(query(spark, skewed), skewed, SQL_BY_QUERY[query])


@parametrize_queries
def test_empty_input_returns_zero_counts_and_null_statistics(spark, empty, query):
    result_df = query(spark, empty)
    rows = result_df.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query, 0)
    for name, data_type in result_df.dtypes:
        if data_type in ("bigint", "double"):
            assert all(
                row[name] == (0 if data_type == "bigint" else None) for row in rows
            )

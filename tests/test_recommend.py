"""Compare pruned recommendations with exhaustive scoring of all candidates."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starcast import session
from starcast.boosting.bounds import score_margin_upper_bound
from starcast.boosting.settings import TreeSettings
from starcast.operators.recommend import top_recommendations
from starcast.plans.common import open_tables, create_prediction_job
from starcast.schema import PROFILE_FEATURES
from starcast.session import create_local_df
from tests.helpers import data_dir, fetch_sql_rows, write_tables

ALL_CANDIDATES_SQL = """
SELECT ratings.user_id, other.business_id
FROM ratings JOIN businesses rated USING (business_id) JOIN businesses other ON other.city = rated.city
EXCEPT SELECT user_id, business_id FROM ratings
"""


def scored(spark, model, tables, pairs):
    features_df = tables.attach(
        create_local_df(spark, pairs, "user_id string, business_id string")
    )
    return model.predict(features_df)


def assert_matches_exhaustive_scoring(spark, model, input_dir, k):
    inputs, tables = open_tables(spark, input_dir)
    scores_by_user = defaultdict(dict)
    candidates_df = scored(
        spark, model, tables, fetch_sql_rows(input_dir, ALL_CANDIDATES_SQL)
    )
    for user, business, prediction in sorted(
        candidates_df.select("user_id", "business_id", "prediction").collect()
    ):
        scores_by_user[user][business] = prediction
    expected = [
        (user, rank, business, scores[business])
        for user, scores in scores_by_user.items()
        for rank, business in enumerate(
            sorted(scores, key=lambda business: (-scores[business], business))[:k],
            start=1,
        )
    ]
    recommendations_df = top_recommendations(
        model, tables, inputs.ratings, inputs.businesses, k
    )
    assert sorted(recommendations_df.collect()) == sorted(expected)


def test_top_k_on_stored_tables(spark, trained):
    assert_matches_exhaustive_scoring(spark, trained.model, data_dir("sf0.01"), k=10)


def test_top_k_with_city_skew_and_duplicate_profiles(
    spark, trained, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr("starcast.operators.recommend._PIECE", 7)
    assert_matches_exhaustive_scoring(spark, trained.model, skewed, k=10)


@pytest.mark.parametrize("depth", [1, 6], ids=["many ties", "strong interactions"])
def test_top_k_with_shallow_and_deep_trees(spark, depth):
    input_dir = data_dir("sf0.001")
    settings = TreeSettings(
        trees=4, max_depth=depth, learning_rate=0.5, feature_share=0.7, trees_per_pass=4
    )
    assert_matches_exhaustive_scoring(
        spark, create_prediction_job(spark, input_dir, settings).model, input_dir, k=3
    )


def test_top_k_with_too_few_or_no_candidates(spark, trained, tiny, empty):
    assert_matches_exhaustive_scoring(spark, trained.model, tiny, k=10)
    assert_matches_exhaustive_scoring(spark, trained.model, empty, k=10)


@pytest.fixture(scope="module")
def one_city(spark, tmp_path_factory):
    """Write tables with 60 users and 80 businesses in one city. The first user has rated all but three businesses."""
    users = [
        (f"u{n}", 1 + n / 15, n, n % 7, n % 3, n % 5, n % 4, "2015-01-01")
        for n in range(60)
    ]
    businesses = [
        (f"b{n}", "Town", 3 + n % 2 / 2, 5 + n % 9, 1, None, None) for n in range(80)
    ]
    ratings = [(f"u{n}", f"b{n}", 4.0, None) for n in range(60)] + [
        ("u0", f"b{n}", 3.0, None) for n in range(77)
    ]
    input_dir = tmp_path_factory.mktemp("one_city")
    return write_tables(
        spark, input_dir, user_profiles=users, businesses=businesses, ratings=ratings
    )


def test_candidate_pairs_are_never_materialized(spark, trained, one_city, monkeypatch):
    model = trained.model
    row_counts = []
    materialize = session._through_parquet

    def materialize_and_count(df, path):
        materialized_df = materialize(df, path)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(session, "_through_parquet", materialize_and_count)
    assert_matches_exhaustive_scoring(spark, model, one_city, k=10)
    assert max(row_counts) <= 80


def test_top_k_with_many_business_chunks_and_user_batches(
    spark, trained, one_city, monkeypatch
):
    monkeypatch.setattr("starcast.operators.recommend._PIECE", 12)
    monkeypatch.setattr("starcast.operators.recommend._VISITORS", 2)
    assert_matches_exhaustive_scoring(spark, trained.model, one_city, k=10)


def test_score_margin_never_exceeds_upper_bound(spark, trained):
    _, tables = open_tables(spark, data_dir("sf0.001"))
    users = tables.users.dropDuplicates(["user_id"]).collect()
    profiles = tables.profile.collect()
    benchmark = {name: profiles[0][name] for name in PROFILE_FEATURES}
    df = scored(
        spark,
        trained.model,
        tables,
        [(user.user_id, row.business_id) for user in users for row in profiles],
    )
    df = df.withColumn("lead", score_margin_upper_bound(trained.model, benchmark))
    benchmark_df = df.withColumns(
        {name: F.lit(value) for name, value in benchmark.items()}
    )
    slack_df = trained.model.predict(benchmark_df, "benchmark").selectExpr(
        "min(benchmark + lead - prediction)"
    )
    assert slack_df.first()[0] == 0

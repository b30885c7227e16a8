"""Test scalability: skew handling in joins and groups, efficient query plans and shared storage."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starcast.operators.ordering import running_totals, top_per_group
from starcast.operators.sieve import BLOOM_FILTER_WORDS_CONF, BloomFilter
from starcast.operators.skew import (
    hot_keys,
    pinned_for_joins,
    two_sided_salted_join,
    spread_join,
)
from starcast.plans import features, quality
from starcast.session import (
    materialized_briefly,
    get_shared_dir,
    create_local_df,
    new_temp_path,
)
from starcast.sources import formats, storage
from starcast.sources.tables import StoredTables
from tests.helpers import assert_rows_equal, data_dir, session_conf


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(spark):
    with session_conf(spark, {"spark.sql.adaptive.enabled": False}):
        yield


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, fixed_partitions, payload
):
    df = spark.range(0, 30_000, 1, 64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{payload} AS payload"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(spread_join(df, lookup_df, ["key"])) < 0.25
    with pinned_for_joins(df, "key") as join:
        assert max_partition_fraction(join(lookup_df)) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(200).selectExpr(
        "if(id < 150, id % 3, nullif(id, 199)) AS key", "map('a', id) AS payload"
    )
    lookup_df = create_local_df(
        spark, zip([0, 0, 1, 160, 999, None], "abcdef"), "key bigint, value string"
    )
    assert len(hot_keys(df, ["key"])) == 3
    assert_rows_equal(
        spread_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_balances_skewed_lookup(
    spark, as_if_large, fixed_partitions, how
):
    df = create_local_df(spark, [(0,), (0,), (1,), (-1,), (None,)], "key bigint")
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 3900 THEN id END AS key"
    lookup_df = spark.range(0, 4000, 1, 64).selectExpr(key_expr, "id AS value")
    joined_df = two_sided_salted_join(df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())
    assert max_partition_fraction(joined_df) < 0.3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with session_conf(spark, {BLOOM_FILTER_WORDS_CONF: 256}):
        bloom_filter = BloomFilter.of(spark.range(1000), F.col("id"))
    matched_ids = {
        row.id for row in bloom_filter.sift(spark.range(11_000), F.col("id")).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1300


def test_running_totals_handle_skewed_group(spark, fixed_partitions):
    rows = [
        ("big" if position % 10 else "small", position, position % 7)
        for position in range(500)
    ]
    expected = []
    for key in ("big", "small"):
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    df = create_local_df(spark, rows, "key string, place int, n int")
    assert_rows_equal(running_totals(df, ["key"], [F.desc("place")], ["n"]), expected)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(99).withColumn("key", F.col("id") % 2), ["key"], ["id"], 10, "rank"
    )
    assert "row_number(), 10, Partial" in get_query_plan(top_df, capsys)


@pytest.mark.parametrize(
    "query",
    [features.training_set, features.scoring_set_imputed, quality.join_coverage],
)
def test_feature_plans_use_only_equi_joins_and_no_python_udfs(
    spark, capsys, as_if_large, query
):
    plan = get_query_plan(query(spark, data_dir("sf0.001")), capsys)
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "Broadcast")
        if node in plan
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, capsys):
    plan = get_query_plan(
        features.training_set(spark, data_dir("sf0.001")).select("stars", "stars_biz"),
        capsys,
    )
    assert (
        "attributes" not in plan
        and "rated_at" not in plan
        and "LessThan(stars,Infinity)" in plan
    )


def test_each_line_is_parsed_once(spark, capsys):
    lines_df = formats.USERS.lines_in(StoredTables(spark, data_dir("sf0.001")).delivery)
    plan = get_query_plan(
        formats.USERS.parse(lines_df).filter("user_id IS NOT NULL AND fans > 0"), capsys
    )
    assert plan.count("parseJson") == 1 and "EqualTo(file_name,user.json)" in plan


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "table").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)


def test_materialized_temp_files_are_deleted_on_exit(spark):
    with materialized_briefly(spark.range(5)) as df:
        files = df.inputFiles()
        assert df.count() == 5 and all(storage.exists(spark, file) for file in files)
    assert files and not any(storage.exists(spark, file) for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

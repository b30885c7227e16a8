"""Test exact deduplication against a full-text grouping reference, along with its underlying joins."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starcast.llm.joins import salted_join
from starcast.operators.sieve import BLOOM_FILTER_WORDS_CONF
from tests.helpers import assert_rows_equal, session_conf
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_values,
)

ROWS = EDGE_CASE_DOCUMENTS + [
    (100 + i, generate_text(7), "en", "web") for i in range(300)
]


def group_by_digest(rows):
    """Group rows by text digest. The last row of each group is the one deduplication keeps."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[hashlib.sha256((row[1] or "").encode().lower()).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize(
    "sieve_words", [1 << 20, 1], ids=["roomy sieve", "overfull sieve"]
)
def test_assigns_every_row_to_its_duplicate_group(spark, sieve_words):
    expected = [
        (row[0], group[-1][0], len(group), position == len(group), digest)
        for digest, group in group_by_digest(ROWS).items()
        for position, row in enumerate(group, start=1)
    ]
    with session_conf(spark, {BLOOM_FILTER_WORDS_CONF: sieve_words}):
        assert_rows_equal(
            find_exact_duplicates(documents(spark, ROWS), digest_all=True), expected
        )


def test_keeps_one_complete_row_per_group(spark):
    expected = [group[-1] for group in group_by_digest(ROWS).values()]
    assert_rows_equal(
        drop_exact_duplicates(documents(spark, ROWS)), with_extra_values(expected)
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = ["a lone length", "abcd-1", "wxyz-1", "same-1", "SAME-2", "Same-1"]
    docs_df = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    rows = sorted(find_exact_duplicates(docs_df, prefix_chars=4).collect())
    assert [row.text_sha256 is not None for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert [row.keep_id for row in rows] == [0, 1, 2, 5, 4, 5]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 30_000, 1, 64).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with session_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined_df = salted_join(skewed_df, spark.range(30_000).toDF("key"), "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6500

"""Test source mixing against reference calculations of target redistribution and weighted fair queuing."""

import re
from collections import Counter, defaultdict

import pytest

from starcast.llm.mixing import mix_sources
from tests.helpers import assert_rows_equal, session_conf
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_values,
)

SOURCES = ["a"] * 2 + ["hot"] * 30 + ["m", "m", "z", None] * 4
ROWS = [
    (i, generate_text(i, 8 + 8 * (i % 5)), "en", SOURCES[i % len(SOURCES)])
    for i in range(480)
]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def count_words_by_source(rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += count_words(row[1])
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source or ""))
    }


def compute_source_targets(sizes, weights, budget, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_near_targets(report, rows):
    sizes = count_words_by_source(rows)
    targets = compute_source_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)},
        sum(sizes.values()),
    )
    expected = [
        (row[0], count_words(row[1]), sizes[row[3]], targets[row[3]], row[3])
        for row in rows
    ]
    assert_rows_equal([(*row[:4], row.source) for row in report], expected)
    assert all(row.taken in range(0, 3 * row.size + 1, row.size or 1) for row in report)
    max_doc_size = max(row.size for row in report)
    assert 0 <= sum(sizes.values()) - sum(row.taken for row in report) < max_doc_size
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= max_doc_size
        )


def test_sources_reach_targets_regardless_of_partitioning(spark):
    report = mix_sources(documents(spark, ROWS), (5, 2, 1)).report().collect()
    assert_near_targets(report, ROWS)
    assert all(row.taken == 3 * row.size for row in report if row.source == "a")
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_conf(spark, conf_overrides):
        assert_rows_equal(
            mix_sources(
                documents(spark, ROWS[::-1]).repartition(5), (5, 2, 1)
            ).report(),
            report,
        )


def test_orders_documents_by_virtual_finish_time(spark):
    weights = {"hot": 3.0, "m": 1.0, None: 2.0}
    sizes = count_words_by_source(ROWS)
    budget = sum(sizes.values()) / 2
    mixed_rows = (
        mix_sources(documents(spark, ROWS), weights | {"absent": 9.0}, budget_share=0.5)
        .documents()
        .collect()
    )
    targets = compute_source_targets(sizes, weights, budget)
    emitted_words = Counter()
    queues = defaultdict(list)
    finish_times = []
    for row in mixed_rows:
        emitted_words[row.source] += count_words(row.text)
        queues[row.source].append(row.doc_id)
        finish_times.append(round(emitted_words[row.source] / targets[row.source], 9))
    assert (
        finish_times == sorted(finish_times)
        and 0 <= budget - emitted_words.total() < 40
    )
    assert len(set(queues["hot"])) == len(queues["hot"]) and queues["hot"] != sorted(
        queues["hot"]
    )
    assert len(queues[None]) > 70 and len(set(queues[None][:40])) == 40


def test_output_counts_match_report_for_edge_case_documents(spark, capsys):
    mix = mix_sources(documents(spark, EDGE_CASE_DOCUMENTS), (5, 2, 1))
    report = mix.report().collect()
    mixed_rows = mix.documents().collect()
    assert_near_targets(report, EDGE_CASE_DOCUMENTS)
    expected = [
        (row.doc_id, row.size)
        for row in report
        for _ in range(row.taken // (row.size or 1))
    ]
    assert_rows_equal(
        [(row.doc_id, count_words(row.text)) for row in mixed_rows], expected
    )
    assert set(map(tuple, mixed_rows)) <= set(with_extra_values(EDGE_CASE_DOCUMENTS))
    mix.documents().explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("weights", [(), (1, -1), {"web": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), weights)

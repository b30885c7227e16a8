"""Test SimHash, tiled Hamming search and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starcast.llm import hamming
from starcast.llm.components import connected_components
from starcast.llm.simhash import SimHash, drop_near_duplicates, find_near_duplicates
from starcast.operators.sieve import BLOOM_FILTER_WORDS_CONF
from starcast.session import create_local_df
from tests.helpers import assert_rows_equal, collect_plan_metric, session_conf
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    components,
    documents,
    generate_text,
    with_extra_values,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        (100 + i, f"{i % 25} {generate_text(7, 1200)} edit{i % 25} end", "en", "web")
        for i in range(150)
    ),
    *((300 + i, generate_text(i + 10), "en", "web") for i in range(30)),
]


def fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + width]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def cluster_fingerprints(fingerprints, radius):
    pairs = combinations_with_replacement(set(fingerprints), 2)
    return components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def cluster_rows_brute_force(rows, width=3, radius=2):
    """Return each row with its fingerprint and the first row of its cluster by document ID, nulls last."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(row[1], width) for row in rows]
    cluster_ids = cluster_fingerprints(fingerprints, radius)
    first_rows = {}
    return [
        (row, simhash, first_rows.setdefault(cluster_ids[simhash], row))
        for row, simhash in zip(rows, fingerprints)
    ]


def test_assigns_fingerprint_and_component_to_every_row(spark):
    expected = [
        (row[0], to_signed_int64(simhash), first_row[0])
        for row, simhash, first_row in cluster_rows_brute_force(ROWS)
    ]
    assert (
        len({simhash for _, simhash, component_id in expected if component_id == 100})
        > 5
    )
    assert_rows_equal(find_near_duplicates(documents(spark, ROWS)), expected)


@pytest.mark.parametrize(
    "sieve_words", [1 << 20, 1], ids=["roomy sieve", "overfull sieve"]
)
def test_deduplication_keeps_one_complete_row_per_cluster(spark, sieve_words):
    expected = {
        first_row for *_, first_row in cluster_rows_brute_force(ROWS, width=2, radius=3)
    }
    with session_conf(spark, {BLOOM_FILTER_WORDS_CONF: sieve_words}):
        assert_rows_equal(
            drop_near_duplicates(documents(spark, ROWS), SimHash(2, 3)),
            with_extra_values(expected),
        )


def test_documents_without_near_duplicates_are_not_shuffled(spark):
    rows = [(i, generate_text(i % 200), "en", "web") for i in range(203)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(deduplicated_df, with_extra_values(rows[:200]))
    assert (
        0
        < max(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        <= 6
    )


@pytest.mark.parametrize(("segments", "radius"), [(1, 2), (9, 2), (4, 3)])
def test_tile_pruning_preserves_components(spark, monkeypatch, segments, radius):
    rng = random.Random(segments)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(500):
        values.append(
            rng.choice(values[:2] + values[-40:])
            ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        )
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = {to_signed_int64(value) for value in values}
    cluster_ids = cluster_fingerprints(values, radius)
    non_singleton_ids = {
        cluster_id for node, cluster_id in cluster_ids.items() if node != cluster_id
    }
    counts = []
    original_tile_pairs = hamming._tile_pairs

    def tile_pairs_spy(tiles_df, *args):
        counts.extend([tiles_df.count(), original_tile_pairs(tiles_df, *args).count()])
        return original_tile_pairs(tiles_df, *args)

    monkeypatch.setattr(hamming, "_tile_pairs", tile_pairs_spy)
    components_df = hamming.hamming_components(
        create_local_df(spark, zip(values), "fingerprint long"), radius, 16, segments
    )
    assert_rows_equal(
        components_df,
        [item for item in cluster_ids.items() if item[1] in non_singleton_ids],
    )
    tile_count, pair_count = counts
    assert pair_count < tile_count * (tile_count + 1) / 2 / 2


def test_segment_count_increases_with_corpus_size():
    segment_counts = [
        hamming.best_segment_count(10**power, 2, hamming.TILE_ROWS)
        for power in (3, 6, 9, 11)
    ]
    assert segment_counts[0] == 1 and segment_counts == sorted(set(segment_counts))


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in range(1001, 1400)),
        *((n, 3000) for n in range(2000, 2400)),
    ]
    degenerate_edges = [(7, 7), (5000, 5000), (None, 1), (1, None), *edges[:9]]
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        components_df = connected_components(
            create_local_df(
                spark, edges + degenerate_edges, "a long, b long"
            ).repartition(8)
        )
    assert_rows_equal(components_df, components(edges).items())


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        SimHash(shingle_words=0)

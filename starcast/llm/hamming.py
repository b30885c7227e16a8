"""Find all 64-bit fingerprints within a given Hamming distance of each other using exact tiled comparison.

The difference between two population counts is a lower bound on Hamming distance. Each tile holds
fingerprints with equal counts, so tile pairs whose counts differ by more than the radius are pruned.
The bound also holds when summed over segments of the 64 bits. Larger inputs use more segments, so each
tile is compared with a polylogarithmic number of tiles instead of a constant fraction of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import iter_run_slices
from starcast.llm.components import as_stars, connected_components
from starcast.session import materialized_briefly, distribute_library, get_parallelism

BITS = 64
TILE_ROWS = 1024

_MAX_SEGMENTS = 14
_CACHE_BLOCK_ROWS = 64


def hamming_components(
    fingerprints: DataFrame,
    radius: int,
    tile_rows: int = TILE_ROWS,
    num_segments: int | None = None,
) -> DataFrame:
    """Return `fingerprint, component` for each distinct fingerprint with a neighbour within `radius` bits.

    `tile_rows` and `num_segments` affect performance only, not the result.
    """
    distribute_library()
    widths = _segment_widths(
        num_segments or best_segment_count(fingerprints.count(), radius, tile_rows)
    )
    popcounts_df = fingerprints.select(
        _population_counts(widths).alias("counts"), "fingerprint"
    )
    sorted_df = popcounts_df.repartitionByRange(
        "counts", "fingerprint"
    ).sortWithinPartitions("counts", "fingerprint")
    tiled_df = sorted_df.mapInArrow(
        partial(_split_into_tiles, tile_rows=tile_rows),
        "counts long, tile long, members binary",
    )
    with materialized_briefly(tiled_df) as tiles:
        pairs = (
            _tile_pairs(tiles, widths, radius)
            .join(
                tiles.select(
                    F.col("tile").alias("other_tile"), F.col("members").alias("others")
                ),
                "other_tile",
            )
            .repartition(get_parallelism(tiles.sparkSession), "tile")
            .join(tiles.select("tile", "members"), "tile")
            .select("members", "others")
        )
        edges = pairs.mapInArrow(
            lambda batches: as_stars(_compare_tiles(batches, radius)),
            "node long, parent long",
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def best_segment_count(num_fingerprints: int, radius: int, tile_rows: int) -> int:
    """Return the segment count that minimizes the estimated candidate tiles for a random fingerprint."""

    def estimate_candidate_tiles(num_segments: int) -> float:
        bucket_size = num_fingerprints * math.prod(
            math.comb(2 * w, w) / 4**w for w in _segment_widths(num_segments)
        )
        nearby_buckets = sum(
            2**i * math.comb(num_segments, i) * math.comb(radius, i)
            for i in range(num_segments + 1)
        )
        return nearby_buckets * max(1, bucket_size / tile_rows)

    return min(range(1, _MAX_SEGMENTS + 1), key=estimate_candidate_tiles)


def _segment_widths(num_segments: int) -> list[int]:
    return [
        end - start
        for start, end in pairwise(
            BITS * index // num_segments for index in range(num_segments + 1)
        )
    ]


def _population_counts(widths: list[int]) -> Column:
    """Pack the per-segment population counts into a mixed-radix integer, first segment least significant."""
    counts = F.lit(0).cast("long")
    bit_offset = 0
    place_value = 1
    for width in widths:
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - bit_offset - width), BITS - width
        )
        counts += F.bit_count(segment).cast("long") * place_value
        bit_offset = bit_offset + width
        place_value = place_value * (width + 1)
    return counts


def _population_count_deltas(widths: list[int], radius: int) -> set[int]:
    """Return every possible change in `_population_counts` from flipping up to `radius` bits."""
    if not widths:
        return {0}
    max_delta = min(radius, widths[0])
    deltas = range(-max_delta, max_delta + 1)
    return {
        delta + (widths[0] + 1) * rest
        for delta in deltas
        for rest in _population_count_deltas(widths[1:], radius - abs(delta))
    }


def _tile_pairs(tiles: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Return `tile, other_tile` once per pair of tiles with counts within the radius. Other pairs are pruned."""
    deltas = F.lit(
        sorted(
            delta for delta in _population_count_deltas(widths, radius) if delta >= 0
        )
    )
    probes = tiles.select("tile", "counts", F.explode(deltas).alias("rise"))
    other_tiles = tiles.select(F.col("tile").alias("other_tile"), "counts")
    candidates = probes.withColumn("counts", F.col("counts") + F.col("rise")).join(
        other_tiles, "counts"
    )
    return candidates.filter(
        (F.col("rise") > 0) | (F.col("tile") <= F.col("other_tile"))
    ).select("tile", "other_tile")


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into tiles of equal population counts. A tile's id is its first fingerprint."""
    for batch in batches:
        counts, fingerprints = (column.to_numpy() for column in batch.columns)
        starts = [
            start
            for run in iter_run_slices(counts)
            for start in range(run.start, run.stop, tile_rows)
        ]
        members = pa.array(
            [tile.tobytes() for tile in np.split(fingerprints, starts[1:])], pa.binary()
        )
        yield pa.record_batch(
            {"counts": counts[starts], "tile": fingerprints[starts], "members": members}
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = (np.frombuffer(tile.as_py(), np.uint64) for tile in pair)
            for start in range(0, len(left), _CACHE_BLOCK_ROWS):
                block = left[start : start + _CACHE_BLOCK_ROWS]
                matches = np.flatnonzero(
                    np.bitwise_count(block[:, None] ^ right) <= radius
                )
                if len(matches):
                    endpoints = (
                        block[matches // len(right)],
                        right[matches % len(right)],
                    )
                    yield pa.record_batch(
                        [endpoint.view(np.int64) for endpoint in endpoints],
                        ["node", "parent"],
                    )

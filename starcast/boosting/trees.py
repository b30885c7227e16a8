"""Regression trees over binned features, evaluated by tasks one block of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

LAST_BIN = 255

# Rows per tree traversal, sized so the node bitsets fit in the CPU cache.
CHUNK_ROWS = 32_768

# A split selects the rows in `leaf` whose bin for `feature` is above the threshold `cut`.
SPLIT = np.dtype(
    [("leaf", np.int16), ("feature", np.int16), ("cut", np.uint8), ("gain", np.float64)]
)


def to_bins(columns: Sequence[ArrayLike], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices as a features x rows array. Bin k holds the values in (edges[k-1], edges[k]]."""
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for column, bin_edges in zip(columns, edges)
        ],
        dtype=np.uint8,
    )


class RowBitsets:
    """Bitsets of the rows above each threshold of each feature, so a split processes 64 rows per word."""

    def __init__(self, bins: np.ndarray, widths: Sequence[int]) -> None:
        self.count = bins.shape[1]
        self.cuts = int(max(widths))
        self.stretches: list[np.ndarray] = []
        for start in range(0, max(self.count, 1), CHUNK_ROWS):
            chunk = bins[:, start : start + CHUNK_ROWS]
            bitsets = np.zeros(
                (len(bins), self.cuts, 8 * -(-chunk.shape[1] // 64)), np.uint8
            )
            for feature_bitsets, column, width in zip(bitsets, chunk, widths):
                bits = np.packbits(
                    column > np.arange(width - 1, dtype=np.uint8)[:, None], axis=1
                )
                feature_bitsets[: width - 1, : bits.shape[1]] = bits
            self.stretches.append(
                bitsets.reshape(len(bins) * self.cuts, -1).view(np.uint64)
            )


class DecisionPaths(NamedTuple):
    """A tree's root-to-leaf paths. Bit d of a path ID is set if the row is above the threshold at depth d.

    After d splits, path r leads to node 2**d + r, which compares `feature` with `cut`. Nodes without a
    split use cut -1, the last threshold, which no row exceeds. `of_leaf` holds each leaf's path ID.
    """

    feature: np.ndarray
    cut: np.ndarray
    of_leaf: np.ndarray

    @property
    def size(self) -> int:
        return len(self.feature)

    def taken_by(self, rows: RowBitsets) -> np.ndarray:
        """Return the path ID of each row."""
        bitset_indices = self.feature * rows.cuts + self.cut
        depth = self.size.bit_length() - 1
        path_chunks = []
        for bitsets in rows.stretches:
            node_masks, decisions = (
                np.empty((num_masks, bitsets.shape[1]), np.uint64)
                for num_masks in (self.size, depth)
            )
            node_masks[0] = ~np.uint64(0)
            for level, decision in enumerate(decisions):
                nodes = slice(1 << level, 2 << level)
                parents = node_masks[: nodes.start]
                right_children = bitsets.take(
                    bitset_indices[nodes], 0, node_masks[nodes], "wrap"
                )
                right_children &= parents
                np.bitwise_or.reduce(right_children, out=decision)
                if level < depth - 1:
                    parents ^= right_children
            path_ids = np.zeros(
                64 * bitsets.shape[1], np.min_scalar_type(self.size - 1)
            )
            for decision in np.unpackbits(decisions.view(np.uint8), axis=1)[::-1]:
                path_ids += path_ids
                path_ids += decision
            path_chunks.append(path_ids)
        return np.concatenate(path_chunks)[: rows.count]

    def spread(self, leaf_values: np.ndarray) -> np.ndarray:
        """Reindex per-leaf values by path ID."""
        path_values = np.zeros(self.size, leaf_values.dtype)
        path_values[self.of_leaf] = leaf_values
        return path_values

    def look_up(self, leaf_values: np.ndarray, rows: RowBitsets) -> np.ndarray:
        """Return the value of each row's leaf."""
        return self.spread(leaf_values).take(self.taken_by(rows))


class Tree(NamedTuple):
    """A regression tree stored as depth-ordered splits, with each leaf's value and training row count.

    All rows start in leaf 0, and split i moves the rows it selects to the new leaf i + 1.
    `level_ends` holds the cumulative number of splits at each depth.
    """

    splits: np.ndarray
    level_ends: tuple[int, ...]
    values: np.ndarray
    rows: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.level_ends)

    def levels(self) -> Iterator[tuple[np.ndarray, slice]]:
        """Iterate over the splits at each depth, paired with the slice of leaves they create."""
        return (
            (self.splits[start:end], slice(start + 1, end + 1))
            for start, end in pairwise((0, *self.level_ends))
        )

    def routes(self) -> DecisionPaths:
        size = 1 << self.depth
        features = np.zeros(size, int)
        thresholds = np.full(size, -1)
        leaf_paths = np.zeros(len(self.values), int)
        for level, (splits, new_leaves) in enumerate(self.levels()):
            nodes = leaf_paths[new_leaves] = leaf_paths[splits["leaf"]] + (1 << level)
            features[nodes], thresholds[nodes] = splits["feature"], splits["cut"]
        return DecisionPaths(features, thresholds, leaf_paths)

    def leaves(self, rows: RowBitsets) -> np.ndarray:
        """Return the leaf index of each row."""
        return self.routes().look_up(np.arange(len(self.values)), rows)

    def predict(self, rows: RowBitsets) -> np.ndarray:
        return self.routes().look_up(self.values, rows)

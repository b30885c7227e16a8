"""Merges shallow trees so that their histograms can be computed together.

Rows that reach the same leaf in every tree form a region (`patch`). Consecutive trees tend to split on
the same few features, so there are far fewer regions than leaf combinations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starcast.boosting.trees import RowBitsets, Tree

# The split thresholds divide the feature space into grid cells, whose ids must fit in 16 bits.
MAX_BOXES = 2**16 - 1


class MergedTrees(NamedTuple):
    """`patch` holds each row's region id, and `leaves` holds the leaf ids with shape (trees, regions)."""

    patch: np.ndarray
    leaves: np.ndarray


def merge_last_trees(
    trees: Sequence[Tree],
    bins: np.ndarray,
    bins_per_feature: Sequence[int],
    min_trees: int,
    max_regions: int,
) -> MergedTrees | None:
    """Merge as many trailing trees as fit within `max_regions`. Return None if fewer than `min_trees` fit."""
    thresholds, num_trees = _collect_last_tree_thresholds(trees)
    if num_trees < min_trees:
        return None
    cell_ids = np.zeros(bins.shape[1], np.uint16)
    for feature, feature_thresholds in thresholds.items():
        cell_ids *= len(feature_thresholds) + 1
        cell_ids += sum(
            (bins[feature] > threshold).view(np.uint8)
            for threshold in feature_thresholds
        )

    # All rows in a grid cell follow the same path in every tree, so one representative row is enough.
    cell_to_row = np.full(_count_grid_cells(thresholds), -1)
    cell_to_row[cell_ids] = np.arange(len(cell_ids))
    (nonempty_cells,) = np.nonzero(cell_to_row >= 0)
    representatives = RowBitsets(
        bins.take(cell_to_row[nonempty_cells], axis=1), bins_per_feature
    )

    leaves = []
    region_ids = np.zeros(len(nonempty_cells), int)
    first_indices = [0]
    for tree in trees[::-1][:num_trees]:
        leaf_ids = tree.leaves(representatives)
        _, *refined = np.unique(
            region_ids * len(tree.values) + leaf_ids,
            return_index=True,
            return_inverse=True,
        )
        if len(refined[0]) > max_regions:
            break
        first_indices, region_ids = refined
        leaves.insert(0, leaf_ids)
    if len(leaves) < min_trees:
        return None
    cell_to_region = np.zeros(len(cell_to_row), np.uint16)
    cell_to_region[nonempty_cells] = region_ids
    return MergedTrees(
        cell_to_region.take(cell_ids), np.array(leaves).take(first_indices, axis=1)
    )


def _collect_last_tree_thresholds(
    trees: Sequence[Tree],
) -> tuple[dict[int, set[int]], int]:
    """Return the thresholds per feature and the tree count for the trailing trees that fit within MAX_BOXES cells."""
    thresholds: dict[int, set[int]] = {}
    for num_trees, tree in enumerate(reversed(trees)):
        extended = {
            feature: set(feature_thresholds)
            for feature, feature_thresholds in thresholds.items()
        }
        for _, feature, threshold, _ in tree.splits.tolist():
            extended.setdefault(feature, set()).add(threshold)
        if _count_grid_cells(extended) > MAX_BOXES:
            return thresholds, num_trees
        thresholds = extended
    return thresholds, len(trees)


def _count_grid_cells(thresholds: dict[int, set[int]]) -> int:
    return math.prod(
        len(feature_thresholds) + 1 for feature_thresholds in thresholds.values()
    )

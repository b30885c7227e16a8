"""Compare histograms built from merged trees with histograms built one tree at a time."""

import numpy as np
import pytest

from starcast.boosting import overlay, tally
from starcast.boosting.tally import (
    Block,
    HistogramBuilder,
    HistogramRequest,
    PartialTree,
)
from tests.test_trees import WIDTHS, random_tree, find_leaf


def make_trees_and_bins(num_rows):
    rng = np.random.default_rng(num_rows)
    bins = np.array([rng.integers(width, size=num_rows) for width in WIDTHS], np.uint8)
    trees = []
    for depth in np.repeat([4, 3, 2, 1, 0], 4):
        tree = random_tree(depth, rng)
        values = rng.integers(-(2**16), 2**16, len(tree.values)).astype(float)
        trees.append(
            tree._replace(
                values=values,
                rows=np.bincount(find_leaf(tree, bins), minlength=len(values)),
            )
        )
    return trees, bins


@pytest.mark.parametrize(
    "max_patches, max_boxes", [(30, 60_000), (5000, 200), (5000, 60_000)]
)
def test_merged_regions_map_rows_to_correct_leaves(monkeypatch, max_patches, max_boxes):
    trees, bins = make_trees_and_bins(3000)
    monkeypatch.setattr(overlay, "MAX_BOXES", max_boxes)
    region_ids, leaves = overlay.merge_last_trees(trees, bins, WIDTHS, 4, max_patches)
    assert leaves[:, region_ids].tolist() == [
        find_leaf(tree, bins).tolist() for tree in trees[-len(leaves) :]
    ]
    assert len(np.unique(leaves.T, axis=0)) == leaves.shape[1] <= max_patches
    assert (len(leaves) == len(trees)) == (min(max_patches, max_boxes) == 5000)
    assert (
        overlay.merge_last_trees(trees, bins, WIDTHS, len(leaves) + 1, max_patches)
        is None
    )


@pytest.mark.parametrize("rows", [20_000, tally.TALLY_ROWS])
@pytest.mark.parametrize("draws", [[(0, 1, 2, 3)], [(0, 1, 3), (1, 2), (0, 2, 3)]])
def test_merged_trees_produce_same_histograms_and_scan_fewer_rows(
    monkeypatch, rows, draws
):
    (trees, bins), scan_sizes, original_sums = (
        make_trees_and_bins(rows),
        [],
        tally._sums,
    )
    residuals = (
        np.random.default_rng(0).integers(-(2**21), 2**22, (1, rows)).astype(np.float32)
    )
    partial_trees = [
        PartialTree(tree, draws[index % len(draws)], 1)
        for index, tree in enumerate(trees)
    ]
    block = Block(0, bins, np.zeros(rows, np.uint32), residuals)
    request = HistogramRequest([], partial_trees, [True, False], 1.0, 4)
    monkeypatch.setattr(
        tally,
        "_sums",
        lambda ids, *args: scan_sizes.append(len(ids)) or original_sums(ids, *args),
    )

    def build_histograms_and_count_rows():
        scan_sizes.clear()
        return [
            hist.tolist()
            for hist in HistogramBuilder(block, np.array(WIDTHS)).tally(0, request)
        ], sum(scan_sizes)

    merged_histograms, merged_rows_scanned = build_histograms_and_count_rows()
    monkeypatch.setattr(tally, "MIN_OVERLAID_TREES", len(trees) + 1)
    per_tree_histograms, per_tree_rows_scanned = build_histograms_and_count_rows()
    assert (
        merged_histograms == per_tree_histograms
        and merged_rows_scanned < per_tree_rows_scanned
    )

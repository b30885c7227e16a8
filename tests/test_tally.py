"""Compare block histograms with a reference that aggregates each feature separately."""

import numpy as np
import pytest

from starcast.boosting import passes, tally
from starcast.boosting.tally import (
    Block,
    HistogramBuilder,
    HistogramRequest,
    PartialTree,
)
from starcast.boosting.trees import SPLIT, RowBitsets, Tree

WIDTHS = np.array([32, 32, 30, 32, 9, 2, 1, 3])
NUM_ROWS = 9000


def make_block_and_request(row_share):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(width, size=NUM_ROWS) for width in WIDTHS], np.uint8)
    residuals = rng.integers(-(2**21), 2**21, (1, NUM_ROWS)).astype(np.float32)
    trees = [
        Tree(
            np.array([(0, feature, 7, 1)], SPLIT),
            (1,),
            np.array([-900.0, 300.0]),
            np.bincount(bins[feature] > 7),
        )
        for feature in range(3)
    ] + [Tree(np.empty(0, SPLIT), (), np.zeros(1), np.zeros(1, np.int64))] * 3
    partial_trees = [
        PartialTree(tree, tuple(range(len(WIDTHS))), 2 * index + 1)
        for index, tree in enumerate(trees)
    ]
    block = Block(
        0, bins, rng.integers(2**32, size=NUM_ROWS).astype(np.uint32), residuals
    )
    return block, HistogramRequest(
        [], partial_trees, np.array([True, False]), row_share, max_depth=3
    )


@pytest.mark.parametrize("row_share", [1.0, 0.6])
def test_histograms_are_exact(row_share):
    block, request = make_block_and_request(row_share)
    bitsets = RowBitsets(block.bins, WIDTHS)
    residual = block.residuals[0].astype(float)
    for partial_tree, histogram in zip(
        request.saplings, HistogramBuilder(block, WIDTHS).tally(0, request), strict=True
    ):
        leaf_ids = partial_tree.tree.leaves(bitsets)
        sample_mask = block.row_hash * partial_tree.row_draw <= int(
            row_share * (2**32 - 1)
        )
        expected = np.zeros((2, len(partial_tree.tree.values), WIDTHS.sum()))
        for bin_offset, feature_bins in zip(WIDTHS.cumsum() - WIDTHS, block.bins):
            np.add.at(
                expected[0],
                (leaf_ids, bin_offset + feature_bins),
                residual * sample_mask,
            )
            np.add.at(expected[1], (leaf_ids, bin_offset + feature_bins), sample_mask)
        assert histogram.tolist() == expected.tolist()
        residual -= partial_tree.tree.values[leaf_ids]


def test_shallow_trees_share_scans_and_skip_largest_leaf(monkeypatch):
    (block, request), scan_sizes, bincount = (
        make_block_and_request(1.0),
        [],
        np.bincount,
    )
    monkeypatch.setattr(
        np,
        "bincount",
        lambda ids, *args: scan_sizes.append(len(ids)) or bincount(ids, *args),
    )
    list(HistogramBuilder(block, WIDTHS).tally(0, request))
    assert sum(scan_sizes) < 7 * NUM_ROWS


@pytest.mark.parametrize("row_share", [1.0, 0.6])
@pytest.mark.parametrize("offset", [0, 2**21 + 1, -(2**21) - 1])
def test_coalesced_histograms_equal_sum_of_block_histograms(row_share, offset):
    block, request = make_block_and_request(row_share)
    block, num_blocks = (
        block._replace(residuals=block.residuals + offset),
        tally.TALLY_ROWS // NUM_ROWS,
    )
    max_depth_trees = [
        partial._replace(tree=partial.tree._replace(level_ends=(1, 1, 1)))
        for partial in request.saplings[:3]
    ]
    request = request._replace(saplings=max_depth_trees + request.saplings)
    (coalesced,) = passes._coalesce_blocks([block] * num_blocks, tally.TALLY_ROWS)
    for coalesced_hist, block_hist in zip(
        *(HistogramBuilder(b, WIDTHS).tally(0, request) for b in (coalesced, block)),
        strict=True
    ):
        assert coalesced_hist.tolist() == (num_blocks * block_hist).tolist()


def test_blocks_are_coalesced_by_fold_up_to_row_limit():
    block, _ = make_block_and_request(1.0)
    coalesced = passes._coalesce_blocks(
        [block._replace(fold=fold) for fold in (0, 1, 0, 0, 1)], 2 * NUM_ROWS
    )
    assert sorted((b.fold, len(b.row_hash)) for b in coalesced) == [
        (0, NUM_ROWS),
        (0, 2 * NUM_ROWS),
        (1, 2 * NUM_ROWS),
    ]

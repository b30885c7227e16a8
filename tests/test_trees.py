"""Compare bitset-based scoring with a reference that applies splits sequentially."""

import numpy as np
import pytest

from starcast.boosting.model import BoostedModel
from starcast.boosting.settings import TreeSettings
from starcast.boosting.trees import SPLIT, CHUNK_ROWS, RowBitsets, Tree
from tests.test_boosting import FEATURE_NAMES, predict

WIDTHS = [16, 16, 9, 2]


def random_tree(depth, rng):
    """Build a random tree, leaving about 20% of the leaves unsplit at each level."""
    splits, level_ends = [], []
    for _ in range(depth):
        for leaf in range(len(splits) + 1):
            feature = rng.integers(len(WIDTHS))
            if not leaf or rng.random() < 0.8:
                splits.append((leaf, feature, rng.integers(WIDTHS[feature] - 1), 1))
        level_ends.append(len(splits))
    num_leaves = len(splits) + 1
    return Tree(
        np.array(splits, SPLIT),
        tuple(level_ends),
        np.arange(num_leaves, dtype=float),
        np.ones(num_leaves, int),
    )


def find_leaf(tree, bins):
    leaf_ids = np.zeros(bins.shape[1], int)
    for new_leaf, (parent, feature, threshold, _) in enumerate(
        tree.splits.tolist(), start=1
    ):
        leaf_ids[(leaf_ids == parent) & (bins[feature] > threshold)] = new_leaf
    return leaf_ids


@pytest.mark.parametrize(
    "depth, rows", [(0, 5), (3, 0), (8, CHUNK_ROWS + 70), (10, 1001)]
)
def test_routes_assign_rows_to_correct_leaves(depth, rows):
    rng = np.random.default_rng(depth)
    tree = random_tree(depth, rng)
    bins = rng.integers(WIDTHS, size=(rows, len(WIDTHS)), dtype=np.uint8).T
    assert (
        tree.routes().look_up(tree.values, RowBitsets(bins, WIDTHS)).tolist()
        == find_leaf(tree, bins).tolist()
    )


def test_model_computes_routes_once_before_scoring(spark, monkeypatch):
    rng = np.random.default_rng(0)
    computed_depths = []
    original_routes = Tree.routes
    trees = tuple(random_tree(depth, rng) for depth in (2, 5))
    x = rng.integers(WIDTHS, size=(200, len(WIDTHS)))
    model = BoostedModel(
        FEATURE_NAMES,
        tuple(np.arange(width - 1.0) for width in WIDTHS),
        3.0,
        trees,
        TreeSettings(),
    )
    monkeypatch.setattr(
        Tree,
        "routes",
        lambda tree: computed_depths.append(tree.depth) or original_routes(tree),
    )
    assert (
        predict(spark, model, x).tolist()
        == (3 + sum(find_leaf(tree, x.T) for tree in trees)).tolist()
    )
    assert computed_depths == [2, 5]

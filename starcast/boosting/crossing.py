"""Scores the cross join of two tables, each of which supplies a subset of the model's features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starcast.boosting.leaves import Leaves, leaves_of
from starcast.boosting.model import BoostedModel


class CrossScorer:
    """Scores all row pairs as a matrix product: a pair reaches a leaf if both rows satisfy its split conditions.

    Leaf values are integer multiples of the quantisation step, so the result is bit-identical to `predict`.
    """

    def __init__(self, model: BoostedModel, left_features: Sequence[str]) -> None:
        leaves_by_tree = [leaves_of(tree, len(model.features)) for tree in model.trees]
        leaves = Leaves(*map(np.concatenate, zip(*leaves_by_tree)))
        self._base = model.base
        self._values = leaves.value
        self._left = [name for name in model.features if name in left_features]
        self._right = [name for name in model.features if name not in left_features]
        self._edges = dict(zip(model.features, model.edges))
        self._admitted = {
            name: np.packbits(
                leaves.admit(np.arange(len(feature_edges) + 1)[None], [index]).T, axis=1
            ).copy()
            for index, (name, feature_edges) in enumerate(self._edges.items())
        }

    def scores(
        self, left: pa.Table, right: pa.Table, leaf_batch_size: int = 1024
    ) -> np.ndarray:
        """Return predictions with shape (len(left), len(right)). `leaf_batch_size` must be a multiple of 8."""
        bitmasks = self._reachable(left, self._left), self._reachable(
            right, self._right
        )
        total = np.zeros((len(left), len(right)))
        for start in range(0, len(self._values), leaf_batch_size):
            values = self._values[start : start + leaf_batch_size]
            left_mask, right_mask = (
                np.unpackbits(bits[:, start // 8 :], axis=1, count=len(values))
                for bits in bitmasks
            )
            total += left_mask.astype(float) @ (right_mask * values).T
        return self._base + total

    def _reachable(self, table: pa.Table, features: Sequence[str]) -> np.ndarray:
        """Return a bitmask per row of the leaves whose split conditions on `features` it satisfies."""
        bitmask = np.full((len(table), -(-len(self._values) // 8)), 0xFF, np.uint8)
        for name in features:
            bitmask &= self._admitted[name][
                np.searchsorted(self._edges[name], table[name].to_numpy())
            ]
        return bitmask

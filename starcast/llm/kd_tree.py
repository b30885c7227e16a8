"""A balanced kd-tree with vectorized batch queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Array-backed kd-tree rooted at node 1. Node n routes points <= its split value to 2n and the rest to 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_leaves: int) -> KdTree:
        """Build a tree with at least `num_leaves` leaves. Nodes split at the median of their highest-variance axis."""
        num_leaves = 1 << max(num_leaves - 1, 0).bit_length()
        axes = np.zeros(num_leaves, np.intp)
        split_values = np.zeros(num_leaves)
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
            right_mask = node_points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~right_mask],
                node_points[right_mask],
            )
        return cls(axes, split_values)

    @property
    def leaves(self) -> int:
        return len(self.cuts)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.intp)
        indices = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[indices, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf whose cell intersects a query point's search radius, with the indices of those points."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, sq_dists = stack.pop()
            if node >= self.leaves:
                yield node - self.leaves, indices
                continue
            axis = self.axes[node]
            split_offset = points[indices, axis] - self.cuts[node]
            for child, signed_dist in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_sq_dists = sq_dists.copy()
                child_sq_dists[:, axis] = np.maximum(
                    child_sq_dists[:, axis], np.maximum(signed_dist, 0) ** 2
                )
                in_radius = child_sq_dists.sum(axis=1) <= squared_radii[indices]
                if in_radius.any():
                    stack.append((child, indices[in_radius], child_sq_dists[in_radius]))

"""Nearest neighbour search within a single shard of vectors, run locally by each task.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index" (2014). Under m Gaussian projections, a squared distance d becomes d times a chi-square
variable with m degrees of freedom. So once all points within a projected squared radius r are verified,
the probability of missing a point closer than the k-th best, at d, is at most 1 - chi2(r / d).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starcast.llm.kd_tree import KdTree

_LEAF_ROWS = 256
_PAIR_BATCH_SIZE = 4096

# The projected search radius expands in steps. These are the squared radii, as fractions of the maximum needed.
_SEARCH_RADIUS_STEPS = np.concatenate(
    [4.0 ** np.arange(-7, -2), 2.0 ** np.arange(-5, 1)]
)

# Allows for floating-point error on the unit sphere so exact duplicates and ties are not pruned.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    def cdf(x: float) -> float:
        exponents = (dof / 2 + term for term in range(int(x) + 100))
        return sum(
            math.exp(exponent * math.log(x / 2) - x / 2 - math.lgamma(exponent + 1))
            for exponent in exponents
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """Random projection of vectors mapped to the unit sphere, where larger inner products mean shorter distances.

    Indexed vectors are divided by the largest norm and augmented with one coordinate to reach unit length.
    Queries are L2-normalised (Neyshabur and Srebro, 2015).
    """

    matrix: np.ndarray
    largest_norm: float
    quantile: float

    @classmethod
    def draw(
        cls,
        width: int,
        largest_norm: float,
        dimensions: int,
        confidence: float,
        seed: int,
    ) -> Projection:
        matrix = np.random.default_rng(seed).standard_normal((width + 1, dimensions))
        return cls(matrix, largest_norm, chi_square_quantile(confidence, dimensions))

    @property
    def width(self) -> int:
        return len(self.matrix) - 1

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        return np.linalg.norm(queries, axis=1) * self.largest_norm

    def stopping_radii(self, scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radii at which the chi-square test is met, given each query's k-th score."""
        return self.quantile * (
            np.clip(2 - 2 * scores / max_scores, 0, None) + _TOLERANCE
        )


class Shard:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, k: int
    ) -> None:
        candidate_rows = _select_candidate_rows(ids, vectors, k)
        points = projection.of_stored(vectors[candidate_rows])
        self._tree = KdTree.fit(points, math.ceil(len(points) / _LEAF_ROWS))
        leaves = self._tree.leaf_of(points)
        order = np.argsort(leaves, kind="stable")
        self._bounds = np.searchsorted(leaves[order], np.arange(self._tree.leaves + 1))
        self._ids = ids[candidate_rows[order]]
        self._vectors = vectors[candidate_rows[order]]
        # Augment the points so a single matrix multiplication computes squared distances.
        self._points = np.column_stack(
            [-2 * points, np.ones(len(points)), (points**2).sum(axis=1)]
        )[order]
        self._projection, self._k = projection, k

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> TopKResults:
        """Return each query's top k matches scoring at least `min_scores`, its k-th score from prior search, if any."""
        top_k = TopKResults(query_ids, queries, min_scores, self._k)
        points = self._projection.of_queries(queries)
        max_scores = self._projection.best_possible(queries)
        augmented_queries = np.column_stack(
            [points, (points**2).sum(axis=1), np.ones(len(points))]
        )
        searched_radii = np.full(len(queries), -np.inf)
        for step_radius in [
            *(_SEARCH_RADIUS_STEPS * 4 * self._projection.quantile),
            np.inf,
        ]:
            stop_radii = self._projection.stopping_radii(top_k.bars, max_scores)
            active_rows = np.flatnonzero(searched_radii < stop_radii)
            radii = np.minimum(stop_radii, step_radius)
            for leaf, nearby_idx in self._tree.leaves_within(
                points[active_rows], radii[active_rows]
            ):
                rows = active_rows[nearby_idx]
                leaf_rows = slice(*self._bounds[leaf : leaf + 2])
                distances = augmented_queries[rows] @ self._points[leaf_rows].T
                in_range = (distances <= radii[rows, None]) & (
                    distances > searched_radii[rows, None]
                )
                has_hits = in_range.any(axis=1)
                rows = rows[has_hits]
                top_k.verify(
                    rows,
                    in_range[has_hits],
                    self._ids[leaf_rows],
                    self._vectors[leaf_rows],
                    max_scores[rows],
                )
            searched_radii[active_rows] = radii[active_rows]
        return top_k


class TopKResults:
    """Running top-k `ids` and `scores` for each query. Unfilled slots have a score of negative infinity."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.bars, self.verified = min_scores.copy(), 0

    def verify(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        scales: np.ndarray,
    ) -> None:
        """Score the query-vector pairs selected by the `candidates` mask and update the top k.

        Rounding in a matrix multiplication varies by position, so it is only used as a prefilter. The remaining
        pairs are rescored individually so identical vectors get identical scores.
        """
        self.verified += np.count_nonzero(candidates)
        shortlist = candidates & (
            self._queries[rows] @ vectors.T
            >= (self.bars[rows] - _TOLERANCE * scales)[:, None]
        )
        row, column = np.divmod(np.flatnonzero(shortlist), max(len(ids), 1))
        not_self_match = self._query_ids[rows[row]] != ids[column]
        row, column = rows[row[not_self_match]], column[not_self_match]
        if len(row):
            batches = np.array_split(
                np.arange(len(row)), math.ceil(len(row) / _PAIR_BATCH_SIZE)
            )
            scores = [
                (self._queries[row[batch]] * vectors[column[batch]]).sum(axis=1)
                for batch in batches
            ]
            self._merge(row, ids[column], np.concatenate(scores))

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        rows = np.concatenate([np.repeat(affected_rows, self._k), rows])
        ids = np.append(self.ids[affected_rows], ids)
        scores = np.append(self.scores[affected_rows], scores)
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(self._k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.bars[affected_rows] = np.maximum(
            self.bars[affected_rows], self.scores[affected_rows, -1]
        )


def _select_candidate_rows(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return candidate row indices. Ties go to smaller ids, so only the first k + 1 copies of a vector can rank."""
    vector_keys = (
        np.ascontiguousarray(vectors)
        .view(np.dtype((np.void, vectors[0].nbytes)))
        .ravel()
    )
    groups = np.unique(vector_keys, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) <= k
    ]

"""Split finding, leaf value estimation and early stopping, based on each pass's aggregated histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from starcast.boosting.binning import BinningMetadata
from starcast.boosting.settings import TreeSettings
from starcast.boosting.tally import HistogramRequest, PartialTree
from starcast.boosting.trees import SPLIT, Tree


class BoosterState:
    """Training state of one model: finished trees, partial trees and the error after each round.

    Leaf values are in quantised label units. The last fold is the validation set. If `patience`
    is set, training stops early after that many rounds without an improvement in validation error.
    """

    def __init__(
        self,
        settings: TreeSettings,
        metadata: BinningMetadata,
        features: Sequence[int],
        train_folds: np.ndarray,
        patience: int | None = None,
    ) -> None:
        self.mean_label = metadata.mean_label(train_folds)
        self.fitted_rows = int(metadata.fold_rows[train_folds].sum())
        self.trees: list[Tree] = []
        self.fold_mse: list[np.ndarray] = []
        self.grower = TreeGrower(settings, metadata.widths, metadata.unit)
        self._settings = settings
        self._layout = metadata
        self._widths = metadata.widths
        self._features = features
        self._fitted_folds = train_folds
        self._patience = patience or settings.trees
        self._random = np.random.default_rng(settings.seed)
        self._saplings: list[PartialTree] = []
        self._absorbed = 0
        self._best_round = 1

    @property
    def done(self) -> bool:
        return len(self.fold_mse) == min(
            self._settings.trees, self._best_round + self._patience
        )

    def request(self) -> HistogramRequest:
        """Start any scheduled trees and build the histogram request for the next pass."""
        settings = self._settings
        num_scheduled = settings.starts_per_pass or int(not self._saplings)
        num_remaining = settings.trees - len(self.trees) - len(self._saplings)
        self._saplings += [
            self._plant() for _ in range(min(num_scheduled, num_remaining))
        ]
        finished = self.trees[self._absorbed :]
        num_evaluated = len(self.fold_mse) - self._absorbed
        return HistogramRequest(
            finished,
            self._saplings,
            self._fitted_folds,
            settings.row_share,
            settings.max_depth,
            num_evaluated,
        )

    def advance(self, results: Sequence[np.ndarray | Tree]) -> None:
        """Apply the `grower` results for the last request: record errors and update the partial trees."""
        num_finished = len(self.trees) - self._absorbed
        for squared_errors in results[
            len(self.fold_mse) - self._absorbed : num_finished
        ]:
            if not self.done:
                self._record(squared_errors)

        partial_trees, self._saplings = self._saplings, []
        for partial_tree, tree in zip(
            partial_trees, results[num_finished:], strict=True
        ):
            if partial_tree.tree.depth < self._settings.max_depth:
                self._saplings.append(partial_tree._replace(tree=tree))
            else:
                self.trees.append(tree)

    def absorb(self) -> None:
        """Mark all evaluated trees as applied to the stored residuals."""
        self._absorbed = len(self.fold_mse)

    def _record(self, squared_errors: np.ndarray) -> None:
        self.fold_mse.append(
            squared_errors
            * self._layout.unit**2
            / np.maximum(self._layout.fold_rows, 1)
        )
        if self.fold_mse[-1][-1] < self.fold_mse[self._best_round - 1][-1]:
            self._best_round = len(self.fold_mse)

    def _plant(self) -> PartialTree:
        # Sample from all features, so models trained on different feature subsets use the same random draws.
        shuffled = self._random.permutation(len(self._widths)).tolist()
        sampled = shuffled[: int(self._settings.feature_share * len(shuffled))]
        allowed = [feature for feature in shuffled if feature in self._features]
        features = tuple(sorted(set(sampled) & set(allowed) or allowed[:1]))
        empty_tree = Tree(np.empty(0, SPLIT), (), np.zeros(1), np.zeros(1, np.int64))
        return PartialTree(
            empty_tree, features, row_draw=int(self._random.integers(2**32)) | 1
        )


class TreeGrower:
    """Grows trees from histograms. Stateless, so it can run wherever the histograms are aggregated."""

    def __init__(
        self, settings: TreeSettings, bins_per_feature: np.ndarray, unit: float
    ) -> None:
        self._settings = settings
        self._widths = bins_per_feature
        self._unit = unit

    def outcomes(
        self, request: HistogramRequest, histograms: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray | Tree]:
        """Return the errors of finished trees and the updated partial trees, keyed by index in the request.

        A partial tree grows by one level or, at maximum depth, has its leaf values finalised.
        `histograms` may cover part of the request, but must include all partial trees at maximum depth or none.
        """
        results = dict(histograms)
        corrections = np.empty(0, np.int64)
        for index, partial_tree in enumerate(
            request.saplings, start=len(request.finished)
        ):
            if (histogram := histograms.get(index)) is None:
                continue
            if partial_tree.tree.depth < self._settings.max_depth:
                results[index] = self._deepen(partial_tree, histogram)
                continue
            # The tasks subtracted provisional leaf values for the trees finalised just before this one.
            # Correct for them so these leaves are fitted to the exact residuals of all earlier trees.
            sums = histogram[:, 0] - histogram[:, 2:] @ corrections
            counts = histogram[:, 1].copy()
            values = self._leaf_values(sums, counts)
            corrections = np.append(
                corrections, (values - partial_tree.tree.values).astype(np.int64)
            )
            results[index] = partial_tree.tree._replace(values=values, rows=counts)
        return results

    def _deepen(self, partial_tree: PartialTree, histogram: np.ndarray) -> Tree:
        """Grow the tree by one level, applying each leaf's best split if its gain exceeds `min_gain`."""
        features = np.array(partial_tree.features)
        bins_per_feature = self._widths[features]
        bin_to_feature = np.repeat(np.arange(len(features)), bins_per_feature)
        prefix_sums = histogram.cumsum(axis=2)
        parent = prefix_sums[:, :, bins_per_feature[0] - 1, None]
        # Each preceding feature adds the parent's totals to the prefix sums once, so subtract them.
        left = prefix_sums - bin_to_feature * parent
        right = parent - left
        gains = (
            self._error_removed(*left)
            + self._error_removed(*right)
            - self._error_removed(*parent)
        )
        gains[np.minimum(left[1], right[1]) < self._settings.min_leaf_rows] = 0

        best_bins = gains.argmax(axis=1)
        best_gains = gains.max(axis=1) * self._unit**2
        (leaf_ids,) = np.nonzero(best_gains > self._settings.min_gain)
        best_bins = best_bins[leaf_ids]
        level = np.empty(len(leaf_ids), SPLIT)
        level["leaf"], level["feature"], level["gain"] = (
            leaf_ids,
            features[bin_to_feature[best_bins]],
            best_gains[leaf_ids],
        )
        level["cut"] = (
            best_bins
            - (bins_per_feature.cumsum() - bins_per_feature)[bin_to_feature[best_bins]]
        )
        splits = np.concatenate([partial_tree.tree.splits, level], dtype=SPLIT)
        totals = np.hstack([parent[:, :, 0], right[:, leaf_ids, best_bins]])
        totals[:, leaf_ids] = left[:, leaf_ids, best_bins]
        return Tree(
            splits,
            (*partial_tree.tree.level_ends, len(splits)),
            self._leaf_values(*totals),
            totals[1],
        )

    def _shrunk_size(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(sums) - self._settings.l1 / self._unit, 0)

    def _error_removed(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the reduction in regularised squared error for a leaf with these residual sums and row counts."""
        return self._shrunk_size(sums) ** 2 / (
            np.maximum(counts, 1) + self._settings.l2
        )

    def _leaf_values(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        means = (
            np.sign(sums)
            * self._shrunk_size(sums)
            / (np.maximum(counts, 1) + self._settings.l2)
        )
        return np.rint(self._settings.learning_rate * means)

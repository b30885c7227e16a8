"""Per-task aggregation of histograms and error statistics for one training pass.

Labels and leaf values are quantized to integers, so every sum is exact. This makes the model
bitwise reproducible regardless of partitioning and task completion order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starcast.boosting.overlay import MergedTrees, merge_last_trees
from starcast.boosting.trees import CHUNK_ROWS, RowBitsets, Tree

# Each row adds an offset (marker) much larger than any residual sum, so one scan yields sums and counts.
# Up to these row counts, the packed sums are exact in float64 and int64 respectively.
DOUBLE_ROWS = 28_000
_DOUBLE_MARKER = np.float64(2**38)
TALLY_ROWS = 4 * CHUNK_ROWS
_INTEGER_MARKER = np.int64(2**44)

# Features are bundled into one scan while their joint histogram has at most this many cells per row.
CELLS_PER_ROW = 0.3
MAX_COMBINATIONS = 2**15

# Histogram subtraction is worthwhile when a tree's largest leaf holds at least this fraction of the rows.
FULL_LEAF_FRACTION = 0.35

# Minimum tree count and average rows per region for merging trees into one histogram to be worthwhile.
MIN_OVERLAID_TREES = 4
MIN_REGION_ROWS = 256


class Block(NamedTuple):
    """A bounded batch of binned rows from one fold, with one residual vector per model being fitted."""

    fold: int
    bins: np.ndarray
    row_hash: np.ndarray
    residuals: np.ndarray


class PartialTree(NamedTuple):
    """An unfinished tree, with provisional leaf values and its feature and row samples."""

    tree: Tree
    features: tuple[int, ...]
    row_draw: int


class HistogramRequest(NamedTuple):
    """The statistics one model needs from the next pass.

    Errors are already known for the first `recorded` finished trees. `saplings` holds the partial
    trees, ordered oldest (and therefore deepest) first.
    """

    finished: list[Tree]
    saplings: list[PartialTree]
    fitted_folds: np.ndarray
    row_share: float
    max_depth: int
    recorded: int = 0


class HistogramBuilder:
    """Builds histograms for one block of up to TALLY_ROWS rows. Larger blocks need fewer scans per row.

    `residuals` holds the block's residuals minus the predictions of the finished trees in the
    requests processed so far.
    """

    def __init__(self, block: Block, widths: np.ndarray) -> None:
        self.residuals = block.residuals.copy()
        self._block = block
        self._rows = RowBitsets(block.bins, widths)
        self._bins = block.bins.astype(np.uint16)
        self._widths = widths.tolist()
        self._marker = (
            _DOUBLE_MARKER if self._rows.count <= DOUBLE_ROWS else _INTEGER_MARKER
        )

    def tally(self, model: int, request: HistogramRequest) -> Iterator[np.ndarray]:
        """Yield one array of statistics per tree in the request. The arrays can be summed across blocks.

        A finished tree yields the squared error per fold. A partial tree yields its split histogram or,
        at maximum depth, the totals needed to finalize its leaf values. Held-out blocks skip partial trees.
        """
        block = self._block
        residual = block.residuals[model].astype(float)
        fold_mask = np.arange(len(request.fitted_folds)) == block.fold
        for index, tree in enumerate(request.finished):
            residual -= tree.predict(self._rows)
            yield fold_mask * (
                np.square(residual).sum() if index >= request.recorded else 0.0
            )
        self.residuals[model] = residual
        if not request.fitted_folds[block.fold]:
            return

        leaf_assignments: list[tuple[np.ndarray, int]] = []
        packed = residual.astype(self._marker.dtype) + self._marker
        merged = self._overlay(request)
        num_unmerged = len(request.saplings) - (len(merged.leaves) if merged else 0)
        sample_mask = True
        root_histogram = None
        root_features = None
        for tree, features, row_draw in request.saplings[:num_unmerged]:
            paths = tree.routes()
            num_leaves = len(tree.values)
            path_ids = paths.taken_by(self._rows)
            if request.row_share < 1:
                sample_mask = block.row_hash * row_draw <= int(
                    request.row_share * (2**32 - 1)
                )
            if tree.depth == request.max_depth:
                leaf_ids = paths.spread(np.arange(num_leaves, dtype=np.uint16)).take(
                    path_ids
                )
                yield self._leaf_totals(
                    _histogram_row_indices(leaf_ids, sample_mask),
                    num_leaves,
                    packed,
                    leaf_assignments,
                )
                leaf_assignments.append((leaf_ids, num_leaves))
                root_features = None
            else:
                hist_rows = _histogram_row_indices(path_ids, sample_mask)
                if (
                    features == root_features
                    and tree.rows.max() >= FULL_LEAF_FRACTION * tree.rows.sum()
                ):
                    largest_leaf = tree.rows.argmax()
                    (other_rows,) = np.nonzero(
                        path_ids != int(paths.of_leaf[largest_leaf])
                    )
                    histogram = self._histogram(
                        features, paths.of_leaf, hist_rows, packed, other_rows
                    )
                    histogram[:, largest_leaf] = root_histogram - histogram.sum(axis=1)
                else:
                    histogram = self._histogram(
                        features, paths.of_leaf, hist_rows, packed
                    )
                if request.row_share == 1:
                    # The next tree uses the same rows, so its root histogram can be derived from this one.
                    root_histogram = histogram.sum(axis=1)
                    root_features = features
                    root_histogram[0] -= (tree.values @ histogram[1]).astype(np.int64)
                yield histogram
            if tree.values.any():
                packed -= paths.spread(tree.values.astype(packed.dtype)).take(path_ids)
        if merged:
            yield from self._overlaid_histograms(
                request.saplings[num_unmerged:], merged, packed
            )

    def _overlay(self, request: HistogramRequest) -> MergedTrees | None:
        """Merge the most recent partial trees if they use the same rows and merging saves scans."""
        if request.row_share < 1:
            return None
        growing_trees = [
            partial.tree
            for partial in request.saplings
            if partial.tree.depth < request.max_depth
        ]
        max_regions = self._rows.count // MIN_REGION_ROWS
        return merge_last_trees(
            growing_trees,
            self._block.bins,
            self._widths,
            MIN_OVERLAID_TREES,
            max_regions,
        )

    def _overlaid_histograms(
        self, saplings: Sequence[PartialTree], merged: MergedTrees, packed: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Derive the histograms of several partial trees from a single per-region histogram.

        Its sums are integers below 2**53, so they are exact in float64.
        """
        all_features = tuple(
            sorted({feature for partial in saplings for feature in partial.features})
        )
        widths = [self._widths[feature] for feature in all_features]
        regions = np.arange(merged.leaves.shape[1])
        sums, counts = self._histogram(
            all_features, regions, _histogram_row_indices(merged.patch, True), packed
        ).astype(float)
        # The preceding partial trees reduce every residual in a region by the same amount.
        predicted = np.zeros(len(regions))
        for (tree, features, _), leaf_ids in zip(saplings, merged.leaves):
            in_leaf = (leaf_ids == np.arange(len(tree.values))[:, None]).astype(float)
            histogram = np.array(
                [in_leaf @ sums - (in_leaf * predicted) @ counts, in_leaf @ counts],
                np.int64,
            )
            yield histogram.compress(
                np.repeat([feature in features for feature in all_features], widths),
                axis=2,
            )
            predicted += tree.values[leaf_ids]

    def _histogram(
        self,
        features: tuple[int, ...],
        group_ids: np.ndarray,
        hist_rows: np.ndarray,
        packed: np.ndarray,
        subset: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return residual sums and counts for the rows in `subset`, each as `group_ids` x concatenated feature bins."""
        widths = {feature: self._widths[feature] for feature in features}
        num_hist_rows = int(group_ids.max()) + 2
        hist_rows = hist_rows[subset]
        packed = packed[subset]
        if not len(hist_rows):
            return np.zeros((2, len(group_ids), sum(widths.values())), np.int64)
        bundles, stride = _bundle_features(
            widths,
            min(CELLS_PER_ROW * len(hist_rows) / num_hist_rows, MAX_COMBINATIONS),
        )
        row_offsets = np.multiply(
            hist_rows, stride, dtype=_cell_index_dtype(num_hist_rows * stride)
        )
        by_feature = {}
        for bundle in bundles:
            joint_bins = self._bins[bundle[0]]
            for feature in bundle[1:]:
                joint_bins = joint_bins * widths[feature]
                joint_bins += self._bins[feature]
            joint = _sums(
                row_offsets + joint_bins[subset], packed, num_hist_rows * stride
            ).reshape(num_hist_rows, stride)
            by_feature.update(
                zip(
                    bundle,
                    _marginal_histograms(
                        joint[1:], [widths[feature] for feature in bundle]
                    ),
                )
            )
        return self._unmarked(
            np.concatenate([by_feature[feature] for feature in features], axis=1)[
                group_ids
            ]
        )

    def _leaf_totals(
        self,
        hist_rows: np.ndarray,
        num_leaves: int,
        packed: np.ndarray,
        prior_assignments: list[tuple[np.ndarray, int]],
    ) -> np.ndarray:
        """Return each leaf's residual sum, row count and number of rows shared with each leaf of earlier trees."""
        num_hist_rows = num_leaves + 1
        stride = max((size for _, size in prior_assignments), default=1)
        columns = [self._unmarked(_sums(hist_rows, packed, num_hist_rows)).T]
        row_offsets = np.multiply(
            hist_rows, stride, dtype=_cell_index_dtype(num_hist_rows * stride)
        )
        for prior_leaf_ids, size in prior_assignments:
            overlap_counts = np.bincount(
                row_offsets + prior_leaf_ids, minlength=num_hist_rows * stride
            )
            columns.append(overlap_counts.reshape(num_hist_rows, stride)[:, :size])
        return np.ascontiguousarray(np.hstack(columns)[1:])

    def _unmarked(self, cells: np.ndarray) -> np.ndarray:
        """Unpack packed sums into residual sums and row counts."""
        cells = cells.astype(np.int64, copy=False)
        bits = int(self._marker).bit_length() - 1
        counts = (cells + (1 << bits - 1)) >> bits
        return np.array([cells - (counts << bits), counts])


def _histogram_row_indices(
    place: np.ndarray, sample_mask: np.ndarray | bool
) -> np.ndarray:
    """Map path, leaf or region IDs to histogram row indices, reserving index 0 for unsampled rows."""
    return np.add(place, 1, dtype=np.uint16) * sample_mask


def _cell_index_dtype(cells: int) -> type:
    return np.uint16 if cells < 2**16 else np.uint32


def _sums(cell: np.ndarray, weights: np.ndarray, cells: int) -> np.ndarray:
    """Sum weights by cell index. `bincount` has less startup overhead but only accumulates doubles."""
    if weights.dtype == float:
        return np.bincount(cell, weights, cells)
    sums = np.zeros(cells, weights.dtype)
    for start in range(0, len(cell), CHUNK_ROWS):
        chunk = slice(start, start + CHUNK_ROWS)
        np.add.at(sums, cell[chunk].astype(np.intp), weights[chunk])
    return sums


def _bundle_features(
    widths: dict[int, int], limit: float
) -> tuple[list[list[int]], int]:
    """Greedily pack features into bundles of at most `limit` bin combinations.

    The limit is raised to fit the widest feature if necessary. Return the bundles, each with its
    widest feature last, and the largest number of combinations in any bundle.
    """
    bundles: list[list[int]] = []
    sizes: list[int] = []
    for feature in sorted(widths, key=widths.get, reverse=True):
        for index, size in enumerate(sizes):
            if size * widths[feature] <= max(limit, sizes[0]):
                bundles[index].insert(0, feature)
                sizes[index] *= widths[feature]
                break
        else:
            bundles.append([feature])
            sizes.append(widths[feature])
    return bundles, max(sizes)


def _marginal_histograms(joint: np.ndarray, shape: list[int]) -> Iterator[np.ndarray]:
    """Marginalize a joint histogram (paths x bin combinations) into one histogram (paths x bins) per feature."""
    joint = joint[:, : math.prod(shape)]
    for width in shape[:-1]:
        joint = joint.reshape(len(joint), width, -1)
        yield np.einsum("rbc->rb", joint)
        joint = np.einsum("rbc->rc", joint)
    yield joint

"""Upper bounds on a row's score when only some of its features are known."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.boosting.leaves import leaves_of
from starcast.boosting.model import BoostedModel
from starcast.boosting.trees import to_bins


def score_margin_upper_bound(
    model: BoostedModel, baseline: Mapping[str, float]
) -> Column:
    """Return an upper bound on a row's score margin over `baseline`, a row with only some features set.

    The bound holds for any values of the remaining features, provided both rows share them.
    Each tree contributes the largest difference between two leaves that the rows can reach simultaneously.
    """
    known_features = [model.features.index(name) for name in baseline]
    unknown_features = [
        index for index in range(len(model.features)) if index not in known_features
    ]
    edges = [model.edges[index] for index in known_features]
    baseline_bins = to_bins(np.array([list(baseline.values())], float).T, edges)
    trees = []
    for tree in model.trees:
        leaves = leaves_of(tree, len(model.features))
        baseline_leaf_mask = leaves.overlap(unknown_features) & leaves.admit(
            baseline_bins, known_features
        )
        min_baseline_values = np.where(
            baseline_leaf_mask, leaves.value[:, None], np.inf
        ).min(axis=0)
        trees.append(leaves._replace(value=leaves.value - min_baseline_values))

    @F.arrow_udf("double")
    def compute_max_margin(*features: pa.Array) -> pa.Array:
        bins = to_bins(features, edges)
        margins_by_tree = (
            np.where(tree.admit(bins, known_features), tree.value[:, None], -np.inf)
            for tree in trees
        )
        return pa.array(sum(margins.max(axis=0) for margins in margins_by_tree))

    return compute_max_margin(*baseline)

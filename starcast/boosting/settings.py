"""Gradient boosting hyperparameters and the two presets used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from starcast.boosting.trees import LAST_BIN

# Cap on the summed learning rates of trees started in the same pass, which cannot account for each other's splits.
MAX_STEP_PER_PASS = 0.8


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting with squared-error loss.

    Each tree samples `row_share` of the rows and `feature_share` of the features. `l1` and `l2`
    regularise leaf values. Up to `trees_per_pass` trees are started in each pass over the data,
    while earlier ones are still growing; 0 finishes each tree before starting the next.
    Each feature is discretised into at most `bins` bins, whose edges are the candidate split thresholds.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    min_leaf_rows: int = 1
    min_gain: float = 1e-6
    seed: int = 0
    trees_per_pass: int = 2
    bins: int = 32

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf_rows < 1:
            raise ValueError("trees and min_leaf_rows must be at least 1")
        if not 1 <= self.max_depth <= 10:
            raise ValueError("max_depth must lie between 1 and 10")
        if not 2 <= self.bins < LAST_BIN:
            raise ValueError(f"bins must be at least 2 and below {LAST_BIN}")
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "learning_rate, row_share and feature_share must lie in (0, 1]"
            )
        if min(self.l1, self.l2, self.min_gain, self.trees_per_pass) < 0:
            raise ValueError("l1, l2, min_gain and trees_per_pass must not be negative")

    @property
    def starts_per_pass(self) -> int:
        return min(
            self.trees_per_pass, max(1, int(MAX_STEP_PER_PASS / self.learning_rate))
        )


# The model used for production predictions.
PRODUCTION_SETTINGS = TreeSettings(
    trees=275,
    max_depth=8,
    learning_rate=0.07,
    row_share=0.875,
    feature_share=0.7,
    l1=0.01,
    l2=0.01,
    trees_per_pass=7,
)

# A small model for exploratory analysis, where understanding the data matters more than minimising RMSE.
COMPACT_SETTINGS = TreeSettings(
    trees=50,
    max_depth=4,
    learning_rate=0.15,
    feature_share=0.7,
    min_leaf_rows=20,
    trees_per_pass=5,
)

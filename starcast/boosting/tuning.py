"""Hyperparameter tuning with cross-validation and early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from starcast.boosting.model import BoostedModel
from starcast.boosting.settings import TreeSettings
from starcast.boosting.training import TrainingTable, Trial, training_table
from starcast.schema import FEATURES

EARLY_STOPPING_ROUNDS = 10


def build_param_grid(
    trees: Sequence[int] = (50, 100, 150),
    max_depth: Sequence[int] = (3, 5, 7),
    learning_rate: Sequence[float] = (0.05, 0.1, 0.15),
    bins: int = TreeSettings.bins,
) -> tuple[TreeSettings, ...]:
    """Return every combination of the given tree counts, depths and learning rates."""
    return tuple(
        TreeSettings(*params, bins=bins)
        for params in product(trees, max_depth, learning_rate)
    )


DEFAULT_GRID = build_param_grid()


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to its best round, and the validation RMSE of every completed round."""

    model: BoostedModel
    validation_rmse: list[float]


@dataclass(frozen=True)
class GridSearchResult:
    """Each candidate's score (negative cross-validated MSE), the best settings and the model refitted on all rows."""

    scores: dict[TreeSettings, float]
    best: TreeSettings
    model: BoostedModel

    @property
    def score(self) -> float:
        return self.scores[self.best]


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: TreeSettings,
    patience: int = EARLY_STOPPING_ROUNDS,
    features: Sequence[str] = FEATURES,
) -> EarlyStoppingResult:
    """Add trees until the validation error has not improved for `patience` consecutive rounds."""
    with training_table(
        train_df, [settings], features, validation=validation_df
    ) as table:
        return _fit_table_with_early_stopping(table, settings, patience)


def grid_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    grid: Sequence[TreeSettings] = DEFAULT_GRID,
    folds: int = 3,
    patience: int = EARLY_STOPPING_ROUNDS,
    features: Sequence[str] = FEATURES,
) -> GridSearchResult:
    """Score each candidate using k-fold cross-validation with early stopping, then refit the best one."""
    with training_table(train_df, grid, features, folds, validation_df) as table:
        scores = _cross_validate(table, grid, folds, patience)
        simplest_first = sorted(
            grid,
            key=lambda settings: (
                settings.learning_rate,
                settings.max_depth,
                settings.trees,
            ),
        )
        best = max(simplest_first, key=scores.get)
        return GridSearchResult(
            scores, best, _fit_table_with_early_stopping(table, best, patience).model
        )


def _fit_table_with_early_stopping(
    table: TrainingTable, settings: TreeSettings, patience: int
) -> EarlyStoppingResult:
    (result,) = table.fit([Trial(settings)], patience)
    return EarlyStoppingResult(
        result.model.first_trees(result.best_round()),
        (result.validation_mse**0.5).tolist(),
    )


def _cross_validate(
    table: TrainingTable, grid: Sequence[TreeSettings], folds: int, patience: int
) -> dict[TreeSettings, float]:
    """Return the negative mean held-out MSE of each candidate.

    A smaller ensemble is a prefix of a larger one, so candidates that differ only in tree count share a fit.
    """
    max_trees = max(settings.trees for settings in grid)

    def build_trial(settings: TreeSettings, fold: int) -> Trial:
        return Trial(replace(settings, trees=max_trees), held_out=fold)

    trials = list(
        dict.fromkeys(
            build_trial(settings, fold) for settings in grid for fold in range(folds)
        )
    )
    results = dict(zip(trials, table.fit(trials, patience)))

    def get_held_out_mse(settings: TreeSettings, fold: int) -> float:
        result = results[build_trial(settings, fold)]
        return result.fold_mse[result.best_round(settings.trees) - 1, fold]

    return {
        settings: -fmean(get_held_out_mse(settings, fold) for fold in range(folds))
        for settings in grid
    }

"""Pipelined training of boosted trees that needs few passes over the data.

Growing one level of one tree per pass takes 2,200 passes for 275 trees of depth 8. Here every pass
deepens all unfinished trees by one level and starts a few more, which takes 49. Splits are chosen
on the residuals of the earlier, partially grown trees; leaf values are then fitted to the exact
residuals of all earlier trees. Models in the same group share their passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.boosting.binning import BinningMetadata, describe
from starcast.boosting.growth import BoosterState
from starcast.boosting.model import BoostedModel
from starcast.boosting.passes import BinnedRows, PersistMode
from starcast.boosting.settings import TreeSettings
from starcast.errors import InsufficientDataError
from starcast.schema import FEATURES, LABEL
from starcast.session import materialized_briefly, run_concurrently, get_parallelism

PASSES_PER_CHECKPOINT = 13
PASSES_PER_CACHE = 2
MODELS_PER_GROUP = 6
MAX_MODEL_GROUPS = 4
COPIES_PER_PIECE = 100_000


@dataclass(frozen=True)
class Trial:
    """The configuration of one model to fit: its settings, excluded features and held-out fold."""

    settings: TreeSettings
    without: tuple[str, ...] = ()
    held_out: int | None = None


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its mean squared error after each tree, per fold and on the validation set."""

    model: BoostedModel
    fold_mse: np.ndarray
    validation_mse: np.ndarray
    validation_rows: int

    @property
    def validation_rmse(self) -> float | None:
        """The validation RMSE of the full model, or None if there are no validation rows."""
        return float(self.validation_mse[-1]) ** 0.5 if self.validation_rows else None

    def best_round(self, limit: int | None = None) -> int:
        """Return the tree count, up to `limit`, with the lowest validation error. Ties favor fewer trees."""
        return 1 + int(self.validation_mse[:limit].argmin())


@dataclass(frozen=True)
class TrainingTable:
    """Materialized training and validation rows with their binning metadata, reusable across fits."""

    rows: DataFrame
    layout: BinningMetadata
    features: Sequence[str]

    def fit(
        self, trials: Sequence[Trial], patience: int | None = None
    ) -> list[FitResult]:
        """Fit each trial. If `patience` is set, stop after that many rounds without a lower validation error."""
        metadata = self.layout
        folds = len(self.layout.fold_rows) - 1
        if patience and not metadata.fold_rows[folds]:
            raise InsufficientDataError("early stopping needs labelled validation rows")

        boosters = []
        for trial in trials:
            feature_indices = [
                index
                for index, name in enumerate(self.features)
                if name not in trial.without
            ]
            train_fold_mask = np.array(
                [fold not in (trial.held_out, folds) for fold in range(folds + 1)]
            )
            boosters.append(
                BoosterState(
                    trial.settings, metadata, feature_indices, train_fold_mask, patience
                )
            )

        # Fit models in a few concurrent groups, so one group's tasks overlap with another's split finding.
        num_groups = min(MAX_MODEL_GROUPS, math.ceil(len(trials) / MODELS_PER_GROUP))
        cores = math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / min(num_groups, 2)
        )

        def fit_group(group: list[BoosterState]) -> None:
            binned = BinnedRows(
                self.rows, metadata, [booster.mean_label for booster in group], cores
            )
            try:
                _run_boosting(binned, group)
            finally:
                binned.release()

        run_concurrently(
            fit_group, [boosters[offset::num_groups] for offset in range(num_groups)]
        )
        return [
            _build_fit_result(booster, trial.settings, metadata, self.features)
            for booster, trial in zip(boosters, trials)
        ]


@contextmanager
def training_table(
    rows: DataFrame,
    settings: Sequence[TreeSettings],
    features: Sequence[str] = FEATURES,
    folds: int = 1,
    validation: DataFrame | None = None,
) -> Iterator[TrainingTable]:
    """Split `rows` evenly into `folds` and materialize them for training with the given settings.

    Validation rows are used only for evaluation.
    """
    bins, *other_bins = {config.bins for config in settings}
    if other_bins:
        raise ValueError(
            "models that are fitted together must have the same number of bins"
        )
    rows = rows.select(LABEL, *features)
    if any(config.row_share < 1 for config in settings):
        rows = _with_duplicate_index(rows)
    prepared_df = _prepare_fold_rows(
        rows, features, f"pmod(monotonically_increasing_id(), {folds})"
    )
    if validation is not None:
        prepared_df = prepared_df.union(
            _prepare_fold_rows(
                validation.select(LABEL, *features), features, str(folds)
            )
        )
    with materialized_briefly(prepared_df) as materialized_df:
        yield TrainingTable(
            materialized_df, describe(materialized_df, features, folds, bins), features
        )


def fit_model(
    rows: DataFrame, settings: TreeSettings, features: Sequence[str] = FEATURES
) -> BoostedModel:
    """Fit a single model on all rows to predict `stars`."""
    return fit_trials(rows, [Trial(settings)], features)[0].model


def fit_trials(
    rows: DataFrame,
    trials: Sequence[Trial],
    features: Sequence[str] = FEATURES,
    *,
    folds: int = 1,
    validation: DataFrame | None = None,
    patience: int | None = None,
) -> list[FitResult]:
    """Fit several trials on a shared `training_table`."""
    with training_table(
        rows, [trial.settings for trial in trials], features, folds, validation
    ) as table:
        return table.fit(trials, patience)


def _run_boosting(binned: BinnedRows, boosters: Sequence[BoosterState]) -> None:
    growers = [booster.grower for booster in boosters]
    for num_passes in count():
        active = {
            model_index: booster
            for model_index, booster in enumerate(boosters)
            if not booster.done
        }
        if not active:
            return
        requests = {
            model_index: booster.request() for model_index, booster in active.items()
        }
        is_mid_training = any(
            request.finished and request.saplings for request in requests.values()
        )
        persist_mode = (
            _choose_persist_mode(num_passes, binned.is_worth_caching)
            if is_mid_training
            else None
        )
        results = binned.grow(requests, growers, persist_mode)
        for model_index, booster in active.items():
            booster.advance(results[model_index])
            if persist_mode:
                booster.absorb()


def _choose_persist_mode(num_passes: int, allow_cache: bool) -> PersistMode | None:
    """Return how to persist the residuals after `num_passes` passes, or None if persistence is not due."""
    since_checkpoint = num_passes % PASSES_PER_CHECKPOINT
    if not since_checkpoint:
        return "checkpoint"
    return "cache" if allow_cache and since_checkpoint % PASSES_PER_CACHE == 0 else None


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Index exact duplicates in a `copy` column so each is sampled independently.

    Large groups of duplicates are split across partitions to avoid skew.
    """
    counts_df = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    small_groups_df = counts_df.filter(F.col("copies") <= COPIES_PER_PIECE).selectExpr(
        "*", "0L AS piece"
    )
    large_groups_df = (
        counts_df.filter(F.col("copies") > COPIES_PER_PIECE)
        .selectExpr(
            "*", f"explode(sequence(0, copies - 1, {COPIES_PER_PIECE})) AS piece"
        )
        .repartition(get_parallelism(rows.sparkSession), "piece", *rows.columns)
    )
    index_expr = f"explode(sequence(piece, least(piece + {COPIES_PER_PIECE}, copies) - 1)) AS copy"
    return small_groups_df.union(large_groups_df).selectExpr(*rows.columns, index_expr)


def _prepare_fold_rows(
    rows: DataFrame, features: Sequence[str], fold: str
) -> DataFrame:
    """Select the columns BinnedRows expects. Sampling uses a content hash, so it is independent of partitioning."""
    return rows.selectExpr(
        f"int({fold}) AS fold",
        "hash(*) AS row_hash",
        f"double({LABEL}) AS label",
        *(f"double({name}) AS {name}" for name in features),
    )


def _build_fit_result(
    booster: BoosterState,
    settings: TreeSettings,
    metadata: BinningMetadata,
    features: Sequence[str],
) -> FitResult:
    mse_history = np.array(booster.fold_mse)
    trees = tuple(
        tree._replace(values=tree.values * metadata.unit)
        for tree in booster.trees[: len(mse_history)]
    )
    # Quantize the base score too, so predictions and their differences have no rounding error.
    quantization_step = metadata.unit / 2**20
    base_score = round(booster.mean_label / quantization_step) * quantization_step
    model = BoostedModel(
        tuple(features),
        metadata.edges,
        base_score,
        trees,
        settings,
        booster.fitted_rows,
    )
    return FitResult(
        model, mse_history[:, :-1], mse_history[:, -1], int(metadata.fold_rows[-1])
    )

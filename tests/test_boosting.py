"""Test the distributed gradient boosting trainer against a NumPy reference implementation and MLlib."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from starcast.boosting import passes, training
from starcast.boosting.model import BoostedModel
from starcast.boosting.settings import TreeSettings
from starcast.boosting.training import Trial, fit_model, fit_trials
from starcast.boosting.trees import RowBitsets, to_bins
from starcast.boosting.tuning import DEFAULT_GRID, fit_with_early_stopping, grid_search
from starcast.errors import (
    IncompleteOutputError,
    InvalidInputError,
    InsufficientDataError,
)
from starcast.schema import FeatureOptions
from starcast.session import create_local_df

FEATURE_NAMES = ("a", "b", "flag", "constant")
SMALL_TREE_SETTINGS = TreeSettings(
    trees=6, max_depth=3, learning_rate=0.3, trees_per_pass=3
)


def sample(count, seed=0):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(cardinality, size=count) for cardinality in (8, 12, 2, 1)]
    ).astype(float)
    return x, 3 + np.sin(x[:, 0]) + x[:, 1] * x[:, 2] / 6 + rng.normal(0, 0.5, count)


def frame(spark, x, y):
    ddl = ", ".join(f"{name} double" for name in ("position", "stars", *FEATURE_NAMES))
    return create_local_df(
        spark, np.column_stack([np.arange(len(y)), y, x]).tolist(), ddl
    )


def predict(spark, model, x):
    rows = (
        model.predict(frame(spark, x, np.zeros(len(x))))
        .select("position", "prediction")
        .collect()
    )
    return np.array(sorted(rows))[:, 1]


def compute_leaf_weight(residuals, settings):
    total = residuals.sum()
    return (
        np.sign(total)
        * max(abs(total) - settings.l1, 0)
        / (len(residuals) + settings.l2)
    )


def predict_with_reference_tree(x, residuals, settings, depth):
    """Fit one regression tree greedily and return its predictions for the training rows."""

    def score_node(node_residuals):
        return compute_leaf_weight(node_residuals, settings) ** 2 * (
            len(node_residuals) + settings.l2
        )

    split_masks = (
        [column <= value for column in x.T for value in np.unique(column)]
        if depth
        else []
    )
    split_masks = [
        left
        for left in split_masks
        if min(left.sum(), (~left).sum()) >= settings.min_leaf_rows
    ]
    gains = [
        score_node(residuals[left])
        + score_node(residuals[~left])
        - score_node(residuals)
        for left in split_masks
    ]
    predictions = np.full(
        len(x), settings.learning_rate * compute_leaf_weight(residuals, settings)
    )
    if gains and max(gains) > settings.min_gain:
        left = split_masks[np.argmax(gains)]
        for mask in (left, ~left):
            predictions[mask] = predict_with_reference_tree(
                x[mask], residuals[mask], settings, depth - 1
            )
    return predictions


def test_sequential_training_matches_reference_boosting(spark):
    x, y = sample(600)
    baseline = TreeSettings(
        trees=4, max_depth=3, learning_rate=0.5, l2=0, trees_per_pass=0
    )
    variants = [
        baseline,
        replace(baseline, l1=3, l2=5),
        replace(baseline, min_leaf_rows=60),
        replace(baseline, min_gain=8),
    ]
    fits = fit_trials(
        frame(spark, x, y), [Trial(settings) for settings in variants], FEATURE_NAMES
    )
    for settings, fit in zip(variants, fits):
        expected = np.full(len(y), y.mean())
        for _ in range(settings.trees):
            expected += predict_with_reference_tree(
                x, y - expected, settings, settings.max_depth
            )
        assert predict(spark, fit.model, x) == pytest.approx(expected, abs=1e-5)
        assert fit.fold_mse[-1, 0] == pytest.approx(
            np.mean((y - expected) ** 2), rel=1e-5
        )


def test_pipelined_training_fits_leaves_to_exact_residuals(spark, monkeypatch):
    monkeypatch.setattr(training, "PASSES_PER_CHECKPOINT", 3)
    x, y = sample(600)
    settings = replace(SMALL_TREE_SETTINGS, trees=14, l1=0.5)
    model = fit_model(frame(spark, x, y), settings, FEATURE_NAMES)
    bitsets, residuals = (
        RowBitsets(
            to_bins(x.T, model.edges), [len(edges) + 1 for edges in model.edges]
        ),
        y - y.mean(),
    )
    assert len(model.trees) == 14
    for tree in model.trees:
        leaf_ids = tree.leaves(bitsets)
        expected = [
            0.3 * compute_leaf_weight(residuals[leaf_ids == leaf_id], settings)
            for leaf_id in range(len(tree.values))
        ]
        assert tree.values == pytest.approx(expected, abs=1e-5)
        assert tree.rows.tolist() == np.bincount(leaf_ids).tolist()
        residuals -= tree.values[leaf_ids]


@pytest.mark.parametrize(
    "task_rows", [100, 2], ids=["dealt by a shuffle", "dealt by file"]
)
def test_model_is_independent_of_partitioning_and_merge_fan_in(
    spark, monkeypatch, task_rows
):
    x, y = sample(600)
    x[:, 1] += np.random.default_rng(1).normal(size=600)
    settings = replace(
        SMALL_TREE_SETTINGS, trees=3, max_depth=2, row_share=0.5, feature_share=0.75
    )
    baseline_model = fit_model(frame(spark, x, y), settings, FEATURE_NAMES)
    monkeypatch.setattr(passes, "MAX_TASK_ROWS", task_rows)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 40)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    repartitioned_model = fit_model(
        frame(spark, x[::-1], y[::-1]).repartition(5), settings, FEATURE_NAMES
    )
    assert (
        predict(spark, repartitioned_model, x).tolist()
        == predict(spark, baseline_model, x).tolist()
    )


def test_collected_bytes_do_not_scale_with_task_count(spark, monkeypatch):
    x, y = sample(3000)
    train_df = frame(spark, x + np.random.default_rng(1).normal(size=x.shape), y)
    settings = replace(SMALL_TREE_SETTINGS, max_depth=5)
    collected_bytes = []
    original_to_arrow = type(train_df).toArrow

    def to_arrow_spy(df):
        arrow_table = original_to_arrow(df)
        collected_bytes[-1] += arrow_table.nbytes
        return arrow_table

    with training.training_table(train_df, [settings], FEATURE_NAMES) as table:
        monkeypatch.setattr(type(train_df), "toArrow", to_arrow_spy)
        for task_rows in (750, 250):
            monkeypatch.setattr(passes, "MAX_TASK_ROWS", task_rows)
            collected_bytes.append(0)
            table.fit([Trial(settings)])
    assert collected_bytes[1] < 1.5 * collected_bytes[0] < 100_000


def test_large_input_with_low_parallelism_collects_only_trees(spark, monkeypatch):
    train_df = spark.range(40_000).select(
        *(
            F.randn(seed).alias(name)
            for seed, name in enumerate(("stars", *FEATURE_NAMES))
        )
    )
    settings = replace(SMALL_TREE_SETTINGS, max_depth=5)
    collected_tables = []
    original_to_arrow = type(train_df).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    with training.training_table(train_df, [settings], FEATURE_NAMES) as table:
        monkeypatch.setattr(type(train_df), "toArrow", to_arrow_spy)
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
        table.fit([Trial(settings)])
    assert sum(arrow_table.nbytes for arrow_table in collected_tables) < 100_000


@pytest.mark.parametrize(
    "rows, models, tasks",
    [(100, 1, 2), (2_000_000, 1, 12), (120_000_000, 1, 24), (25_000_000, 5, 24)],
)
def test_task_count_is_multiple_of_core_count_for_large_inputs(rows, models, tasks):
    assert passes._choose_task_count(np.array([rows, 0]), models, cores=12) == tasks


def test_rows_are_packed_before_shuffle(spark, monkeypatch):
    train_df = frame(spark, *sample(3000))
    shuffled_dfs = []
    original_repartition = type(train_df).repartition
    with training.training_table(
        train_df, [SMALL_TREE_SETTINGS], FEATURE_NAMES
    ) as table:
        monkeypatch.setattr(
            type(train_df),
            "repartition",
            lambda *args: shuffled_dfs.append(args[0]) or original_repartition(*args),
        )
        (fit,) = table.fit([Trial(SMALL_TREE_SETTINGS)])
        assert 0 < sum(df.count() for df in shuffled_dfs) < 300
    assert fit.model.trees[0].rows.sum() == 3000


@pytest.mark.parametrize("loses_cache", [False, True])
def test_large_fit_evaluates_each_finished_tree_at_most_twice(
    spark, monkeypatch, loses_cache
):
    settings = replace(
        SMALL_TREE_SETTINGS, trees=7, max_depth=1, row_share=0.8, trees_per_pass=1
    )
    trials = [Trial(settings), Trial(replace(settings, trees=2), without=("a",))]
    train_df = frame(spark, *sample(600))
    validation_df = frame(spark, *sample(200, seed=1))
    evaluated_tree_ids = []
    persisted_dfs = []
    original_grow = passes.BinnedRows.grow
    original_persist = type(train_df).persist

    def grow_spy(binned_rows, requests, *args):
        evaluated_tree_ids.extend(map(id, requests[0].finished))
        cached_dfs = [df for df in persisted_dfs if df.is_cached]
        assert len(cached_dfs) <= 1
        if cached_dfs and loses_cache:
            cached_dfs[0].unpersist(blocking=True)
        return original_grow(binned_rows, requests, *args)

    with training.training_table(
        train_df, [settings], FEATURE_NAMES, validation=validation_df
    ) as table:
        baseline_fits = table.fit(trials)
        monkeypatch.setattr(passes, "MIN_CACHED_TASK_ROWS", 1, raising=False)
        monkeypatch.setattr(training, "PASSES_PER_CHECKPOINT", 5)
        monkeypatch.setattr(passes.BinnedRows, "grow", grow_spy)
        monkeypatch.setattr(
            type(train_df),
            "persist",
            lambda df: persisted_dfs.append(df) or original_persist(df),
        )
        cached_fits = table.fit(trials)
    assert max(map(evaluated_tree_ids.count, evaluated_tree_ids)) == 2
    assert persisted_dfs and not any(df.storageLevel.useMemory for df in persisted_dfs)
    for cached_fit, baseline_fit in zip(cached_fits, baseline_fits):
        for tree, expected in zip(
            cached_fit.model.trees, baseline_fit.model.trees, strict=True
        ):
            assert (tree.splits.tolist(), tree.values.tolist()) == (
                expected.splits.tolist(),
                expected.values.tolist(),
            )
        assert cached_fit.validation_mse == pytest.approx(
            baseline_fit.validation_mse, rel=1e-12
        )


def test_each_tree_subsamples_rows_and_features(spark):
    model = fit_model(
        frame(spark, *sample(2000)),
        replace(SMALL_TREE_SETTINGS, row_share=0.6, feature_share=0.5),
        FEATURE_NAMES,
    )
    sample_sizes = [tree.rows.sum() for tree in model.trees]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [1200] * 6, abs=100
    )
    assert all(len(set(tree.splits["feature"])) <= 2 for tree in model.trees)


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    x, y = sample(2000)
    x[500:], y[500:] = x[0], y[0]
    settings = replace(SMALL_TREE_SETTINGS, row_share=0.6)
    model = fit_model(frame(spark, x, y), settings, FEATURE_NAMES)
    sample_sizes = [tree.rows.sum() for tree in model.trees]
    assert model.training_rows == 2000 and sample_sizes == pytest.approx(
        [1200] * 6, abs=100
    )
    monkeypatch.setattr(training, "COPIES_PER_PIECE", 70)
    assert [
        tree.rows.sum()
        for tree in fit_model(
            frame(spark, x[::-1], y[::-1]), settings, FEATURE_NAMES
        ).trees
    ] == sample_sizes


def test_more_bins_allow_finer_splits(spark):
    x = np.zeros((200, 4))
    x[:, 0] = np.arange(200)
    y = 1.0 + (x[:, 0] > 60)
    stump = TreeSettings(trees=1, max_depth=1, learning_rate=1, l2=0)
    coarse, fine = (
        fit_model(frame(spark, x, y), replace(stump, bins=bins), FEATURE_NAMES)
        for bins in (4, 254)
    )
    assert (len(coarse.edges[0]), len(fine.edges[0])) == (3, 199)
    assert predict(spark, fine, x) == pytest.approx(y, abs=1e-5)


def test_rejects_extreme_label_outlier(spark):
    x, y = sample(100)
    y[0] = 1e8
    with pytest.raises(InvalidInputError, match="outliers"):
        fit_model(frame(spark, x, y), SMALL_TREE_SETTINGS, FEATURE_NAMES)


def test_held_out_error_is_no_worse_than_mllib(spark):
    train_df, (x, y) = frame(spark, *sample(3000)), sample(1000, seed=1)
    model = fit_model(
        train_df,
        TreeSettings(trees=20, max_depth=3, learning_rate=0.3, trees_per_pass=1),
        FEATURE_NAMES,
    )
    assemble = VectorAssembler(
        inputCols=list(FEATURE_NAMES), outputCol="features"
    ).transform
    # MLlib fits twice the residual, so halve the step size to get the same learning rate.
    mllib_model = GBTRegressor(
        labelCol="stars", maxIter=20, maxDepth=3, stepSize=0.15
    ).fit(assemble(train_df.coalesce(2)))
    mllib_mse = mllib_model.evaluateEachIteration(
        assemble(frame(spark, x, y)), "squared"
    )[-1]
    assert np.mean((y - predict(spark, model, x)) ** 2) <= 1.02 * mllib_mse


def test_load_restores_saved_model_and_rejects_truncated_or_missing_file(
    spark, tmp_path
):
    x, y = sample(300)
    model = replace(
        fit_model(frame(spark, x, y), SMALL_TREE_SETTINGS, FEATURE_NAMES),
        options=FeatureOptions(datetime(2020, 2, 3, 4), True),
    )
    path = tmp_path / "model.json"
    model.save(spark, str(path))
    loaded = BoostedModel.load(spark, str(path))
    assert (loaded.features, loaded.options, loaded.settings) == (
        FEATURE_NAMES,
        model.options,
        SMALL_TREE_SETTINGS,
    )
    assert predict(spark, loaded, x).tolist() == predict(spark, model, x).tolist()
    importances = loaded.importance()
    assert (
        importances["constant"] == 0
        and sum(importances.values()) == pytest.approx(1)
        and max(importances, key=importances.get) == "a"
    )

    # Simulate a truncated model file.
    (tmp_path / "cut.json").write_text(path.read_text()[:-9])
    for name in ("cut.json", "missing.json"):
        with pytest.raises(IncompleteOutputError):
            BoostedModel.load(spark, str(tmp_path / name))


def test_constant_label_produces_no_splits(spark):
    x, _ = sample(50)
    model = fit_model(
        frame(spark, x, np.full(50, 4.0)), SMALL_TREE_SETTINGS, FEATURE_NAMES
    )
    assert set(model.importance().values()) == {0} and set(
        predict(spark, model, x)
    ) == {4}


def test_splits_on_imbalanced_binary_feature(spark):
    x = np.ones((500, 4))
    x[:3, 2] = 0
    assert (
        fit_model(
            frame(spark, x, 5 * x[:, 2]), SMALL_TREE_SETTINGS, FEATURE_NAMES
        ).importance()["flag"]
        == 1
    )


def test_rejects_empty_training_or_validation_set(spark):
    train_df = frame(spark, *sample(20))
    with pytest.raises(InsufficientDataError):
        fit_model(train_df.limit(0), SMALL_TREE_SETTINGS, FEATURE_NAMES)
    with pytest.raises(InsufficientDataError):
        fit_with_early_stopping(
            train_df, train_df.limit(0), SMALL_TREE_SETTINGS, features=FEATURE_NAMES
        )


def test_early_stopping_keeps_the_best_round(spark):
    train_df, (x, y) = frame(spark, *sample(200)), sample(200, seed=1)
    settings = TreeSettings(
        trees=100, max_depth=5, learning_rate=0.3, l2=0, trees_per_pass=3
    )
    fit = fit_with_early_stopping(
        train_df, frame(spark, x, y), settings, patience=4, features=FEATURE_NAMES
    )
    rmse_history = fit.validation_rmse
    best_rounds = [
        int(np.argmin(rmse_history[:rounds])) + 1
        for rounds in range(1, len(rmse_history) + 1)
    ]
    assert [
        rounds for rounds, best in enumerate(best_rounds, start=1) if rounds - best >= 4
    ] == [len(rmse_history)]
    assert len(fit.model.trees) == best_rounds[-1]
    assert np.mean((y - predict(spark, fit.model, x)) ** 2) ** 0.5 == pytest.approx(
        min(rmse_history)
    )
    refit_model = fit_model(
        train_df, replace(settings, trees=best_rounds[-1]), FEATURE_NAMES
    )
    assert (
        predict(spark, refit_model, x).tolist() == predict(spark, fit.model, x).tolist()
    )


def test_held_out_fold_is_scored_but_excluded_from_training(spark):
    x, y = sample(300)
    (fit,) = fit_trials(
        frame(spark, x, y).coalesce(1),
        [Trial(SMALL_TREE_SETTINGS, held_out=1)],
        FEATURE_NAMES,
        folds=3,
    )
    assert fit.model.trees[0].rows.sum() == 200
    assert fit.model.base == pytest.approx(np.delete(y, np.s_[1::3]).mean())
    assert fit.fold_mse[-1, 1] == pytest.approx(
        np.mean((y - predict(spark, fit.model, x))[1::3] ** 2)
    )


def test_grid_search_scores_match_separate_fits(spark, monkeypatch):
    describe_calls = []
    original_describe = training.describe
    monkeypatch.setattr(
        training,
        "describe",
        lambda *args: describe_calls.append(args) or original_describe(*args),
    )
    train_df = frame(spark, *sample(600)).coalesce(1)
    validation_df = frame(spark, *sample(200, seed=1))
    grid = [
        replace(SMALL_TREE_SETTINGS, trees=trees, max_depth=depth)
        for trees in (2, 9)
        for depth in (1, 3)
    ]
    result = grid_search(train_df, validation_df, grid, features=FEATURE_NAMES)
    assert result.best == grid[-1] and result.model.trees[0].rows.sum() == 600
    assert len(describe_calls) == 1
    fits = fit_trials(
        train_df,
        [Trial(grid[1], held_out=fold) for fold in range(3)],
        FEATURE_NAMES,
        folds=3,
    )
    held_out_mse = [fit.fold_mse[-1, fold] for fold, fit in enumerate(fits)]
    assert result.scores[grid[1]] == pytest.approx(-np.mean(held_out_mse))
    assert len(set(DEFAULT_GRID)) == 27


@pytest.mark.parametrize(
    "change",
    [
        {"trees": 0},
        {"max_depth": 11},
        {"row_share": 0},
        {"learning_rate": 2},
        {"l1": -1},
        {"bins": 255},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        TreeSettings(**change)

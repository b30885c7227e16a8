"""Score text quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Each partition accumulates its own normal equations, so training
uses all labelled rows and solves a single fixed-size linear system. Isotonic regression on leave-one-out
scores then calibrates the scores into probabilities without needing a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import to_list_array, apply_text_udf
from starcast.llm.joins import salted_join
from starcast.llm.text_statistics import STATISTICS, text_statistics
from starcast.operators.sieve import BloomFilter
from starcast.session import Workspace

# Lower bound on the scale, so standardisation does not amplify statistics with near-zero training variance.
_MIN_SCALE = 0.05

# Before calibration, ridge scores are binned at this step and clipped to a range covering labels 0 and 1.
_SCORE_STEP = 1 / 1024
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class KernelSettings:
    """Model hyperparameters. `bandwidth` is the kernel width relative to the typical distance between documents."""

    features: int = 256
    bandwidth: float = 1.0
    ridge: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.features, self.bandwidth, self.ridge) <= 0:
            raise ValueError("features, bandwidth and ridge must be positive")


@dataclass(frozen=True)
class FourierFeatures:
    """Map statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> FourierFeatures:
        rng = np.random.default_rng(settings.seed)
        length_scale = (
            np.maximum(stddev, _MIN_SCALE)
            * settings.bandwidth
            * np.sqrt(2 * len(centre))
        )
        frequencies = (
            rng.standard_normal((len(centre), settings.features))
            / length_scale[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, settings.features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1, based only on the full text. Null text is treated as empty."""
        return apply_text_udf(
            lambda texts: pa.array(self.score_texts(texts)), text_col, "double"
        )

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        scores = (
            self.features(np.array([text_statistics(text) for text in texts]))
            @ self.weights
        )
        return np.interp(scores, self.ridge_scores, self.probabilities)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: KernelSettings = KernelSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a quality model on every row of `docs` whose id is labelled 0 or 1.

    Null ids and other label values are ignored, and multiple labels for one id are averaged. Duplicate
    documents each count as an example, tied scores get equal probabilities, and other columns are ignored.
    With no labelled rows there is no basis for rejecting a document, so every text scores 1.
    """
    with Workspace() as workspace:
        targets = labels.select(
            F.col(id_col).cast(docs.schema[id_col].dataType).alias("id"),
            F.col(label_col).alias("y"),
        )
        targets = (
            targets.filter(F.col("id").isNotNull() & F.col("y").isin(0, 1))
            .groupBy("id")
            .agg(F.avg("y").alias("y"))
        )
        examples = _build_training_examples(
            docs.select(id_col, text_col).toDF("id", "text"),
            workspace.materialize(targets),
            workspace,
        )
        features = FourierFeatures.draw(*_compute_scaling_stats(examples), settings)
        gram, moments = _normal_equations(examples, features)
        # Avoid `inv`: OpenBLAS's threaded LU can hang after a fork, and starting Spark forks the process.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = (
            eigenvectors
            / (np.maximum(eigenvalues, 0) + settings.ridge)
            @ eigenvectors.T
        )
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *isotonic_curve(
                _leave_one_out_score_groups(examples, features, weights, inverse)
            ),
        )


def isotonic_curve(
    groups: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to `(score, label sum, row count)` groups by pooling adjacent violators.

    Returns the mean score and mean label of each pool. Empty input gives a constant curve of 1.
    """
    pools = []
    for score, label_sum, row_count in sorted(groups):
        pool = np.array([score * row_count, label_sum, row_count])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, row_count = np.array(pools or [[0.0, 1.0, 1.0]]).T
    return score_sums / row_count, label_sums / row_count


def _build_training_examples(
    docs: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return `statistics, y` for labelled rows, computing statistics before the join to avoid shuffling text."""
    statistics = apply_text_udf(
        lambda texts: to_list_array([*map(text_statistics, texts)], np.float64),
        "text",
        "array<double>",
    )
    candidates = BloomFilter.of(targets, F.col("id")).sift(docs, F.col("id"))
    doc_stats = workspace.materialize(
        candidates.select("id", statistics.alias("statistics"))
    )
    return workspace.materialize(
        salted_join(doc_stats, targets, "id").select("statistics", "y")
    )


def _compute_scaling_stats(examples: DataFrame) -> np.ndarray:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = [
        F.coalesce(agg_func(column), F.lit(0.0))
        for agg_func in (F.avg, F.stddev_pop)
        for column in columns
    ]
    return np.array(examples.agg(*agg_exprs).first()).reshape(2, -1)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Partial sums are aggregated by matrix cell, so no single node collects them all."""
    size = len(features.phases) + 2
    partial_sums = examples.mapInArrow(
        partial(_partition_sums, features=features), "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    products = np.zeros((size, size))
    rows, columns = np.divmod(totals["cell"].to_numpy(), size)
    products[rows, columns] = products[columns, rows] = totals["value"].to_numpy()
    return products[:-1, :-1], products[:-1, -1]


def _partition_sums(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    augmented = (
        np.column_stack(_build_design_matrix(batch, features)) for batch in batches
    )
    products = sum((matrix.T @ matrix for matrix in augmented), np.zeros((1, 1)))
    cells = np.flatnonzero(np.triu(products))
    yield pa.record_batch({"cell": cells, "value": products.ravel()[cells]})


def _leave_one_out_score_groups(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return `(score, label sum, row count)` for each bin of leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix, labels = _build_design_matrix(batch, features)
            leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
            scores = np.clip(
                (design_matrix @ weights - leverage * labels) / (1 - leverage),
                *_SCORE_RANGE,
            )
            yield pa.record_batch(
                {"score": np.rint(scores / _SCORE_STEP) * _SCORE_STEP, "y": labels}
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, y double")
    return scored.groupBy("score").agg(F.sum("y"), F.count("*")).collect()


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["y"].to_numpy()

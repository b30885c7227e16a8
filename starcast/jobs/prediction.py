"""End-to-end prediction job: build features, train boosted trees, score the pairs and write the CSV."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcast.boosting.model import BoostedModel
from starcast.boosting.settings import PRODUCTION_SETTINGS, TreeSettings
from starcast.boosting.training import fit_model
from starcast.boosting.tuning import DEFAULT_GRID, GridSearchResult, grid_search
from starcast.functions.accuracy import ERROR_BUCKETS, bucket_counts, rmse
from starcast.operators.audits import with_match_counts
from starcast.operators.datasets import FeatureTables
from starcast.operators.features import labelled
from starcast.schema import FEATURES, LABEL, FeatureOptions
from starcast.session import repartition_small_input, materialize, create_local_df
from starcast.sources import storage
from starcast.sources.predictions import check_output_path, write_predictions
from starcast.sources.tables import Inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionJob:
    """Trains a model on the ratings in `inputs` and scores the input pairs.

    `settings` defaults to PRODUCTION_SETTINGS. `as_of`, the reference time for account ages, defaults to
    the current time, captured once. `strict` fails on an invalid row before anything is written.
    If `model_path` is set, the trained model is saved there. If a model already exists there, training
    is skipped and its settings and as-of time apply, so they need not be passed again.
    """

    inputs: Inputs
    settings: TreeSettings | None = None
    as_of: datetime | None = None
    count_category_names: bool = False
    strict: bool = False
    model_path: str | None = None

    @cached_property
    def tables(self) -> FeatureTables:
        return FeatureTables.build(
            self.inputs, self._options, self.strict
        ).materialized()

    @cached_property
    def model(self) -> BoostedModel:
        if self.saved_model:
            return self.saved_model
        model = replace(
            fit_model(self._training_set(), self.settings or PRODUCTION_SETTINGS),
            options=self._options,
        )
        if self.model_path:
            model.save(self.inputs.spark, self.model_path)
        return model

    @cached_property
    def saved_model(self) -> BoostedModel | None:
        """The existing model loaded from `model_path`, if any."""
        if not (self.model_path and storage.exists(self.inputs.spark, self.model_path)):
            return None
        model = BoostedModel.load(self.inputs.spark, self.model_path)
        job_args = self.settings, self.as_of, self.count_category_names
        if not model.options or any(
            arg and arg != saved
            for arg, saved in zip(job_args, (model.settings, *model.options))
        ):
            raise ValueError(
                f"the model at {self.model_path} was trained with other arguments"
            )
        return model

    def tune(
        self, model_path: str, grid: Sequence[TreeSettings] = DEFAULT_GRID
    ) -> GridSearchResult:
        """Cross-validate `grid` and save the refit best model. Labelled pairs are used only for early stopping."""
        result = grid_search(
            self._training_set(), self.tables.labelled_set(self.inputs.pairs), grid
        )
        result = replace(result, model=replace(result.model, options=self._options))
        result.model.save(self.inputs.spark, model_path)
        log.info(
            "saved the best setting, with score %.6f, to %s: %s",
            result.score,
            model_path,
            result.best,
        )
        return result

    def predict(
        self, output_path: str, cold_start: bool = False, single_file: bool = False
    ) -> DataFrame:
        """Write the predictions and return the rows written.

        Pairs with an unknown user or business are dropped, or imputed with averages if `cold_start` is set.
        """
        check_output_path(self.inputs.spark, output_path, single_file)
        features_df = self.tables.scoring_set(
            repartition_small_input(self.inputs.pairs), impute=cold_start
        )
        return self._write(features_df, output_path, single_file)

    def evaluate(
        self, output_path: str, report_path: str, single_file: bool = False
    ) -> DataFrame:
        """Write predictions and an evaluation report for the labelled pairs, and return the metrics."""
        start_time = time.monotonic()
        spark = self.inputs.spark
        check_output_path(spark, output_path, single_file)
        scored = self._write(
            self.tables.labelled_set(repartition_small_input(self.inputs.pairs)),
            output_path,
            single_file,
        )
        matches = with_match_counts(labelled(self.inputs.pairs), self.tables)
        error = F.abs(F.col(LABEL) - F.col("prediction"))
        summary = scored.agg(
            F.count("*").alias("scored"),
            F.lit(matches.filter("user_rows IS NULL OR business_rows IS NULL").count())
            .cast("bigint")
            .alias("unscored"),
            rmse(error).alias("rmse"),
            rmse(F.col(LABEL) - self.model.base).alias("baseline_rmse"),
            *bucket_counts(error),
        )
        metrics = summary.first()
        storage.write_text(
            spark,
            report_path,
            format_report(self.model, metrics, time.monotonic() - start_time),
        )
        return create_local_df(spark, [metrics], summary.schema.toDDL())

    def _training_set(self) -> DataFrame:
        return self.tables.labelled_set(
            repartition_small_input(self.inputs.ratings), self.strict
        )

    def _write(
        self, features_df: DataFrame, output_path: str, single_file: bool
    ) -> DataFrame:
        # Materialize before writing so that a scoring failure leaves the previous output intact.
        predictions = materialize(self.model.predict(features_df).drop(*FEATURES))
        write_predictions(predictions, output_path, single_file)
        return predictions

    @cached_property
    def _options(self) -> FeatureOptions:
        if self.saved_model:
            return self.saved_model.options
        return FeatureOptions(self.as_of or datetime.now(), self.count_category_names)


def format_report(model: BoostedModel, metrics: Row, elapsed_seconds: float) -> str:
    settings = model.settings
    last_bucket = len(ERROR_BUCKETS) - 1
    bucket_labels = [
        *(f"{low} to under {low + 1}" for low in range(last_bucket)),
        f"{last_bucket} or more",
    ]
    sections = {
        "Method description": [
            f"{len(model.trees)} gradient-boosted regression trees of depth at most {settings.max_depth},",
            f"learning rate {settings.learning_rate}, row share {settings.row_share}, "
            f"feature share {settings.feature_share}, L1 {settings.l1}, L2 {settings.l2}.",
            f"Features as of {model.options.as_of}: {', '.join(model.features)}.",
        ],
        "Coverage": [
            f"{metrics.scored} rows scored, {metrics.unscored} with an unknown user or business"
        ],
        "Error distribution": [
            f"{label}: {metrics[name]}"
            for label, name in zip(bucket_labels, ERROR_BUCKETS)
        ],
        "RMSE": [
            f"{metrics.rmse} (always predicting the training mean: {metrics.baseline_rmse})"
        ],
        "Execution time": [f"{elapsed_seconds:.1f} seconds"],
    }
    return "\n".join(
        "\n".join([f"{title}:", *lines, ""]) for title, lines in sections.items()
    )

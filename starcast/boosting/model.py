"""A trained model: scoring, feature importance, saving and loading."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.boosting.settings import TreeSettings
from starcast.boosting.trees import SPLIT, RowBitsets, Tree, to_bins
from starcast.errors import IncompleteOutputError
from starcast.schema import FeatureOptions
from starcast.sources import storage

_FORMAT_VERSION = 1


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """Tree ensemble that predicts `base`, the mean training label, plus one leaf value from each tree.

    Model size is bounded by trees x 2**max_depth leaves, regardless of the data.
    `options` records the feature engineering settings, such as the as-of time for account ages.
    """

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    base: float
    trees: tuple[Tree, ...]
    settings: TreeSettings
    training_rows: int | None = None
    options: FeatureOptions | None = None

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a column of raw predictions, neither rounded nor clamped. Feature columns are resolved by name."""
        edges = self.edges
        base = self.base
        trees = [(tree.routes(), tree.values) for tree in self.trees]

        @F.arrow_udf("double")
        def predicted_stars(*features: pa.Array) -> pa.Array:
            batch = RowBitsets(
                to_bins(features, edges),
                [len(feature_edges) + 1 for feature_edges in edges],
            )
            return pa.array(
                base + sum(routes.look_up(values, batch) for routes, values in trees)
            )

        return df.withColumn(output_col, predicted_stars(*self.features))

    def first_trees(self, num_trees: int) -> BoostedModel:
        """Return the model truncated to its first `num_trees` trees."""
        return replace(self, trees=self.trees[:num_trees])

    def importance(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if the model has no splits."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(gains, tree.splits["feature"], tree.splits["gain"])
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model atomically to a single JSON file."""
        payload = {
            "format_version": _FORMAT_VERSION,
            "features": self.features,
            "options": self.options
            and self.options._asdict() | {"as_of": self.options.as_of.isoformat()},
            "settings": asdict(self.settings),
            "training_rows": self.training_rows,
            "base": self.base,
            "edges": self.edges,
            "trees": self.trees,
        }
        storage.write_text(
            spark,
            path,
            json.dumps(payload, default=np.ndarray.tolist, separators=(",", ":")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        if not storage.exists(spark, path):
            raise IncompleteOutputError(f"there is no model at {path}")
        try:
            payload = json.loads(storage.read_text(spark, path))
        except json.JSONDecodeError as error:
            raise IncompleteOutputError(f"the model at {path} is cut off") from error
        if payload.get("format_version") != _FORMAT_VERSION:
            raise ValueError(f"{path} is no model of format {_FORMAT_VERSION}")
        options = payload["options"]
        return cls(
            features=tuple(payload["features"]),
            edges=tuple(map(np.array, payload["edges"])),
            base=payload["base"],
            trees=tuple(_load_tree(*tree) for tree in payload["trees"]),
            settings=TreeSettings(**payload["settings"]),
            training_rows=payload.get("training_rows"),
            options=options
            and FeatureOptions(
                **options | {"as_of": datetime.fromisoformat(options["as_of"])}
            ),
        )


def _load_tree(
    splits: list[list],
    level_ends: list[int],
    values: list[float],
    row_counts: list[float],
) -> Tree:
    return Tree(
        np.array(list(map(tuple, splits)), SPLIT),
        tuple(level_ends),
        np.array(values),
        np.array(row_counts),
    )

"""Statistics computed before training starts: bin edges, fold sizes and the label quantisation step."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.errors import InvalidInputError, InsufficientDataError

# Values within about 0.1% of each other share a bucket, which bounds the bucket count regardless of row count.
_BUCKETS_PER_E_FOLD = 1024
# The label range is quantised into 2**22 units, about the precision of a 32-bit float.
_LABEL_PRECISION_BITS = 22
# Leaf values are rounded to whole units, so typical labels must differ by this many for a tree to separate them.
_MIN_LABEL_SPREAD_UNITS = 256


@dataclass(frozen=True)
class BinningMetadata:
    """Bin `edges` per feature, row counts and label sums per fold, and the label quantisation step `unit`."""

    edges: tuple[np.ndarray, ...]
    fold_rows: np.ndarray
    fold_label_sums: np.ndarray
    unit: float

    @property
    def widths(self) -> np.ndarray:
        return np.array([len(feature_edges) + 1 for feature_edges in self.edges])

    def mean_label(self, folds: np.ndarray) -> float:
        return float(self.fold_label_sums[folds].sum() / self.fold_rows[folds].sum())


def describe(
    table: DataFrame, features: Sequence[str], folds: int, bins: int
) -> BinningMetadata:
    """Summarise `fold`, `label` and the features in one pass. Only folds below `folds` are used for training.

    Bin edges are derived from counts in logarithmic buckets because, unlike Spark's quantile sketch,
    these do not depend on row order.
    """
    exploded_df = table.selectExpr(
        "fold", f"posexplode(array({', '.join(features)}, label)) AS (position, value)"
    )
    bucket = F.expr(
        f"floor(ln(abs(value)) * {_BUCKETS_PER_E_FOLD}) * 2 + int(value > 0) AS bucket"
    )
    agg_exprs = (
        F.count("*").alias("rows"),
        F.max("value").alias("top"),
        F.sum("value").alias("total"),
    )
    buckets = (
        exploded_df.groupBy("fold", "position", bucket)
        .agg(*agg_exprs)
        .toArrow()
        .to_pandas()
    )

    label_buckets = buckets[buckets.position == len(features)].sort_values("top")
    fold_stats = (
        label_buckets.groupby("fold")[["rows", "total"]]
        .sum()
        .reindex(range(folds + 1), fill_value=0)
    )
    if not fold_stats.rows[:folds].all():
        raise InsufficientDataError(
            f"there are {fold_stats.rows[:folds].sum()} training rows for {folds} fold(s)"
        )
    if not np.isfinite(buckets.top).all():
        raise ValueError("labels and features must be finite")

    train_buckets = buckets[buckets.fold < folds].groupby(
        ["position", "bucket"], dropna=False
    )
    train_buckets = train_buckets.agg({"rows": "sum", "top": "max"})
    edges = tuple(
        _edges(train_buckets.loc[position].sort_values("top"), bins)
        for position in range(len(features))
    )
    label_range = np.ptp(train_buckets.loc[len(features)].top) or 1.0
    unit = 2.0 ** (math.ceil(math.log2(label_range)) - _LABEL_PRECISION_BITS)
    _check_label_precision(train_buckets.loc[len(features)], unit)
    return BinningMetadata(
        edges, fold_stats.rows.to_numpy(), fold_stats.total.to_numpy(), unit
    )


def _check_label_precision(label_buckets: pd.DataFrame, unit: float) -> None:
    """Raise if label outliers make the quantisation step too coarse for the typical deviation from the median."""

    def weighted_median(values: pd.Series) -> float:
        return np.quantile(
            values, 0.5, weights=label_buckets.rows[values.index], method="inverted_cdf"
        )

    label_buckets = label_buckets.reset_index(drop=True)
    deviations = (label_buckets.top - weighted_median(label_buckets.top)).abs()
    if (
        deviations.any()
        and (spread := weighted_median(deviations[deviations > 0]))
        < _MIN_LABEL_SPREAD_UNITS * unit
    ):
        raise InvalidInputError(
            f"labels run from {label_buckets.top.min():g} to {label_buckets.top.max():g} but typically differ by {spread:g}, "
            "which cannot be fitted precisely; remove or clamp the outliers"
        )


def _edges(buckets: pd.DataFrame, bins: int) -> np.ndarray:
    """Compute approximate equal-frequency bin edges, or one bin per bucket if they fit. The last bin is open-ended."""
    upper_bounds = buckets.top.to_numpy()
    cum_counts = buckets.rows.to_numpy().cumsum()
    last = len(upper_bounds) - 1
    if len(upper_bounds) <= bins:
        return upper_bounds[:last]
    return upper_bounds[
        np.unique(
            np.searchsorted(
                cum_counts, cum_counts[last] * np.arange(1, bins) / bins
            ).clip(max=last - 1)
        )
    ]

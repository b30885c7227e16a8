"""Statistics of a feature table: distributions, correlations and drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import ATTIRE_LEVELS, NOISE_LEVELS
from starcast.functions.scalars import clamp_correlation
from starcast.operators.ordering import running_totals
from starcast.schema import ATTIRE_FLAGS, FEATURES, LABEL, NOISE_FLAGS
from starcast.session import materialize, create_local_df

PROFILED_COLUMNS = (*FEATURES, LABEL)

_QUANTILE_ACCURACY = 5000


def feature_summary(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each column's count, zero count, min, max, mean, median and population standard deviation.

    The median is exact. It is computed from cumulative value counts, because Spark's built-in
    `median` collects every distinct value of a column in a single task.
    """
    counts = _value_counts(df, columns).withColumn("mass", F.expr("n * value"))
    agg_exprs = (
        "sum(n) AS n",
        "sum(if(value = 0, n, 0)) AS zeros",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "sum(mass) / sum(n) AS mean_value",
        "min(value) FILTER (WHERE 2 * n_so_far >= n_total) / 2"
        " + min(value) FILTER (WHERE 2 * n_so_far > n_total) / 2 AS median_value",
        "if(count(*) = 1, 0, sqrt(sum(n * pow(value - mass_total / n_total, 2)) / sum(n))) AS std_value",
    )
    summary = (
        _cumulative_counts(counts, "n", "mass")
        .groupBy("position")
        .agg(*map(F.expr, agg_exprs))
    )
    return _with_column_names(summary, columns).fillna(0, ["n", "zeros"])


def split_points(
    df: DataFrame, columns: Sequence[str] = FEATURES, bins: int = 32
) -> DataFrame:
    """Compute `bins - 1` approximate equal-frequency split points per column, retaining duplicates.

    Uses one quantile sketch per column, with a rank error of at most 0.02% of the rows.
    """
    quantiles = [i / bins for i in range(1, bins)]
    sketches = (
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, _QUANTILE_ACCURACY
        ).alias(name)
        for name in columns
    )
    splits = (
        df.agg(*sketches)
        .unpivot([], None, "feature", "values")
        .select("feature", F.posexplode("values"))
    )
    return splits.selectExpr("feature", "pos + 1 AS cut", "col AS cut_value")


def feature_drift(
    training: DataFrame, scoring: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each column's mean in both datasets and the two-sample Kolmogorov-Smirnov statistic."""
    datasets = ("training", "scoring")
    unpivoted = _unpivot(training, columns).selectExpr(
        "*", "1 AS training", "0 AS scoring"
    )
    unpivoted = unpivoted.union(_unpivot(scoring, columns).selectExpr("*", "0", "1"))
    counts = unpivoted.groupBy("position", "value").agg(
        *(F.sum(dataset).alias(dataset) for dataset in datasets)
    )
    agg_exprs = (
        *(
            f"try_divide(sum({dataset} * value), sum({dataset})) AS {dataset}_mean"
            for dataset in datasets
        ),
        "max(abs(try_divide(training_so_far, training_total) - try_divide(scoring_so_far, scoring_total))) AS max_gap",
    )
    drift = (
        _cumulative_counts(counts, *datasets)
        .groupBy("position")
        .agg(*map(F.expr, agg_exprs))
    )
    return _with_column_names(drift, columns)


def feature_correlations(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant.

    After a first pass for the means, each task computes the Gram matrix of its centred rows, which
    is far cheaper than one aggregate per column pair.
    """
    names = sorted(columns)
    numeric_df = materialize(
        df.selectExpr(*(f"double({name}) AS {name}" for name in names))
    )
    # Rounding error in the mean would give a constant column a small non-zero variance.
    means = np.array(
        numeric_df.selectExpr(
            *(f"if(min({c}) = max({c}), min({c}), avg({c}))" for c in names)
        ).first(),
        float,
    )

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = batch.to_numpy() - means
            gram += centred.T @ centred
        yield pd.DataFrame({"cell": range(gram.size), "product": gram.ravel()})

    gram = np.zeros((len(names), len(names)))
    for index, total in (
        numeric_df.mapInPandas(compute_partial_gram, "cell int, product double")
        .groupBy("cell")
        .sum("product")
        .collect()
    ):
        gram.flat[index] = total
    norms = np.sqrt(gram.diagonal())
    pairs = [
        (
            names[a],
            names[b],
            gram[a, b] / norms[a] / norms[b] if norms[a] and norms[b] else None,
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    correlations = create_local_df(
        df.sparkSession, pairs, "feature_a string, feature_b string, correlation double"
    )
    return correlations.withColumn(
        "correlation", clamp_correlation(F.col("correlation"))
    )


def stars_by_business_trait(training: DataFrame) -> DataFrame:
    """Compute the label count and mean by price tier, open status, noise level and dress code."""
    traits = training.select(
        LABEL,
        F.expr("string(pricing_biz) AS price"),
        F.expr("string(is_open) AS open"),
        _decode_one_hot(NOISE_FLAGS, NOISE_LEVELS).alias("noise"),
        _decode_one_hot(ATTIRE_FLAGS, ATTIRE_LEVELS).alias("attire"),
    )
    by_trait = traits.unpivot(LABEL, None, "trait", "trait_value").groupBy(
        "trait", "trait_value"
    )
    return by_trait.agg(F.count("*").alias("n"), F.avg(LABEL).alias("mean_stars"))


def _decode_one_hot(flags: Sequence[str], levels: Sequence[str]) -> Column:
    return F.coalesce(
        *(F.when(F.col(flag) == 1, level) for flag, level in zip(flags, levels)),
        F.lit("none"),
    )


def _as_doubles(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (position, value) rows. Grouping by column position is cheaper than grouping by name."""
    return df.select(F.posexplode(_as_doubles(columns)).alias("position", "value"))


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _unpivot(df, columns).groupBy("position", "value").agg(F.count("*").alias("n"))
    )


def _cumulative_counts(counts: DataFrame, *sum_cols: str) -> DataFrame:
    return running_totals(counts, ["position"], ["value"], sum_cols)


def _with_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace column positions with names, returning a row for every column even if the input was empty."""
    names = create_local_df(
        stats.sparkSession, enumerate(columns), "position int, feature string"
    )
    return names.join(stats, "position", "left").drop("position")

"""Low-rank matrix factorisation with user and business biases, fitted on ratings only.

MLlib's ALS has no bias terms, needs integer ids and keeps all ratings of one business in one task.
Here each id's normal equations are plain sums, so hot ids benefit from partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.errors import InsufficientDataError
from starcast.operators.biases import centred_ratings
from starcast.operators.codes import IdCodes
from starcast.operators.datasets import find_hot_ids, look_up
from starcast.operators.skew import (
    repartition_with_salt,
    find_hot_keys_per_table,
    pinned_for_joins,
)
from starcast.schema import PAIR_KEYS
from starcast.session import Workspace, estimate_min_partitions, materialize


@dataclass(frozen=True)
class Factors:
    """A fitted model with one `vector` per user and business: the bias followed by the latent factors."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return one prediction per distinct pair. If either id has no ratings, use the mean and set `is_cold`."""
        users = self.users.toDF("user_id", "u")
        businesses = self.businesses.toDF("business_id", "b")
        joined = look_up(
            pairs.select(*PAIR_KEYS).distinct(),
            users,
            businesses,
            "left",
            find_hot_ids(pairs),
        )
        terms = F.expr(
            "transform(u, (value, i) -> if(i = 0, value + b[i], value * b[i]))"
        )
        deviation = F.coalesce(
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term), F.lit(0.0)
        )
        is_cold = F.expr("u IS NULL OR b IS NULL")
        return joined.select(
            *PAIR_KEYS,
            is_cold.alias("is_cold"),
            (deviation + self.mean).alias("prediction"),
        )


def fit_factors(
    ratings: DataFrame,
    rank: int = 4,
    sweeps: int = 4,
    bias_penalty: float = 2.0,
    factor_penalty: float = 12.0,
) -> Factors:
    """Run `sweeps` iterations of alternating least squares, each updating the users and then the businesses."""
    if rank < 1 or sweeps < 1 or min(bias_penalty, factor_penalty) <= 0:
        raise ValueError("rank, sweeps and both penalties must be positive")
    codes = IdCodes.of(ratings)
    mean, edges = centred_ratings(codes.encode(ratings))
    if mean is None:
        raise InsufficientDataError("there are no ratings with stars")
    penalties = np.array([bias_penalty] + [factor_penalty] * rank)
    initial_factors = ", ".join(
        f"hash(business_id, {index}) / pow(2, 32)" for index in range(rank)
    )
    businesses = codes.encode(
        codes.ids["business_id"].withColumn(
            "vector", F.expr(f"array(0D, {initial_factors})")
        )
    )
    hot_ids = dict(
        zip(
            PAIR_KEYS, find_hot_keys_per_table([edges.select(key) for key in PAIR_KEYS])
        )
    )
    num_partitions = estimate_min_partitions(edges)

    def update_factors(df: DataFrame, key: str) -> DataFrame:
        return _solve_factors(
            repartition_with_salt(df, key, hot_ids[key], num_partitions), key, penalties
        )

    with (
        pinned_for_joins(edges, "user_id") as join_users,
        pinned_for_joins(edges, "business_id") as join_businesses,
        Workspace() as workspace,
    ):
        for _ in range(sweeps):
            users = workspace.materialize(
                update_factors(join_businesses(businesses), "user_id")
            )
            businesses = workspace.materialize(
                update_factors(join_users(users), "business_id")
            )
        decoded = (
            materialize(codes.decode(vectors, key, {}))
            for vectors, key in zip((users, businesses), PAIR_KEYS)
        )
        return Factors(mean, *decoded)


def _solve_factors(edges: DataFrame, key: str, penalties: np.ndarray) -> DataFrame:
    """Solve the normal equations for the `vector` of each `key`, given the other side's vector on every edge."""
    dim = len(penalties)
    inputs = ["1D", *(f"vector[{index}]" for index in range(1, dim))]
    upper = np.triu_indices(dim)
    sums = [f"sum((excess - n * vector[0]) * {value})" for value in inputs]
    sums += [
        f"sum(n * {inputs[row]} * {inputs[column]})" for row, column in zip(*upper)
    ]

    @F.pandas_udf("array<double>")
    def solve(equations: pd.DataFrame) -> pd.Series:
        rhs, gram_entries = np.hsplit(equations.to_numpy(float), [dim])
        matrices = np.zeros((len(equations), dim, dim))
        matrices[:, upper[0], upper[1]] = matrices[:, upper[1], upper[0]] = gram_entries
        return pd.Series(
            list(np.linalg.solve(matrices + np.diag(penalties), rhs[..., None])[..., 0])
        )

    equations = edges.groupBy(key).agg(
        F.expr(f"struct({', '.join(sums)}) AS equations")
    )
    return equations.select(key, solve("equations").alias("vector"))

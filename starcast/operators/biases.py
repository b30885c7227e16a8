"""A baseline model of user and business biases, fitted on ratings only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.codes import IdCodes
from starcast.operators.datasets import find_hot_ids, look_up
from starcast.operators.features import labelled
from starcast.operators.skew import pinned_for_joins
from starcast.schema import LABEL, PAIR_KEYS
from starcast.session import truncate_lineage, materialize

MAX_STEPS = 500


@dataclass(frozen=True)
class Biases:
    """Models a rating as `mean + user_bias + business_bias`."""

    mean: float | None
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return one prediction per distinct pair. Ids without ratings have a bias of 0."""
        joined = look_up(
            pairs.select(*PAIR_KEYS).distinct(),
            self.users,
            self.businesses,
            "left",
            find_hot_ids(pairs),
        )
        prediction = (
            F.lit(self.mean).cast("double")
            + F.col("user_bias")
            + F.col("business_bias")
        )
        return joined.fillna(0).select(*PAIR_KEYS, prediction.alias("prediction"))


def centred_ratings(ratings: DataFrame) -> tuple[float | None, DataFrame]:
    """Return the global mean, and each pair's rating count `n` and sum of mean-centred ratings `excess`."""
    sums = materialize(
        labelled(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("total"))
    )
    mean = sums.selectExpr("sum(total) / sum(n)").first()[0]
    return mean, sums.select(
        *PAIR_KEYS, "n", (F.col("total") - F.col("n") * (mean or 0.0)).alias("excess")
    )


def fit_biases(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7
) -> Biases:
    """Fit the biases by minimising the squared error plus an L2 term weighted by `penalty`.

    Given the business biases, each user bias has a closed form. Substituting it leaves a linear system
    in the business biases alone. The full system is diagonally dominant by a margin of `penalty`,
    so the error in any bias is at most the largest residual divided by `penalty`.
    Iteration stops when this bound is below `tolerance`.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    codes = IdCodes.of(ratings)
    mean, edges = centred_ratings(codes.encode(ratings))
    weight_expr = f"(sum(n) + {float(penalty)}D)"
    with pinned_for_joins(edges, "user_id") as join_users, pinned_for_joins(
        edges, "business_id"
    ) as join_businesses:

        def solve_user_biases(df: DataFrame, residual_expr: str) -> DataFrame:
            return df.groupBy("user_id").agg(
                F.expr(f"sum({residual_expr}) / {weight_expr} AS user_bias")
            )

        def apply_coupling(vector: DataFrame) -> DataFrame:
            user_biases = solve_user_biases(join_businesses(vector), "-n * probe")
            return join_users(user_biases).selectExpr(
                "business_id", "n * user_bias AS coupling"
            )

        initial = join_users(solve_user_biases(edges, "excess")).groupBy("business_id")
        initial = initial.agg(
            F.expr(f"{weight_expr} AS diagonal"),
            F.expr("sum(excess - n * user_bias) AS residual"),
        )
        businesses = _conjugate_gradients(initial, apply_coupling, tolerance * penalty)
        users = solve_user_biases(
            join_businesses(businesses), "excess - n * business_bias"
        )
        decoded = (
            materialize(codes.decode(biases, key, {}))
            for biases, key in zip((users, businesses), PAIR_KEYS)
        )
        return Biases(mean, *decoded)


def _conjugate_gradients(
    initial: DataFrame,
    apply_coupling: Callable[[DataFrame], DataFrame],
    max_residual: float,
) -> DataFrame:
    """Solve (diagonal + coupling) x = residual, storing all vectors as columns of one DataFrame.

    `apply_coupling` returns the terms of the matrix product with `probe` (the preconditioned residual),
    excluding `diagonal * probe`. This is the Chronopoulos and Gear (1989) variant, which needs one
    reduction per iteration because it tracks `image`, the product of the matrix and the search `direction`.
    """
    state = initial.selectExpr(
        "*", "0D AS business_bias", "0D AS direction", "0D AS image"
    )
    alpha, previous_gamma = 1.0, float("inf")
    for _ in range(MAX_STEPS):
        state = state.withColumn("probe", F.expr("residual / diagonal"))
        terms = state.unionByName(
            apply_coupling(state.select("business_id", "probe")),
            allowMissingColumns=True,
        )
        state = truncate_lineage(
            terms.groupBy("business_id").agg(
                *(F.sum(name).alias(name) for name in terms.columns[1:])
            )
        )
        agg_exprs = (
            "sum(residual * probe)",
            "sum((residual + coupling) * probe)",
            "max(abs(residual))",
        )
        gamma, delta, residual_norm = state.selectExpr(*agg_exprs).first()
        if not residual_norm or residual_norm <= max_residual:
            return state.select("business_id", "business_bias")

        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = F.col("probe") + beta * F.col("direction")
        matvec = F.col("residual") + F.col("coupling") + beta * F.col("image")
        state = state.select(
            "business_id",
            "diagonal",
            (F.col("residual") - alpha * matvec).alias("residual"),
            (F.col("business_bias") + alpha * direction).alias("business_bias"),
            direction.alias("direction"),
            matvec.alias("image"),
        )
    raise ArithmeticError(f"the biases did not converge in {MAX_STEPS} steps")

"""Test collaborative filtering by checking matrix factorization accuracy on held-out ratings."""

import numpy as np
import pytest
from starcast.operators.factors import fit_factors
from starcast.session import create_local_df
from starcast.sources.tables import TABLE_SCHEMAS

USABLE_RATINGS_SQL = (
    "SELECT user_id, business_id, stars FROM ratings WHERE isfinite(stars)"
)
DISTINCT_PAIRS_SQL = "SELECT DISTINCT user_id, business_id FROM pairs"
CO_RATING_COUNT_SQL = f"""
SELECT sum(n * (n - 1) / 2) FROM (SELECT count(DISTINCT business_id) AS n FROM ({USABLE_RATINGS_SQL}) GROUP BY user_id)
"""


def test_latent_factors_learn_interactions_that_biases_cannot(spark, as_if_large):
    ratings = [
        (f"u{user}", f"b{business}", 5.0 if user % 2 == business % 2 else 1.0)
        for user in range(60)
        for business in range(60)
    ]
    held_out = ratings[::7]
    model = fit_factors(
        create_local_df(spark, set(ratings) - set(held_out), TABLE_SCHEMAS["pairs"])
    )
    predictions_df = model.predict(
        create_local_df(spark, held_out, TABLE_SCHEMAS["pairs"])
    )
    assert (
        max(
            abs(row.prediction - rating[2])
            for row, rating in zip(sorted(predictions_df.collect()), sorted(held_out))
        )
        < 0.5
    )

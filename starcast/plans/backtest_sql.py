"""DuckDB reference SQL for testing the monthly backtest's row counts and baseline predictors."""

from starcast.plans.features_sql import (
    BUSINESS_PROFILE_SQL,
    PRIOR_STAR_AVERAGES_SQL,
    USER_FEATURES_SQL,
)

BACKTEST_BASELINES_SQL = f"""
WITH dated AS (
    SELECT date_trunc('month', rated_at)::DATE AS month_start, stars, user_prior_stars, business_prior_stars
    FROM ({PRIOR_STAR_AVERAGES_SQL})
    JOIN ({USER_FEATURES_SQL}) USING (user_id)
    JOIN ({BUSINESS_PROFILE_SQL}) USING (business_id)
),
fitted AS (
    SELECT *, count(*) OVER earlier AS training_rows, avg(stars) OVER earlier AS mean
    FROM dated
    WINDOW earlier AS (ORDER BY month_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month_start, training_rows, count(*) AS n, sqrt(avg(pow(stars - mean, 2))) AS baseline_rmse,
       sqrt(avg(pow(stars - (coalesce(user_prior_stars, mean) + coalesce(business_prior_stars, mean)) / 2, 2)))
           AS midpoint_rmse
FROM fitted
WHERE training_rows > 0
GROUP BY ALL
"""

"""DuckDB reference SQL for testing the evaluations that do not require a trained model."""

from starcast.plans.features_sql import HELD_OUT_SET_SQL, TRAINING_SET_SQL

BASELINE_RMSE_SQL = f"""
WITH predictions AS (
    SELECT stars, (SELECT avg(stars) FROM ({TRAINING_SET_SQL})) AS global_mean, avg_stars_user AS user_average,
           stars_biz AS business_stars, (avg_stars_user + stars_biz) / 2 AS midpoint
    FROM ({HELD_OUT_SET_SQL})
)
SELECT predictor, count(*) AS n, avg(pow(stars - prediction, 2)) AS mse, sqrt(mse) AS rmse
FROM (UNPIVOT predictions ON COLUMNS(* EXCLUDE stars) INTO NAME predictor VALUE prediction)
GROUP BY predictor
"""

ERROR_HISTOGRAM_SQL = f"""
WITH errors AS (SELECT stars - stars_biz AS error FROM ({HELD_OUT_SET_SQL}))
SELECT bucket::INT AS bucket,
       (SELECT count(*) FROM errors WHERE least(floor(abs(error)), 4) = bucket) AS absolute_count,
       (SELECT count(*) FROM errors WHERE least(floor(error), 4) = bucket) AS signed_count
FROM range(5) buckets(bucket)
"""

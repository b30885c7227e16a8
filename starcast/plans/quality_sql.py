"""DuckDB reference queries used by the tests to verify the exact data quality reports."""

from starcast.plans.features_sql import (
    BUSINESS_FEATURES_SQL,
    BUSINESS_PROFILE_SQL,
    SCORING_SET_SQL,
    TRAINING_SET_SQL,
    USER_FEATURES_SQL,
)

_UNPIVOT_TEMPLATE = """
UNPIVOT (SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (user_id, business_id))::DOUBLE FROM ({}))
ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE v
"""
_UNPIVOTED_TRAINING_SQL = _UNPIVOT_TEMPLATE.format(TRAINING_SET_SQL)
_UNPIVOTED_SCORING_SQL = _UNPIVOT_TEMPLATE.format(SCORING_SET_SQL)

JOIN_COVERAGE_SQL = f"""
WITH known AS (
    SELECT source,
           user_id IN (SELECT user_id FROM ({USER_FEATURES_SQL})) AS user_known,
           business_id IN (SELECT business_id FROM ({BUSINESS_PROFILE_SQL})) AS business_known
    FROM (SELECT 'ratings' AS source, user_id, business_id FROM ratings WHERE isfinite(stars)
          UNION ALL SELECT 'pairs', user_id, business_id FROM pairs)
), cases(source, user_known, business_known, output_rows) AS (
    VALUES ('ratings', true, true, (SELECT count(*) FROM ({TRAINING_SET_SQL}))),
           ('ratings', true, false, 0), ('ratings', false, true, 0), ('ratings', false, false, 0),
           ('pairs', true, true, (SELECT count(*) FROM ({SCORING_SET_SQL}))),
           ('pairs', true, false, 0), ('pairs', false, true, 0), ('pairs', false, false, 0)
)
SELECT source, user_known, business_known, count(known.source) AS input_rows, output_rows
FROM cases LEFT JOIN known USING (source, user_known, business_known)
GROUP BY ALL
"""

REPEATED_KEY_AUDIT_SQL = """
WITH repeated AS (
    SELECT source, entity_id, count(*) AS copies
    FROM (SELECT 'user_profiles' AS source, user_id AS entity_id FROM user_profiles
          UNION ALL SELECT 'businesses', business_id FROM businesses
          UNION ALL SELECT 'checkins', business_id FROM checkins)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT *, (SELECT count(*) FROM ratings WHERE user_id = entity_id) AS rating_rows,
          (SELECT count(*) FROM pairs WHERE user_id = entity_id) AS pair_rows
FROM repeated WHERE source = 'user_profiles'
UNION ALL
SELECT *, (SELECT count(*) FROM ratings WHERE business_id = entity_id),
          (SELECT count(*) FROM pairs WHERE business_id = entity_id)
FROM repeated WHERE source <> 'user_profiles'
"""

SUPPLIED_AVERAGE_AUDIT_SQL = f"""
WITH supplied(kind, entity_id, supplied_stars, supplied_count) AS (
    SELECT 'user', user_id, avg_stars_user, num_reviews_user FROM ({USER_FEATURES_SQL})
    UNION ALL SELECT 'business', business_id, stars_biz, num_reviews_biz FROM ({BUSINESS_FEATURES_SQL})
), observed(kind, entity_id, n, observed_stars) AS (
    SELECT 'user', user_id, count(*), avg(stars) FROM ratings WHERE isfinite(stars) GROUP BY user_id
    UNION ALL
    SELECT 'business', business_id, count(*), avg(stars) FROM ratings WHERE isfinite(stars) GROUP BY business_id
)
SELECT supplied.*, coalesce(n, 0) AS observed_count, observed_stars,
       CASE WHEN supplied_count > 0 THEN coalesce(n, 0) / supplied_count END AS observed_share
FROM supplied LEFT JOIN observed USING (kind, entity_id)
"""

FEATURE_SUMMARY_SQL = f"""
SELECT feature, count(*) AS n, count(*) FILTER (v = 0) AS zeros, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, median(v) AS median_value, stddev_pop(v) AS std_value
FROM ({_UNPIVOTED_TRAINING_SQL}) GROUP BY feature
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS MATERIALIZED ({_UNPIVOTED_TRAINING_SQL})
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL
            WHEN abs(corr(a.v, b.v)) <= 1e-9 THEN 0 ELSE corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY 1, 2
"""

FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT feature, v, 1 AS training, 0 AS scoring FROM ({_UNPIVOTED_TRAINING_SQL}) WHERE feature <> 'stars'
    UNION ALL SELECT feature, v, 0, 1 FROM ({_UNPIVOTED_SCORING_SQL})
), gaps AS (
    SELECT *, sum(training) OVER up_to / sum(training) OVER whole
              - sum(scoring) OVER up_to / sum(scoring) OVER whole AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, avg(v) FILTER (training = 1) AS training_mean, avg(v) FILTER (scoring = 1) AS scoring_mean,
       max(abs(gap)) AS max_gap
FROM gaps GROUP BY feature
"""

STARS_BY_BUSINESS_TRAIT_SQL = f"""
WITH traits AS (
    SELECT stars, pricing_biz::VARCHAR AS price, is_open::VARCHAR AS open,
           CASE 1 WHEN is_quiet THEN 'quiet' WHEN is_average THEN 'average' WHEN is_loud THEN 'loud'
                  WHEN is_very_loud THEN 'very_loud' ELSE 'none' END AS noise,
           CASE 1 WHEN is_casual THEN 'casual' WHEN is_dressy THEN 'dressy' WHEN is_formal THEN 'formal'
                  ELSE 'none' END AS attire
    FROM ({TRAINING_SET_SQL})
)
SELECT trait, trait_value, count(*) AS n, avg(stars) AS mean_stars
FROM (UNPIVOT traits ON price, open, noise, attire INTO NAME trait VALUE trait_value)
GROUP BY ALL
"""

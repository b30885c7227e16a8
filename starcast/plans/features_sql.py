"""DuckDB reference SQL for testing the feature queries.

Each statement reads the stored tables as views of the same name.
"""

from starcast.schema import FEATURES, PROFILE_FEATURES, USER_FEATURES

USER_FEATURES_SQL = """
SELECT user_id, average_stars AS avg_stars_user, review_count AS num_reviews_user, useful AS num_useful_user,
       fans AS num_fans_user, funny AS num_funny_user, cool AS num_cool_user,
       date_diff('second', TRY_CAST(member_since AS DATE)::TIMESTAMP, TIMESTAMP '2019-01-01 12:00:00') / 86400
           AS days_since_joining
FROM user_profiles
WHERE isfinite(average_stars)
  AND review_count IS NOT NULL AND useful IS NOT NULL AND fans IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
  AND regexp_full_match(member_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND TRY_CAST(member_since AS DATE) >= DATE '0001-01-01'
"""

_DECODED_BUSINESSES_SQL = """
SELECT business_id, stars, review_count, is_open, categories,
       CASE WHEN json_type(TRY_CAST(attributes AS JSON)) = 'OBJECT' THEN attributes ELSE '{}' END::JSON AS document,
       CASE WHEN json_type(TRY_CAST(categories AS JSON)) = 'ARRAY'
            THEN json_array_length(TRY_CAST(categories AS JSON)) END AS listed
FROM businesses
"""

_FLATTENED_ATTRIBUTES_SQL = f"""
WITH RECURSIVE entries(document, path, value) AS (
    SELECT DISTINCT document, NULL::VARCHAR, document FROM ({_DECODED_BUSINESSES_SQL})
    UNION ALL
    SELECT entries.document, concat_ws('/', entries.path, child.key), child.value
    FROM entries, json_each(entries.value) child
    WHERE json_type(entries.value) = 'OBJECT'
)
SELECT document, path, coalesce(value::VARCHAR = '"True"', false) AS is_true,
       coalesce(json_type(value), 'NULL') = 'NULL' AS is_null
FROM entries
WHERE json_type(value) IS DISTINCT FROM 'OBJECT'
"""

BUSINESS_FEATURES_SQL = f"""
SELECT business_id, stars AS stars_biz, review_count AS num_reviews_biz,
       coalesce(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') THEN TRY_CAST(price AS INT) END, 2) AS pricing_biz,
       is_open,
       (noise = 'quiet')::INT AS is_quiet, (noise = 'average')::INT AS is_average,
       (noise = 'loud')::INT AS is_loud, (noise = 'very_loud')::INT AS is_very_loud,
       len(json_keys(document))::INT AS num_attributes,
       coalesce(true_leaves, 0)::INT AS num_true_attributes,
       coalesce(listed, length(categories), 0)::INT AS num_categories,
       (attire = 'casual')::INT AS is_casual, (attire = 'dressy')::INT AS is_dressy,
       (attire = 'formal')::INT AS is_formal
FROM (SELECT *, document ->> 'RestaurantsPriceRange2' AS price,
             coalesce(document ->> 'NoiseLevel', '') AS noise,
             coalesce(document ->> 'RestaurantsAttire', '') AS attire
      FROM ({_DECODED_BUSINESSES_SQL}))
LEFT JOIN (SELECT document, count_if(is_true) AS true_leaves FROM ({_FLATTENED_ATTRIBUTES_SQL}) GROUP BY 1) USING (document)
WHERE isfinite(stars) AND review_count IS NOT NULL AND is_open IS NOT NULL
"""

CHECKIN_TOTALS_SQL = """
SELECT business_id, coalesce(list_sum(map_values(time)), 0)::BIGINT AS num_checkin
FROM checkins
WHERE list_count(map_values(time)) = cardinality(time)
"""

PHOTO_COUNTS_SQL = (
    "SELECT business_id, count(*) AS num_photos FROM photos GROUP BY business_id"
)

BUSINESS_PROFILE_SQL = f"""
SELECT b.*, coalesce(num_checkin, 0) AS num_checkin, coalesce(num_photos, 0) AS num_photos
FROM ({BUSINESS_FEATURES_SQL}) b
LEFT JOIN ({CHECKIN_TOTALS_SQL}) USING (business_id)
LEFT JOIN ({PHOTO_COUNTS_SQL}) USING (business_id)
"""

USER_MEANS_SQL = f"SELECT count(*) AS user_rows, avg(COLUMNS(* EXCLUDE user_id)) FROM ({USER_FEATURES_SQL})"

BUSINESS_MEANS_SQL = f"""
SELECT count(*) AS business_rows,
       avg(COLUMNS(['stars_biz', 'num_reviews_biz', 'num_attributes', 'num_true_attributes', 'num_categories']))
FROM ({BUSINESS_FEATURES_SQL})
"""

ATTIRE_ORDINAL_SQL = f"""
SELECT business_id,
       CASE document ->> 'RestaurantsAttire' WHEN 'casual' THEN 1 WHEN 'dressy' THEN 2 WHEN 'formal' THEN 3 ELSE 0 END
           AS attire_level
FROM ({_DECODED_BUSINESSES_SQL})
"""

CATEGORY_COUNTS_SQL = f"""
SELECT business_id, coalesce(listed, length(categories), 0)::INT AS num_categories,
       coalesce(listed, len([name FOR name IN string_split(categories, ',') IF replace(name, ' ', '') <> '']), 0)::INT
           AS num_names
FROM ({_DECODED_BUSINESSES_SQL})
"""

ATTRIBUTE_INVENTORY_SQL = f"""
SELECT path, count(*) AS leaves, count(*) FILTER (is_true) AS true_leaves, count(*) FILTER (is_null) AS null_leaves
FROM ({_DECODED_BUSINESSES_SQL}) JOIN ({_FLATTENED_ATTRIBUTES_SQL}) USING (document)
GROUP BY path
"""

_JOIN_FEATURES_SQL = f"JOIN ({USER_FEATURES_SQL}) USING (user_id) JOIN ({BUSINESS_PROFILE_SQL}) USING (business_id)"
_FEATURE_LIST = ", ".join(FEATURES)

DATED_TRAINING_SET_SQL = f"""
SELECT user_id, business_id, rated_at, stars, {_FEATURE_LIST} FROM ratings {_JOIN_FEATURES_SQL} WHERE isfinite(stars)
"""

TRAINING_SET_SQL = f"SELECT * EXCLUDE rated_at FROM ({DATED_TRAINING_SET_SQL})"

HELD_OUT_SET_SQL = f"""
SELECT user_id, business_id, stars, {_FEATURE_LIST} FROM pairs {_JOIN_FEATURES_SQL} WHERE isfinite(stars)
"""

SCORING_SET_SQL = (
    f"SELECT user_id, business_id, {_FEATURE_LIST} FROM pairs {_JOIN_FEATURES_SQL}"
)

_IMPUTATION_DEFAULTS = {
    **dict.fromkeys(PROFILE_FEATURES, "0"),
    "pricing_biz": "2",
    **{name: f"(SELECT {name} FROM user_means)" for name in USER_FEATURES},
    **{
        name: f"(SELECT {name} FROM business_means)"
        for name in (
            "stars_biz",
            "num_reviews_biz",
            "num_attributes",
            "num_true_attributes",
            "num_categories",
        )
    },
}

SCORING_SET_IMPUTED_SQL = f"""
WITH user_means AS ({USER_MEANS_SQL}), business_means AS ({BUSINESS_MEANS_SQL})
SELECT p.user_id, p.business_id, u.user_id IS NOT NULL AS user_known, b.business_id IS NOT NULL AS business_known,
       {", ".join(f"coalesce({name}, {_IMPUTATION_DEFAULTS[name]})::DOUBLE AS {name}" for name in FEATURES)}
FROM pairs p
LEFT JOIN ({USER_FEATURES_SQL}) u ON p.user_id = u.user_id
LEFT JOIN ({BUSINESS_PROFILE_SQL}) b ON p.business_id = b.business_id
"""

PRIOR_STAR_AVERAGES_SQL = """
SELECT user_id, business_id, rated_at, stars,
       count(*) OVER by_user AS user_prior_count, avg(stars) OVER by_user AS user_prior_stars,
       count(*) OVER by_business AS business_prior_count, avg(stars) OVER by_business AS business_prior_stars
FROM ratings
WHERE isfinite(stars) AND rated_at IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_business AS (PARTITION BY business_id ORDER BY rated_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

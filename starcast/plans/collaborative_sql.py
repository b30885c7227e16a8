"""DuckDB reference SQL, without pruning, for testing similarity and item-based collaborative filtering."""

_MEAN_RATINGS_SQL = "SELECT user_id, business_id, avg(stars) AS rating FROM ratings WHERE isfinite(stars) GROUP BY ALL"

BUSINESS_SIMILARITY_SQL = f"""
WITH rated AS ({_MEAN_RATINGS_SQL})
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS common_raters,
       CASE WHEN abs(corr(a.rating, b.rating)) <= 1e-9 THEN 0
            ELSE greatest(-1, least(1, corr(a.rating, b.rating))) END AS similarity
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING count(*) >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
"""

COSINE_NEIGHBOURS_SQL = f"""
WITH unit AS (
    SELECT *, rating / nullif(sqrt(sum(rating * rating) OVER (PARTITION BY business_id)), 0) AS weight FROM ({_MEAN_RATINGS_SQL})
)
SELECT a.business_id AS business_a, b.business_id AS business_b, sum(a.weight * b.weight) AS similarity
FROM unit a JOIN unit b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING similarity >= 0.2 - 1e-9
"""

ITEM_CF_PREDICTIONS_SQL = f"""
WITH history AS ({_MEAN_RATINGS_SQL}),
one_way AS (SELECT * FROM ({BUSINESS_SIMILARITY_SQL}) WHERE similarity > 0),
links(business_id, neighbour, similarity) AS (
    SELECT business_a, business_b, similarity FROM one_way
    UNION ALL SELECT business_b, business_a, similarity FROM one_way
),
wanted AS (SELECT DISTINCT user_id, business_id FROM pairs),
weighted AS (
    SELECT wanted.*, count(*) AS neighbours, sum(similarity * rating) / sum(similarity) AS weighted_mean
    FROM wanted
    JOIN history ON history.user_id = wanted.user_id
    JOIN links ON links.business_id = wanted.business_id AND links.neighbour = history.business_id
    GROUP BY ALL
)
SELECT user_id, business_id, coalesce(neighbours, 0) AS neighbours,
       coalesce(weighted_mean, user_mean, (SELECT avg(rating) FROM history)) AS prediction
FROM wanted
LEFT JOIN weighted USING (user_id, business_id)
LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM history GROUP BY user_id) USING (user_id)
"""

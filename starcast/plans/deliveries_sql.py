"""DuckDB reference SQL for testing input line validation and incremental merges."""

from starcast.plans.features_sql import (
    BUSINESS_PROFILE_SQL,
    HELD_OUT_SET_SQL,
    SCORING_SET_SQL,
    TRAINING_SET_SQL,
    USER_FEATURES_SQL,
)


def _parse_decimal_sql(expr: str) -> str:
    is_decimal = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def _parse_integer_sql(name: str, data_type: str = "BIGINT") -> str:
    expr = f"record ->> '{name}'"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def _json_field_sql(name: str, *json_types: str) -> str:
    return f"CASE WHEN json_type(record, '{name}') IN {list(json_types)} THEN record ->> '{name}' END"


def _parse_csv_sql(file_name: str, num_fields: int) -> str:
    return f"""
    SELECT line_id, file_name, parts[1] AS user_id, parts[2] AS business_id, {_parse_decimal_sql("trim(parts[3], ' ')")} AS stars,
           CASE WHEN contains(line, 'business_id') THEN 'header' WHEN len(parts) < {num_fields} THEN 'malformed'
                WHEN {num_fields} = 3 AND stars IS NULL THEN 'bad_field' END AS reason
    FROM (SELECT *, string_split(line, ',') AS parts FROM input_lines WHERE file_name = '{file_name}')
    """


def _parse_json_sql(file_name: str, **required: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN {" OR ".join(f"{name} IS NULL" for name in required)} THEN 'bad_field' END AS reason
    FROM (SELECT line_id, file_name, record, {", ".join(f"{value} AS {name}" for name, value in required.items())}
          FROM (SELECT *, TRY_CAST(line AS JSON) AS record FROM input_lines WHERE file_name = '{file_name}'))
    """


# Each query parses one file's lines into typed fields, with a rejection `reason` that is null for valid lines.
RATING_LINES_SQL = _parse_csv_sql("train.csv", 3)
PAIR_LINES_SQL = _parse_csv_sql("pairs.csv", 2)
USER_LINES_SQL = _parse_json_sql(
    "user.json",
    user_id=_json_field_sql("user_id", "VARCHAR"),
    average_stars=_parse_decimal_sql("record ->> 'average_stars'"),
    **{
        name: _parse_integer_sql(name)
        for name in ("review_count", "useful", "fans", "funny", "cool")
    },
    member_since="""CASE WHEN regexp_full_match(record ->> 'member_since', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                          AND TRY_CAST(record ->> 'member_since' AS DATE) >= DATE '0001-01-01'
                         THEN record ->> 'member_since' END""",
)
BUSINESS_LINES_SQL = _parse_json_sql(
    "business.json",
    business_id=_json_field_sql("business_id", "VARCHAR"),
    stars=_parse_decimal_sql("record ->> 'stars'"),
    review_count=_parse_integer_sql("review_count"),
    is_open=_parse_integer_sql("is_open", "INT"),
)
CHECKIN_LINES_SQL = _parse_json_sql(
    "checkin.json",
    business_id=_json_field_sql("business_id", "VARCHAR"),
    time="""CASE WHEN json_type(record, 'time') = 'OBJECT'
                  AND list_has_all(['BIGINT', 'UBIGINT'], json_type(record, '$.time.*'))
                 THEN TRY_CAST(json_extract(record, 'time') AS MAP(VARCHAR, BIGINT)) END""",
)
PHOTO_LINES_SQL = _parse_json_sql(
    "photo.json", business_id=_json_field_sql("business_id", "VARCHAR")
)

REJECTED_LINES_SQL = " UNION ALL ".join(
    f"SELECT line_id, file_name, reason FROM ({lines}) WHERE reason IS NOT NULL"
    for lines in (
        RATING_LINES_SQL,
        PAIR_LINES_SQL,
        USER_LINES_SQL,
        BUSINESS_LINES_SQL,
        CHECKIN_LINES_SQL,
        PHOTO_LINES_SQL,
    )
)

# The valid lines of each file in the stored table's schema, plus `line_id`.
DELIVERED_USERS_SQL = f"SELECT * EXCLUDE (file_name, record, reason) FROM ({USER_LINES_SQL}) WHERE reason IS NULL"
DELIVERED_BUSINESSES_SQL = f"""
SELECT * EXCLUDE (file_name, record, reason), {_json_field_sql("attributes", "OBJECT")} AS attributes,
       {_json_field_sql("categories", "VARCHAR", "ARRAY")} AS categories
FROM ({BUSINESS_LINES_SQL}) WHERE reason IS NULL
"""
DELIVERED_CHECKINS_SQL = (
    f"SELECT line_id, business_id, time FROM ({CHECKIN_LINES_SQL}) WHERE reason IS NULL"
)
DELIVERED_PHOTOS_SQL = (
    f"SELECT business_id FROM ({PHOTO_LINES_SQL}) WHERE reason IS NULL"
)


def _upsert_sql(table: str, updates_sql: str, key: str) -> str:
    return f"""
    SELECT * FROM (SELECT * FROM {table} UNION ALL BY NAME {updates_sql})
    QUALIFY line_id IS NOT DISTINCT FROM max(line_id) OVER (PARTITION BY {key})
    """


def _with_upserted_tables(query: str) -> str:
    return f"""
    WITH new_users AS ({_upsert_sql("user_profiles", DELIVERED_USERS_SQL, "user_id")}),
         new_businesses AS ({_upsert_sql("businesses", DELIVERED_BUSINESSES_SQL, "business_id")}),
         new_checkins AS ({_upsert_sql("checkins", DELIVERED_CHECKINS_SQL, "business_id")}),
         new_photos AS (SELECT business_id FROM photos UNION ALL {DELIVERED_PHOTOS_SQL})
    SELECT * FROM (
        WITH user_profiles AS (FROM new_users), businesses AS (FROM new_businesses),
             checkins AS (FROM new_checkins), photos AS (FROM new_photos)
        SELECT * FROM ({query})
    )
    """


UPSERTED_USER_FEATURES_SQL = f"""
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM ({DELIVERED_USERS_SQL})) THEN 'kept'
               WHEN user_id IN (SELECT user_id FROM ({USER_FEATURES_SQL})) THEN 'replaced'
               ELSE 'inserted' END AS origin
FROM ({_with_upserted_tables(USER_FEATURES_SQL)})
"""

REFRESHED_BUSINESS_PROFILE_SQL = _with_upserted_tables(BUSINESS_PROFILE_SQL)

STALE_PAIRS_SQL = f"""
WITH old_rows AS ({SCORING_SET_SQL}), new_rows AS ({_with_upserted_tables(SCORING_SET_SQL)}),
     differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows))
SELECT DISTINCT user_id, business_id, CASE WHEN old_rows.user_id IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM differing
JOIN new_rows USING (user_id, business_id)
LEFT JOIN old_rows USING (user_id, business_id)
"""

_ALL_RATINGS_SQL = f"""
SELECT * FROM ratings UNION ALL SELECT user_id, business_id, stars, NULL FROM ({RATING_LINES_SQL}) WHERE reason IS NULL
"""

RETRAINING_BASELINES_SQL = f"""
WITH all_ratings AS ({_ALL_RATINGS_SQL}),
     candidate AS (WITH ratings AS (FROM all_ratings) FROM ({_with_upserted_tables(TRAINING_SET_SQL)})),
     unseen AS (FROM ({_with_upserted_tables(HELD_OUT_SET_SQL)}) ANTI JOIN candidate USING (user_id, business_id)),
     fits(model, training_rows, mean) AS (
         SELECT 'current', count(*), avg(stars) FROM ({TRAINING_SET_SQL})
         UNION ALL SELECT 'candidate', count(*), avg(stars) FROM candidate
     )
SELECT model, training_rows, count(stars) AS n, sqrt(avg(pow(stars - mean, 2))) AS baseline_rmse
FROM fits LEFT JOIN unseen ON true
GROUP BY ALL
"""

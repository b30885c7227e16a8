"""Test features on hand-written rows and compare generated attributes with a Python reference.

Malformed inputs are synthetic.
"""

import json
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from starcast.errors import InvalidInputError
from starcast.operators import features
from starcast.plans import features as plans
from starcast.plans.common import AS_OF
from starcast.schema import FEATURES, PROFILE_FEATURES, USER_FEATURES
from starcast.session import create_local_df
from starcast.sources.tables import TABLE_SCHEMAS, decode_businesses
from tests.helpers import assert_rows_equal, session_conf
from tests.samples import INFINITY, NAN, USERS


def businesses(spark, attributes=(), categories=()):
    raw_fields = [(text, None) for text in attributes] + [
        (None, text) for text in categories
    ]
    rows = [
        (f"{index:03}", None, 4.0, 1, 1, *fields)
        for index, fields in enumerate(raw_fields)
    ]
    return decode_businesses(create_local_df(spark, rows, TABLE_SCHEMAS["businesses"]))


def column(df, name):
    return [row[name] for row in sorted(df.collect())]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_account_age_is_fractional_and_ignores_time_zone(spark, tiny, zone):
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert column(plans.user_features(spark, tiny), "days_since_joining") == [
            365.5,
            184.5,
            1037.5,
        ]
        earlier_df = plans.user_features(spark, tiny, as_of=datetime(2018, 6, 30, 6))
        assert column(earlier_df, "days_since_joining")[1] == -0.75


def test_invalid_rows_are_dropped_or_raise_in_strict_mode(spark):
    user = USERS[0]
    bad_users = [("u", stars, *user[2:]) for stars in (None, NAN, INFINITY, -INFINITY)]
    bad_users += [(*user[:6], None, user[7])] + [
        (*user[:7], date) for date in (None, "2015-02-29", "2018-01-01\n")
    ]
    bad_businesses = [
        ("b", None, *numbers, None, None)
        for numbers in [(NAN, 1, 1), (4.0, None, 1), (4.0, 1, None)]
    ]
    cases = [
        (
            "user_profiles",
            bad_users,
            lambda df, strict: features.user_features(df, AS_OF, strict),
        ),
        (
            "businesses",
            bad_businesses,
            lambda df, strict: features.business_features(
                decode_businesses(df), strict
            ),
        ),
        (
            "checkins",
            [("b", None), ("b", {"Mon-9": 1, "Fri-20": None})],
            features.checkin_totals,
        ),
        ("pairs", [("u", "b", None), ("u", "b", NAN)], features.labelled),
    ]
    for table, rows, transform in cases:
        assert transform(
            create_local_df(spark, rows, TABLE_SCHEMAS[table]), False
        ).isEmpty()
        for row in rows:
            with pytest.raises(InvalidInputError):
                transform(create_local_df(spark, [row], TABLE_SCHEMAS[table]), True)


def test_business_profile(spark, tiny):
    assert_rows_equal(
        plans.business_profile(spark, tiny),
        [
            ("b1", 4.5, 100, 3, 1, 1, 0, 0, 0, 5, 1, 11, 0, 1, 0, 7, 2),
            ("b2", 2.0, 4, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ("b3", 3.5, 30, 2, 1, 0, 0, 0, 1, 5, 2, 3, 0, 0, 1, 0, 0),
            ("b4", 3.0, 6, 2, 1, 0, 0, 0, 0, 4, 0, 0, 1, 0, 0, 0, 1),
            ("b5", 4.0, 8, 1, 1, 0, 1, 0, 0, 2, 0, 3, 0, 0, 0, 0, 0),
            ("b6", 1.0, 2, 2, 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    assert column(plans.attire_ordinal(spark, tiny), "attire_level") == [
        2,
        0,
        3,
        1,
        0,
        0,
    ]


def test_price_parses_as_integer_or_defaults_to_two(spark):
    invalid_prices = ["3.0", "3e0", '"3.0"', '" 3"', "2147483648", "true", "null"]
    prices = {"3": 3, '"4"': 4, "-7": -7, **dict.fromkeys(invalid_prices, 2)}
    df = businesses(
        spark, [f'{{"RestaurantsPriceRange2":{price}}}' for price in prices]
    )
    assert column(features.business_features(df), "pricing_biz") == list(
        prices.values()
    )


def test_non_object_attributes_are_treated_as_empty(spark):
    texts = [
        None,
        "",
        "None",
        '{"a":"True"',
        '{"a":"True"}x',
        '[{"a":"True"}]',
        '"True"',
        "{'a':'True'}",
    ]
    df = features.business_features(businesses(spark, texts))
    assert_rows_equal(
        df.select("num_attributes", "num_true_attributes", "pricing_biz"),
        [(0, 0, 2)] * len(texts),
    )


def test_true_attributes_are_counted_at_any_depth(spark):
    nested_json = '{"here":"True","inner":' * 60 + "{}" + "}" * 60
    assert column(
        features.business_features(businesses(spark, [nested_json])),
        "num_true_attributes",
    ) == [60]


def test_categories_are_counted_by_length_and_by_name(spark):
    counts = {"Inns, Gyms,": (11, 2), ", ,\t": (4, 1), "\U0001f35c,a,a": (5, 3)}
    counts |= {' ["a", "", 1]': (3, 3), '["a"': (4, 1)}
    df = businesses(spark, categories=counts)
    assert [row[1:] for row in sorted(features.category_counts(df).collect())] == list(
        counts.values()
    )
    by_name_df = features.business_features(df, count_category_names=True)
    assert column(by_name_df, "num_categories") == [
        name_count for _, name_count in counts.values()
    ]


def leaves(document, prefix=()):
    for key, value in document.items():
        yield from (
            leaves(value, (*prefix, key))
            if isinstance(value, dict)
            else [("/".join((*prefix, key)), value)]
        )


keys = st.sampled_from(["a", "A", "", "a/b", "a.b", "True", '":{', "\u00e9"])
values = st.recursive(
    st.sampled_from(["True", "true", "True ", '{"a":"True"}', True, None, 1]),
    lambda children: st.dictionaries(keys, children, max_size=4)
    | st.lists(children, max_size=2),
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    documents=st.lists(
        st.dictionaries(keys, values, max_size=5), min_size=25, max_size=40
    )
)
def test_attribute_counts_and_inventory_match_python_reference(spark, documents):
    df = businesses(spark, map(json.dumps, documents))
    counts_df = features.business_features(df).select(
        "business_id", "num_attributes", "num_true_attributes"
    )
    expected = [
        (len(document), sum(value == "True" for _, value in leaves(document)))
        for document in documents
    ]
    assert [row[1:] for row in sorted(counts_df.collect())] == expected

    entries = [leaf for document in documents for leaf in leaves(document)]
    counts = Counter(path for path, _ in entries)
    inventory = [
        (path, n, entries.count((path, "True")), entries.count((path, None)))
        for path, n in counts.items()
    ]
    assert_rows_equal(features.attribute_inventory(df), inventory)


def test_training_set_keeps_duplicates_and_drops_unknown_ids(spark, tiny):
    training_df = plans.training_set(spark, tiny)
    assert training_df.columns == ["user_id", "business_id", "stars", *FEATURES]
    expected = [
        ("u1", "b1", 5.0),
        ("u1", "b2", 2.0),
        ("u2", "b3", 4.0),
        ("u2", "b3", 4.0),
    ]
    assert_rows_equal(training_df.select(training_df.columns[:3]), expected)


def test_imputes_means_for_unknown_users_and_businesses(spark, tiny):
    rows = {row[:4]: row for row in plans.scoring_set_imputed(spark, tiny).collect()}
    new_user = rows["u9", "b1", False, True]
    new_business = rows["u1", "b9", True, False]
    assert [new_user[name] for name in USER_FEATURES] == pytest.approx(
        [3, 11, 2, 1, 2, 3, 1587.5 / 3]
    )
    expected = [3, 25, 2, 0, 0, 0, 0, 0, 17 / 6, 0.5, 17 / 6, 0, 0, 0, 0, 0]
    assert [new_business[name] for name in PROFILE_FEATURES] == pytest.approx(expected)
    matched_rows = [
        row[:2] + row[4:]
        for row in rows.values()
        if row.user_known and row.business_known
    ]
    assert_rows_equal(matched_rows, plans.scoring_set(spark, tiny).collect())


def test_checkin_total_raises_on_int64_overflow(spark):
    def sum_checkins(*counts):
        checkins_df = create_local_df(
            spark, [("b", dict(zip("abc", counts)))], TABLE_SCHEMAS["checkins"]
        )
        return features.checkin_totals(checkins_df).first().num_checkin

    assert sum_checkins(2**63 - 1, 5, -7) == 2**63 - 3
    with pytest.raises(SparkRuntimeException, match="check-ins of b"):
        sum_checkins(2**63 - 1, 1)

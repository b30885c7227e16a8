"""Sample data for the tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

USERS = [
    ("u1", 4.0, 10, 5, 1, 2, 3, "2018-01-01"),
    ("u2", 3.0, 20, 0, 0, 0, 0, "2018-7-1"),
    ("u3", 2.0, 3, 1, 2, 4, 6, "2016-02-29"),
]

_B1 = {
    "RestaurantsPriceRange2": "3",
    "NoiseLevel": "quiet",
    "RestaurantsAttire": "dressy",
    "WiFi": "True",
    "TV": "False",
}
_B3 = {
    "NoiseLevel": "very_loud",
    "RestaurantsAttire": "formal",
    "Parking": {"lot": "True", "deep": {"valet": "True"}},
    "Flag": True,
    "Tags": ["True", {"x": "True"}],
}
_B4 = {
    "NoiseLevel": "Loud",
    "RestaurantsAttire": "casual",
    "Parking": "{'lot': 'True'}",
    "Dogs": None,
}
BUSINESSES = [
    ("b1", "Eastby", 4.5, 100, 1, json.dumps(_B1), "Pizza, Bars"),
    ("b2", "Eastby", 2.0, 4, 0, None, None),
    ("b3", "Westby", 3.5, 30, 1, json.dumps(_B3), '["Cafe","Tea","Bakery"]'),
    ("b4", "Westby", 3.0, 6, 1, json.dumps(_B4), ""),
    (
        "b5",
        "Eastby",
        4.0,
        8,
        1,
        '{"NoiseLevel":"average","RestaurantsPriceRange2":1}',
        "Spa",
    ),
    ("b6", None, 1.0, 2, 0, '{"NoiseLevel":"loud"}', "[]"),
]

TINY_TABLES = {
    "user_profiles": USERS,
    "businesses": BUSINESSES,
    "checkins": [("b1", {"Mon-9": 2, "Fri-20": 5}), ("b3", {}), ("b9", {"Sun-1": 4})],
    "photos": [("b1",), ("b1",), ("b4",), ("b9",)],
    "ratings": [
        ("u1", "b1", 5.0, None),
        ("u1", "b2", 2.0, None),
        ("u2", "b3", 4.0, None),
        ("u2", "b3", 4.0, None),
        ("u9", "b1", 3.0, None),
        ("u1", "b9", 1.0, None),
        ("u3", "b5", NAN, None),
    ],
    "pairs": [
        ("u3", "b1", None),
        ("u2", "b4", 5.0),
        ("u9", "b1", None),
        ("u1", "b9", 2.0),
    ],
}


def user_line(user_id: object = "u1", **overrides: object) -> str:
    defaults = {
        "average_stars": 4.0,
        "review_count": 10,
        "useful": 5,
        "fans": 1,
        "funny": 2,
        "cool": 3,
    }
    return json.dumps(
        {"user_id": user_id, **defaults, "member_since": "2018-01-01", **overrides}
    )


def business_line(business_id: object = "b1", **overrides: object) -> str:
    return json.dumps(
        {
            "business_id": business_id,
            "stars": 4.5,
            "review_count": 100,
            "is_open": 1,
            **overrides,
        }
    )


def checkin_line(business_id: object, time: object) -> str:
    return json.dumps({"business_id": business_id, "time": time})


def photo_line(business_id: object) -> str:
    return json.dumps({"business_id": business_id})


def delivery(lines_by_file: dict[str, list[str]]) -> list[tuple[int, str, str]]:
    records = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return [(index, *record) for index, record in enumerate(records)]


def skewed_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    user_ids = [f"u{i}" for i in range(60)] + ["", " u1", "U1"]
    business_ids = [f"b{i}" for i in range(70)] + ["", "b1 ", "\uff21", "\U0001f35c"]
    stars = [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 8 + [0.0, -1.0, 9.0, None, NAN, INFINITY]

    def make_skewed_pair() -> tuple[str, str]:
        skew_case = rng.randrange(4)
        user_id = rng.choice(user_ids)
        business_id = rng.choice(business_ids)
        return ("u0" if skew_case == 0 else user_id), (
            "b0" if skew_case == 1 else business_id
        )

    def make_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.1
            else datetime(2018, 7, 1) + timedelta(hours=rng.randrange(200))
        )

    def make_user(user_id: str) -> tuple:
        member_since = rng.choice(
            ["2015-3-9", "2010-11-30", "2018-12-31", "2019-01-02"] * 4
            + ["2015-02-29", None]
        )
        return (
            user_id,
            round(rng.uniform(1, 5), 2),
            *(rng.randrange(40) for _ in range(5)),
            member_since,
        )

    def make_business(business_id: str) -> tuple:
        city = rng.choice(["Eastby"] * 5 + ["Westby", "Westby", "eastby", None])
        numeric_fields = rng.choice(stars), rng.randrange(99), rng.randrange(2)
        return (business_id, city, *numeric_fields, *rng.choice(BUSINESSES)[5:])

    def make_checkin_counts() -> dict | None:
        counts_by_slot = {"Mon-9": rng.randrange(9), "Fri-20": rng.randrange(9)}
        return rng.choice([counts_by_slot] * 6 + [{}, None, {"Sun-1": None}])

    def make_lines(make_line, ids: list[str], count: int) -> list[str]:
        return (
            [make_line(rng.choice(ids)) for _ in range(count)]
            + [make_line(ids[3])] * 12
            + ["", "[]", make_line(ids[0])[:-1]]
        )

    duplicate_ratings = [("u2", "b2", 4.0, None)] * 500
    duplicate_pairs = [("u2", "b3", 2.0)] * 150
    return {
        "user_profiles": [
            make_user(user_id) for user_id in user_ids[:55] + ["", "u3"] + ["u4"] * 20
        ],
        "businesses": [
            make_business(business_id)
            for business_id in business_ids[:64] + business_ids[70:] + ["b5"] * 20
        ],
        "checkins": [
            (business_id, make_checkin_counts())
            for business_id in business_ids[:45] + business_ids[62:] + ["b6"] * 25
        ],
        "photos": [(make_skewed_pair()[1],) for _ in range(150)],
        "ratings": [
            (*make_skewed_pair(), rng.choice(stars), make_timestamp())
            for _ in range(1000)
        ]
        + duplicate_ratings,
        "pairs": [(*make_skewed_pair(), rng.choice(stars)) for _ in range(300)]
        + duplicate_pairs
        + [("x", "y", 3.0)],
        "input_lines": delivery(
            {
                "train.csv": [
                    "user_id,business_id,stars",
                    "u1,b1,4",
                    "u1,b1",
                    "u1,b1,many",
                ],
                "user.json": make_lines(
                    lambda key: user_line(key, fans=rng.randrange(3)), user_ids, 30
                ),
                "business.json": make_lines(
                    lambda key: business_line(key, stars=rng.randrange(6)),
                    business_ids,
                    30,
                ),
                "checkin.json": make_lines(
                    lambda key: checkin_line(key, make_checkin_counts()),
                    business_ids,
                    20,
                ),
                "photo.json": make_lines(photo_line, business_ids, 20),
                "notes.txt": ["not an input"],
            }
        ),
    }

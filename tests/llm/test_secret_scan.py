"""Test secret scanning against a brute-force reference that runs every rule on every text. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.secret_scan import DEFAULT_RULES, SecretRule, scan_secrets
from starcast.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, documents

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'𝄞é token = "{HEX}" and PassWD:\'made.up/value\' Api_Key"  =  made-up-1 apikey=short',
    "token=token = madeupvalue, secret:\nnot-on-this-line, toKen=1234567, toKen=12345678",
    f"AKIAMADEUP00000 AKIAMADEUP000000 akiamadeup000000 {HEX[1:]} {HEX.upper()} x{HEX}{HEX}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- db://user:madeup@host.example/",
    f"ghp_{'Madeup' * 6} xoxb-made-up-00000 eyJmadeup00.eyJmadeup00.madeup00",
    "x" * 65_533 + " AKIAMADEUP000000",
    f"{VERY_LONG_TEXT} secret=madeupvalue",
    f"é {HEX} " * 20_000,
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + i, text, None, None) for i, text in enumerate(TEXTS)),
    *((doc_id, TEXTS[0], None, None) for doc_id in (None, 13, 100)),
]


def find_secrets_brute_force(text, rules=DEFAULT_RULES):
    spans = [
        (rule.kind, *match.span(rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.A)
        if len(
            match[rule.group if rule.measured_group is None else rule.measured_group]
        )
        >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def as_tuples(secrets_df):
    return [
        (row[0], [tuple(span) for span in row.secrets]) for row in secrets_df.collect()
    ]


def matches_query(query, text):
    term_matches = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_finds_all_secrets_with_code_point_offsets(spark, capsys):
    expected = [(row[0], find_secrets_brute_force(row[1])) for row in ROWS]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    secrets_df = scan_secrets(documents(spark, ROWS))
    assert_rows_equal(as_tuples(secrets_df), expected)
    secrets_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = [
        '𝄞 Token = "12345678"',
        "password=1234567 secret:abcdefgh",
        f"apikey={HEX}",
    ]
    secrets_df = scan_secrets(
        documents(
            spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
        )
    )
    expected = [
        [("assign", 2, 19)],
        [("assign", 17, 32)],
        [("assign", 0, 39), ("hex", 7, 39)],
    ]
    assert_rows_equal(as_tuples(secrets_df), enumerate(expected))


def test_full_index_supports_custom_rules_and_selects_candidates(spark):
    texts = ["PIN-1234 and 987654", "pin 1234", "clé-77", "nothing"]
    docs_df = documents(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    rules = [
        SecretRule("pin", r"(?i)(?:pin|clé)-(\d+)", group=1),
        SecretRule("digits", r"\d{6}"),
    ]
    index_df = build_index(docs_df)
    assert_rows_equal(
        index_df,
        {
            (text.lower()[i : i + 3], doc_id)
            for doc_id, text in enumerate(texts)
            for i in range(len(text) - 2)
        },
    )
    assert_rows_equal(
        search_index(index_df, {"pin": build_trigram_query(rules[0].pattern)}),
        [(0, "pin"), (2, "pin")],
    )
    secrets_df = scan_secrets(docs_df, rules, index_df.filter("id != 0"))
    assert_rows_equal(
        as_tuples(secrets_df),
        [(0, [("digits", 13, 19)]), (1, []), (2, [("pin", 4, 6)]), (3, [])],
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api pik ike key pi_ i_k _ke"),
        ("abc.*(def|gh)", "abc"),
        ("x[ab]y", "xay xby"),
        ("(ab){2,}", "aba bab"),
        ("abc(?!def)", "abc"),
    ],
)
def test_query_contains_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams == set(trigrams.split())


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "(abc)?", "abc|d", "a[^b]c", "[a[b]]cd", r"\p{L}+", "(?iu)key"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_hex_is_only_default_rule_requiring_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "ca", "[ab]", "[^a]", "[a-c]", "."]),
    lambda subpatterns: st.one_of(
        st.lists(subpatterns, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, subpatterns, subpatterns),
        st.builds(
            "(?:{}){}".format,
            subpatterns,
            st.sampled_from(["?", "{2}", "{4}", "{0,2}", "{1,3}", "{2,3}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data(), PATTERNS)
def test_regex_match_always_satisfies_trigram_query(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBx"))
    assert matches_query(build_trigram_query(pattern), text.lower())

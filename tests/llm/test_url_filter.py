"""Test URL rules against brute-force matching, and block propagation to aliases. All sites are fictional."""

import re

import pytest

from starcast.llm import url_rules
from starcast.llm.corpus import URL_RULES
from starcast.llm.page_links import link_targets
from starcast.llm.url_filter import classify_pages
from starcast.llm.url_rules import UrlRule
from starcast.session import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.samples import VERY_LONG_TEXT, with_conflicting_columns

URLS = [
    *(
        f"https://{host}{path}"
        for host in (
            "A.Example.NET",
            "example.net",
            "badexample.net",
            "net",
            "internet",
            "x.org",
        )
        for path in ("", "/", "/en", "/en/1?q=/de/", "/EN/", "/fr/#x", "?a=/en/")
    ),
    *(
        "http://www.example.com/de/x",
        "http://example.com:80/de/",
        "http://É.net/",
        "a://b.net/://c.org/fr/",
        "://.net/",
    ),
    *(
        "example.net/",
        "",
        None,
        "http://a.net/line\nbreak",
        f"http://a.net/{VERY_LONG_TEXT}",
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def classify_url_brute_force(url, rules=URL_RULES):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == "allow"),
        default=None,
    )
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def canonical(target):
    return f'<link rel="canonical" href="{target}">'


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "joined"])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, limit):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_RULES", limit)
    rules = [*URL_RULES, UrlRule("block", "org", "/fr/"), UrlRule("block", "internet")]
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(URLS)),
        (None, URLS[1], ""),
        *[(7, URLS[1], "")] * 2,
    ]
    expected = [
        (page_id, *classify_url_brute_force(url, rules), None)
        for page_id, url, _ in rows
    ]
    assert_rows_equal(classify_pages(pages(spark, rows), rules), expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://spam.net/x"
    allowed_url = "http://example.org/fr/1"
    cases = [
        (
            "block",
            "http://a.example/1",
            VERY_LONG_TEXT + canonical("HTTP://Spam.NET/x#top"),
        ),
        (
            "block",
            "http://A.example/2#part",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='1'\">",
        ),
        ("block", "http://a.example/2", None),
        ("block", "http://hop0.example", ""),
        ("block", "http://b.net/", canonical("//b.example/")),
        ("block", "http://b.example/", None),
        ("allow", "http://a.example/2?page=2", None),
        (
            "allow",
            "http://c.example/",
            f"<!-- {canonical(blocked_url)} --><script>{canonical(blocked_url)}</script><a href={blocked_url}>",
        ),
        ("allow", None, canonical(blocked_url)),
        ("allow", "no scheme", canonical(blocked_url)),
        ("allow", allowed_url, canonical("http://other.net/")),
        ("allow", "http://d.example/", canonical(allowed_url)),
        ("block", "http://other.net/", canonical("http://other.net/")),
        *(
            ("block", f"http://farm.example/{n}", canonical(blocked_url))
            for n in range(300)
        ),
    ]
    hops = [
        (f"http://hop{n}.example/", f"http://hop{n + 1}.example/") for n in range(40)
    ]
    redirects_df = create_local_df(
        spark,
        [*hops, ("http://hop40.example/", blocked_url), (None, blocked_url)],
        "a string, b string",
    )
    rows = sorted(
        classify_pages(
            pages(spark, [(n, *case[1:]) for n, case in enumerate(cases)]),
            URL_RULES,
            redirects_df,
        ).collect()
    )
    assert [row.verdict for row in rows] == [case[0] for case in cases]
    assert [row.blocked_alias for row in rows[:7]] == [blocked_url] * 4 + [
        None,
        "http://b.net/",
        None,
    ]


def test_empty_rule_list_allows_all_pages(spark):
    classified_df = classify_pages(
        pages(spark, [(1, "http://a.net/", canonical("/b"))]), []
    )
    assert_rows_equal(classified_df, [(1, "a.net", "/", None, "allow", None)])


@pytest.mark.parametrize(
    ("tags", "targets"),
    [
        (
            '<base href="/shop/"><link href=" ../a?x=1&amp;y=2 " rel="alternate Canonical">',
            ["http://s.example/a?x=1&y=2"],
        ),
        (
            '<meta http-equiv="refresh" content="30"><meta name="refresh" content="0;url=/a">',
            [],
        ),
        (
            canonical("mailto:someone")
            + canonical("http://[broken")
            + canonical("")
            + "<link rel=canonical href>",
            [],
        ),
    ],
)
def test_link_resolution_matches_browser_behavior(tags, targets):
    assert link_targets("http://s.example/deep/page", tags) == targets


def test_rejects_invalid_rules():
    for verdict, host in (("deny", "net"), ("block", ""), ("block", "NET")):
        with pytest.raises(ValueError):
            UrlRule(verdict, host)

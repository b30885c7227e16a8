"""Detect credentials in text using only DataFrame operations.

Each rule's regex is compiled into a trigram index query, and the regex runs only on the candidate
documents that query returns. Rules with no required trigram fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import text_or_empty
from starcast.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from starcast.operators.sieve import BloomFilter


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    The reported span is capture group `group`, which must end where the match ends; use a lookahead for
    trailing context. A match whose `measured_group` is shorter than `min_length` is dropped but still
    consumes its text. `measured_group` defaults to the reported group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    measured_group: int | None = None


# Assignments to sensitive keywords, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        measured_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and `secrets`, an array of `kind, start, end` sorted by start, then rule order.

    Matches are leftmost and non-overlapping within a rule. Offsets are zero-based code point positions,
    and `end` is exclusive. `index` may be a precomputed `build_index` result for these documents; by
    default, an index is built for the trigrams the rules require.

    Null and empty texts have no secrets. Rows with null or duplicate ids share postings, but each is
    verified against its own text. Other columns are ignored, and empty input produces empty output.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of its own kind")
    df = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_index(
                df, set().union(*(query.trigrams for query in queries.values())), "id"
            )
        candidate_filter = BloomFilter.of(
            search_index(index, queries), F.col("id"), F.col("query")
        ).stored()
        df = candidate_filter.attach(df, F.col("id"))

    rule_spans = []
    for rank, rule in enumerate(rules):
        is_candidate = (
            BloomFilter.passes(F.col("id"), F.lit(rule.kind))
            if rule.kind in queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate & F.col("text").rlike(rule.pattern),
                _find_match_spans(rule, rank),
            ).otherwise(F.array())
        )
    secrets = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select(F.col("id").alias(id_col), secrets.alias("secrets"))


def _find_match_spans(rule: SecretRule, rank: int) -> Column:
    """Compute match spans from cumulative match and gap lengths, since Spark does not return match offsets."""

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    end_deltas = F.zip_with(
        F.split("text", rule.pattern),
        group_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    spans = F.zip_with(
        _prefix_sums(end_deltas),
        group_lengths(rule.group),
        lambda end, length: F.struct(
            (end - length).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
    if rule.measured_group is None:
        return F.filter(
            spans, lambda span: span["end"] - span["start"] >= rule.min_length
        )
    lengths = group_lengths(rule.measured_group)
    return F.array_compact(
        F.zip_with(
            spans, lengths, lambda span, length: F.when(length >= rule.min_length, span)
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would be quadratic in the match count."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)

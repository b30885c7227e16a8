"""Parses URLs and matches them against allow and block rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.joins import salted_join
from starcast.llm.text import ascii_lower
from starcast.session import materialize, create_local_df

ALLOW, BLOCK = "allow", "block"

# Larger rule lists use a shuffle join instead of a broadcast join.
MAX_BROADCAST_RULES = 200_000

_HOST_RULES_SCHEMA = "suffix string, rules array<struct<length: int, allows: boolean, rule: string, verdict: string, path: string>>"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host.encode() != self.host.encode().lower()
        ):
            raise ValueError(
                f"a rule allows or blocks a host in lower case, unlike {self}"
            )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if missing."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if missing."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of the `url` column, and the matching `rule` and `verdict` (null if unmatched).

    The longest matching rule takes precedence, with ties resolved in favour of allow rules. Runs one
    join per distinct host depth (number of domain labels), regardless of the number of rules.
    """
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for rule in set(rules):
        name = rule.host + rule.path
        entry = (len(name), rule.verdict == ALLOW, name, rule.verdict, rule.path)
        rules_by_depth[rule.host.count(".") + 1][rule.host].append(entry)

    df = urls.withColumns(
        {
            "host": url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "best": F.lit(None),
        }
    )
    for depth, rules_by_host in sorted(rules_by_depth.items()) or [(1, {})]:
        rules_df = create_local_df(
            urls.sparkSession, rules_by_host.items(), _HOST_RULES_SCHEMA
        )
        best_match = F.col("best").cast(rules_df.schema["rules"].dataType.elementType)
        df = df.withColumns(
            {"suffix": F.substring_index("host", ".", -depth), "best": best_match}
        )
        if len(rules) <= MAX_BROADCAST_RULES:
            df = df.join(F.broadcast(rules_df), "suffix", "left")
        else:
            df = salted_join(materialize(df), materialize(rules_df), "suffix", "left")
        matching_rules = F.filter(
            "rules", lambda rule: F.col("path").startswith(rule["path"])
        )
        df = df.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        ).drop("suffix", "rules")
    return df.select(*urls.columns, "host", "path", "best.rule", "best.verdict")

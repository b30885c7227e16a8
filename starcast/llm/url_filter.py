"""Filters pages by URL, propagating blocks to aliases of the same page.

Redirects and canonical links connect URLs into groups of aliases. A rule matching the page's own URL
always takes precedence. Otherwise, the page is blocked if any alias is blocked and none is explicitly
allowed. Aliases are considered whether or not they were crawled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.components import connected_components
from starcast.llm.joins import salted_join
from starcast.llm.page_links import extract_alias_links, extract_link_tags
from starcast.llm.text import ascii_lower
from starcast.llm.url_rules import ALLOW, BLOCK, UrlRule, apply_rules
from starcast.session import materialize


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, `host`, `path`, directly matching `rule` (or null), `verdict` and `blocked_alias`.

    For a page blocked only through an alias, `blocked_alias` is the lexicographically smallest blocked
    URL in its group. `redirects` has two URL columns, such as HTTP redirects recorded by a crawler;
    canonical links and refresh redirects are extracted from the HTML.

    A URL that is null or lacks `://` has an empty host and path and no aliases, and is allowed. Null or
    empty HTML yields no links. Rows are classified by URL alone, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    url = F.col(url_col).cast("string")
    html = F.col(html_col).cast("string")
    parsed = materialize(
        pages.select(
            F.col(id_col).alias("id"),
            url.alias("url"),
            extract_link_tags(html).alias("tags"),
        )
    )
    links = (
        extract_alias_links(parsed)
        if redirects is None
        else extract_alias_links(parsed).union(redirects)
    )
    aliases = connected_components(
        links.select(_normalize_url(F.col("url")), _normalize_url(F.col("target")))
    )
    nodes = parsed.select("id", "url", _normalize_url(F.col("url")).alias("node"))
    classified = apply_rules(
        salted_join(
            nodes, materialize(_find_blocked_aliases(aliases, rules)), "node", "left"
        ),
        rules,
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    verdict_cols = (
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )
    return classified.select(F.col("id").alias(id_col), "host", "path", *verdict_cols)


def _find_blocked_aliases(aliases: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `node, blocked_alias` for nodes in components with a blocked URL and no explicitly allowed URL."""
    matched = apply_rules(aliases.withColumnRenamed("node", "url"), rules).filter(
        F.col("rule").isNotNull()
    )
    components = matched.groupBy("component").agg(
        F.bool_and(F.col("verdict") == BLOCK).alias("blocked"),
        F.min("url").alias("blocked_alias"),
    )
    return salted_join(aliases, components.filter("blocked"), "component").select(
        "node", "blocked_alias"
    )


def _normalize_url(url: Column) -> Column:
    """Lowercase the scheme and host, default the path to `/` and drop the fragment. Return null without `://`."""
    origin, path_and_query = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    return F.when(
        url.contains("://"), F.concat(ascii_lower(origin), F.lit("/"), path_and_query)
    )

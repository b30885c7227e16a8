"""Extract meta refresh redirects and canonical links from HTML pages."""

from __future__ import annotations

import re
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import distribute_library

# Comments, scripts and styles are matched only to skip them. Group 1 captures a tag that may declare a link.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"|((?:base\s|link\s(?=[^<>]*canonical)|meta\s(?=[^<>]*refresh))[^<>]*>))"
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?(?:'([^']*)|"([^"]*)|(.*))""", re.I | re.S
)


def extract_link_tags(html: Column) -> Column:
    """Concatenate a page's base, canonical link and meta refresh tags. Return an empty string if there are none."""
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_LINK_TAG_PATTERN)), "")
    return F.coalesce(
        F.array_join(F.transform(tags, lambda tag: F.concat(F.lit("<"), tag)), ""),
        F.lit(""),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return `url, target` pairs from the `url` and `tags` columns. Only pages with link tags reach the Python UDF."""

    def resolve(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(link_targets, urls.to_pylist(), tags.to_pylist()), pa.list_(pa.string())
        )

    distribute_library()
    targets = F.arrow_udf(resolve, "array<string>")(
        F.make_valid_utf8("url"), F.make_valid_utf8("tags")
    )
    pages_with_tags = pages.filter(F.col("url").isNotNull() & (F.col("tags") != ""))
    return pages_with_tags.select("url", F.explode(targets).alias("target"))


def link_targets(url: str, tags: str) -> list[str]:
    """Resolve the canonical and meta refresh targets in `tags` to absolute HTTP(S) URLs, skipping malformed ones."""
    parser = _LinkParser()
    parser.feed(tags)
    targets = []
    for reference in filter(None, map(str.strip, parser.references)):
        with suppress(ValueError):
            target = urlsplit(urljoin(urljoin(url, parser.base), reference))
            if target.scheme in ("http", "https") and target.netloc:
                targets.append(target.geturl())
    return targets


class _LinkParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.base, self.references = "", []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "").strip()
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.references.append(attributes.get("href", ""))
        elif (
            tag == "meta"
            and attributes.get("http-equiv", "").strip().lower() == "refresh"
        ):
            if match := _REFRESH_TARGET_PATTERN.match(attributes.get("content", "")):
                self.references.append(match[match.lastindex])

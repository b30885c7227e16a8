"""A trigram inverted index and the Boolean queries used to prefilter regular expression searches.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are ASCII-lowercased
in both the index and the queries, so one index supports patterns with and without `(?i)`.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import ascii_lower, text_or_empty

# Subpatterns that can match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 8

# Chunks of 65,536 characters plus a two-character overlap, to bound array sizes for long texts.
_CHUNK_PATTERN = r"(?s)(?=(.{3,65538})).{1,65536}"

# Patterns are executed in Java but analysed in Python. The two engines differ on nested and intersected
# character classes, on these escapes and on the Unicode and comment flags.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[vu0-9]|\(\?[a-zA-Z-]*[uxU]", re.DOTALL
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether the array column `doc_trigrams` satisfies the query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, t)
                if isinstance(t, str)
                else t.holds(doc_trigrams)
            )
            for t in self.terms
        ]
        return reduce(
            lambda a, b: a & b if self.needs_all else a | b,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching `pattern`, or MATCH_ALL if no trigram is guaranteed."""
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build `trigram, id` postings from each document's full text. Long texts may produce duplicate postings.

    If the queries are known in advance, pass `trigrams` to index only those. An index persisted for
    future queries must include all trigrams.
    """
    trigram_pattern = (
        "..." if trigrams is None else _build_trie_pattern(sorted(trigrams))
    )
    chunks = F.regexp_extract_all(text_or_empty(text_col), F.lit(_CHUNK_PATTERN))
    chunk_trigrams = F.array_distinct(
        F.regexp_extract_all("stretch", F.lit(f"(?is)(?=({trigram_pattern}))"))
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.explode(chunks).alias("stretch"))
        .select("id", F.explode(chunk_trigrams).alias("trigram"))
        .select(ascii_lower(F.col("trigram")).alias("trigram"), "id")
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return an `id, query` row for each named query and each id whose postings satisfy it.

    The relevant postings are grouped by id, so all intersections and unions take a single shuffle.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    candidates = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("id")
        .agg(F.collect_set("trigram").alias("present"))
    )
    matches = [
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    ]
    return candidates.select("id", F.explode(F.array(*matches)).alias("query")).filter(
        F.col("query").isNotNull()
    )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that tests each common prefix once."""
    if words == [""]:
        return ""
    branches = groupby(words, key=lambda word: word[0])
    alternatives = [
        rf"\x{{{ord(char):x}}}{_build_trie_pattern([word[1:] for word in group])}"
        for char, group in branches
    ]
    return f"(?:{'|'.join(alternatives)})" if alternatives else "(?!)"


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a sequence can match if there are few, otherwise a query that all matches satisfy."""
    required, exact = [], {""}
    for part in (part for item in items for part in _analyse_item(*item)):
        if isinstance(part, TrigramQuery):
            required, exact = [*required, _as_query(exact), part], {""}
        elif len(exact) * len(part) > _MAX_EXACT_STRINGS:
            required, exact = [*required, _as_query(exact)], part
        else:
            exact = {prefix + suffix for prefix in exact for suffix in part}
    return _all_of([*required, _as_query(exact)]) if required else exact


def _analyse_item(opcode: int, value: object) -> list[set[str] | TrigramQuery]:
    """Convert one parsed regex item into a sequence of exact string sets and queries."""
    match opcode, value:
        case syntax.LITERAL, code:
            return [{chr(code).translate(_LOWER)}]
        case syntax.RANGE, (low, high) if high - low < _MAX_EXACT_STRINGS:
            return [{chr(code).translate(_LOWER) for code in range(low, high + 1)}]
        case syntax.IN, members:
            return [_analyse_alternation([member] for member in members)]
        case syntax.BRANCH, (_, alternatives):
            return [_analyse_alternation(alternatives)]
        case (syntax.SUBPATTERN, (*_, items)) | (syntax.ATOMIC_GROUP, items):
            return [_analyse_sequence(items)]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            items,
        ):
            if (min_count, max_count) == (0, 1):
                return [_analyse_alternation([[], items])]
            required = [_analyse_sequence(items)] * min(min_count, 3)
            return (
                required
                if max_count == len(required)
                else [*required, MATCH_ALL, *required]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return []
    return [MATCH_ALL]


def _analyse_alternation(
    alternatives: Iterable[Iterable[tuple]],
) -> set[str] | TrigramQuery:
    parts = [_analyse_sequence(alternative) for alternative in alternatives]
    if (
        all(isinstance(part, set) for part in parts)
        and len(exact := set().union(*parts)) <= _MAX_EXACT_STRINGS
    ):
        return exact
    return _any_of(map(_as_query, parts))


def _as_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    trigrams = (
        frozenset(word[start : start + 3] for start in range(len(word) - 2))
        for word in part
    )
    return _any_of(TrigramQuery(True, terms) for terms in trigrams)


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)

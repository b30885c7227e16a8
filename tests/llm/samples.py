"""Sample documents for the corpus tests. All are synthetic, including the low-quality ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row payload document identity fingerprint component component_id keep_id kept digest length prefix size "
    "target taken position weight queue score lang_pred ids starts decoded secrets host path rule verdict rank "
    "vector norm shard file frame start y count _salt _marks _word _range"
).split()

VERY_LONG_TEXT = " ".join(f"Wört{i * i % 9973}" for i in range(130_000))


def generate_text(
    seed: int, num_words: int = 80, syllables: str = "ta re on li mu sen da ko"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def generate_sentence() -> str:
        return (
            " ".join(
                "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
                for _ in range(8)
            ).capitalize()
            + "."
        )

    return " ".join(generate_sentence() for _ in range(num_words // 8))


EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", ""),
    (5, "oNE", "en", "Web"),
    (6, "one  two", None, None),
    (
        7,
        "ÉCOLE Straße İ ΟΔΟΣ K 𝄞 漢字\u00a0x\u2028y\x00z ▁ <s> <|endoftext|> it's e\u0301",
        "fr",
        "wéb",
    ),
    (
        8,
        "école straße İ ΟΔΟΣ K 𝄞 漢字\u00a0x\u2028y\x00z ▁ <s> <|endoftext|> it's e\u0301",
        "fr",
        "\U0001f35c",
    ),
    (9, VERY_LONG_TEXT, "de", "books"),
    (10, VERY_LONG_TEXT[:-1] + "x", "de", "\uff21"),
    (None, generate_text(1), "en", "web"),
    (None, generate_text(2), "en", "web"),
    (None, None, None, None),
    (11, generate_text(1).upper(), "en", "news"),
    *[(12, generate_text(3), "en", "news")] * 3,
    (13, generate_text(4), "en", "news"),
    (13, generate_text(5), "en", "news"),
    (-(2**63), generate_text(6), "en", "web"),
    (2**63 - 1, generate_text(6), "en", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that operators must ignore and leave unchanged."""
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def with_extra_values(rows: Iterable[Sequence]) -> list[tuple]:
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {}

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}

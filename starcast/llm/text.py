"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with Python's `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return the text as valid UTF-8 bytes, treating null as empty and replacing malformed bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is much faster than `translate` and gives the same result for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")

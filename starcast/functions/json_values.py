"""Strict JSON parsing into variants, and extraction of typed values from them.

Spark's JSON reader is too permissive to validate a line: it skips blank lines, expands an array into
multiple rows and reads an unquoted 5 as the string "5". Variants preserve the original JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import parse_decimal, parse_integer

OBJECT, ARRAY = "{", "["


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, opening_char: str
) -> DataFrame:
    """Parse `text` into the variant column `output_col`, which is null unless it is exactly one JSON OBJECT or ARRAY.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel, which is the second element only if the text is one complete value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    df = df.withColumn("_wrapped", F.when(text.rlike(rf"^\s*\{opening_char}"), wrapped))
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "bigint") == sentinel
    return df.withColumn(
        output_col,
        F.when(is_single_value, F.try_variant_get("_wrapped", "$[0]", "variant")),
    ).drop("_wrapped")


def get_json_field(value: Column, name: str) -> Column:
    """Return the top-level field that exactly matches `name`, as a variant."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def as_variant_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for any other type."""
    return value.try_cast("map<string,variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strings(value: Column) -> Column:
    """Convert a JSON array to a string array, with null for non-string elements. Return null for non-arrays."""
    return F.transform(value.try_cast("array<variant>"), as_string)


def as_decimal(value: Column) -> Column:
    """Parse a quoted or unquoted number as a finite double."""
    return parse_decimal(value.try_cast("string"))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Parse a quoted or unquoted integer. An unquoted 3.0 casts to "3", so the variant type is also checked."""
    is_integer_or_string = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(
        is_integer_or_string, parse_integer(value.try_cast("string"), data_type)
    )


def as_counts(value: Column) -> Column:
    """Cast a JSON object to a map if all its values are unquoted 64-bit integers. Otherwise return null."""
    all_integers = F.forall(
        F.map_values(as_variant_map(value)),
        lambda count: F.schema_of_variant(count) == "BIGINT",
    )
    return F.when(all_integers, value.try_cast("map<string,bigint>"))

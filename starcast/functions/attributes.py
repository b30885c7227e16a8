"""Feature extraction from business attributes (a nullable variant object) and categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.json_values import as_variant_map, as_integer, get_json_field

# Attribute keys and their ordinal levels, spelled as in the source data and ordered lowest to highest.
PRICE_KEY = "RestaurantsPriceRange2"
NOISE_KEY = "NoiseLevel"
NOISE_LEVELS = ("quiet", "average", "loud", "very_loud")
ATTIRE_KEY = "RestaurantsAttire"
ATTIRE_LEVELS = ("casual", "dressy", "formal")
TRUE_TEXT = "True"
DEFAULT_PRICE = 2

_FLATTEN_STATE_SCHEMA = "struct<leaves:array<struct<key:string,value:variant>>,level:array<struct<key:string,value:variant>>>"

# Captures the next token outside a string in compact JSON: a square bracket, or a colon before TRUE_TEXT.
_NEXT_TOKEN_PATTERN = rf'\G(?:[^"\[\]:]++|:(?!"{TRUE_TEXT}")|"(?:[^"\\]++|\\.)*+")*+(.)'


def price_tier(attributes: Column) -> Column:
    return F.coalesce(
        as_integer(get_json_field(attributes, PRICE_KEY), "int"), F.lit(DEFAULT_PRICE)
    )


def encode_ordinal_attribute(
    attributes: Column, key: str, levels: Sequence[str]
) -> Column:
    """Return the 1-based position of the attribute's value in `levels`, or 0 if it is missing or unknown."""
    position = F.array_position(
        F.lit(list(levels)), get_json_field(attributes, key).try_cast("string")
    )
    return F.coalesce(position.cast("int"), F.lit(0))


def attribute_keys(attributes: Column) -> Column:
    """Return the top-level keys sorted by code point."""
    return F.sort_array(F.map_keys(as_variant_map(attributes)))


def attribute_count(attributes: Column) -> Column:
    return F.coalesce(F.array_size(F.map_keys(as_variant_map(attributes))), F.lit(0))


def attribute_leaves(attributes: Column) -> Column:
    """Flatten nested objects into (key, value) entries, joining nested keys with "/". Arrays are kept as values.

    Each aggregation step expands one level of nesting. The depth cannot exceed the number of opening
    braces in the JSON text, so that many steps flatten any depth in a single scan.
    """

    def get_children(entry: Column) -> Column:
        entries = F.map_entries(as_variant_map(entry["value"]))
        return F.transform(
            entries,
            lambda child: child.withField(
                "key", F.concat_ws("/", entry["key"], child["key"])
            ),
        )

    def flatten_level(state: Column, _: Column) -> Column:
        leaves = F.filter(
            state["level"], lambda entry: as_variant_map(entry["value"]).isNull()
        )
        next_level = F.flatten(
            F.array_compact(F.transform(state["level"], get_children))
        )
        return F.struct(
            F.concat(state["leaves"], leaves).alias("leaves"), next_level.alias("level")
        )

    steps = F.array_repeat(
        F.lit(0), F.regexp_count(attributes.cast("string"), F.lit("[{]"))
    )
    initial_state = F.struct(
        F.array().alias("leaves"),
        F.map_entries(as_variant_map(attributes)).alias("level"),
    )
    return F.aggregate(
        steps,
        initial_state.cast(_FLATTEN_STATE_SCHEMA),
        flatten_level,
        lambda state: state["leaves"],
    )


def is_true_text(value: Column) -> Column:
    """Check whether a variant is the string "True". The JSON boolean true casts to lowercase and does not match."""
    return value.try_cast("string").eqNullSafe(TRUE_TEXT)


def true_attribute_count(attributes: Column) -> Column:
    """Count "True" values in objects at any depth, excluding those inside arrays, in one scan of the JSON text."""

    def consume_token(state: Column, token: Column) -> Column:
        array_depth = state["open_arrays"] + F.when(token == "[", 1).when(
            token == "]", -1
        ).otherwise(0)
        true_count = state["found"] + ((token == ":") & (array_depth == 0)).cast("int")
        return F.struct(array_depth.alias("open_arrays"), true_count.alias("found"))

    tokens = F.regexp_extract_all(attributes.cast("string"), F.lit(_NEXT_TOKEN_PATTERN))
    return F.coalesce(
        F.aggregate(
            tokens, F.expr("struct(0 AS open_arrays, 0 AS found)"), consume_token
        )["found"],
        F.lit(0),
    )


def category_length(text: Column, names: Column) -> Column:
    """Return the raw length of the categories: elements for an array, or code points for a string."""
    return F.coalesce(F.array_size(names), F.length(text), F.lit(0))


def category_name_count(text: Column, names: Column) -> Column:
    """Count category names: elements for an array, or non-blank comma-separated values for a string."""
    return F.coalesce(
        F.array_size(names), F.regexp_count(text, F.lit("[^, ][^,]*")), F.lit(0)
    )

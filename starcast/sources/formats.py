"""Line parsing and validation for the six input file formats.

Files, streams and tables of raw lines share the same expressions, so validation is consistent
across all three.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import json_values as json
from starcast.functions.scalars import parse_date, parse_decimal
from starcast.schema import USER_COUNTS

GOOD = "good"
HEADER = "header"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"
INVALID_STATUSES = (MALFORMED, BAD_FIELD)

# Any CSV line containing this substring is treated as a header.
HEADER_MARKER = "business_id"
JOIN_DATE_FIELD = "member_since"


@dataclass(frozen=True)
class LineFormat(ABC):
    file_name: str

    @abstractmethod
    def _decode(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        """Return the lines with typed columns added, and the validation status expression."""

    def classify(self, lines: DataFrame) -> DataFrame:
        """Parse the `line` column, adding typed columns and a `verdict` column with the validation status."""
        parsed_df, status = self._decode(lines)
        fields = [
            name
            for name in parsed_df.columns
            if name not in (*lines.columns, "_record")
        ]
        # Use a generator to block predicate pushdown. A downstream filter on a plain column would be
        # pushed down to the scan, duplicating the parsing several times for each field it references.
        return parsed_df.select(
            *lines.columns,
            F.inline(F.array(F.struct(*fields, status.alias("verdict")))),
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return one typed row per valid line, preserving input columns other than `line`."""
        return (
            self.classify(lines)
            .filter(F.col("verdict") == GOOD)
            .drop("line", "verdict")
        )

    def lines_in(self, input_lines: DataFrame) -> DataFrame:
        """Filter a table of raw input lines to this format's file."""
        return input_lines.filter(F.col("file_name") == self.file_name)


@dataclass(frozen=True)
class CsvFormat(LineFormat):
    """`user_id,business_id,stars`, split at every comma. Quotes and spaces are part of an id."""

    needs_stars: bool

    def _decode(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        fields = {
            "user_id": F.get("_record", 0),
            "business_id": F.get("_record", 1),
            "stars": parse_decimal(F.trim(F.get("_record", 2))),
        }
        status = F.when(F.col("line").contains(HEADER_MARKER), HEADER)
        status = status.when(
            F.size("_record") < (3 if self.needs_stars else 2), MALFORMED
        )
        if self.needs_stars:
            status = status.when(F.isnull("stars"), BAD_FIELD)
        return lines.withColumn("_record", F.split("line", ",")).withColumns(
            fields
        ), status.otherwise(GOOD)


@dataclass(frozen=True)
class Field:
    """A JSON schema field with its parser and source key. The key defaults to the column name."""

    read: Callable[[Column], Column]
    required: bool = True
    key: str | None = None


@dataclass(frozen=True)
class JsonFormat(LineFormat):
    """One JSON object per line, parsed with an explicit schema. Undeclared fields are ignored."""

    schema: Mapping[str, Field]

    def with_texts(self, *names: str) -> JsonFormat:
        """Return a copy of this format with additional optional string fields."""
        return replace(
            self,
            schema={
                **self.schema,
                **dict.fromkeys(names, Field(json.as_string, required=False)),
            },
        )

    def _decode(self, lines: DataFrame) -> tuple[DataFrame, Column]:
        record = F.col("_record")
        fields = {
            name: field.read(json.get_json_field(record, field.key or name))
            for name, field in self.schema.items()
        }
        missing_required = reduce(
            operator.or_,
            (F.isnull(name) for name, field in self.schema.items() if field.required),
        )
        status = (
            F.when(record.isNull(), MALFORMED)
            .when(missing_required, BAD_FIELD)
            .otherwise(GOOD)
        )
        return (
            json.with_parsed_json(
                lines, "_record", F.col("line"), json.OBJECT
            ).withColumns(fields),
            status,
        )


def _as_date_text(value: Column) -> Column:
    text = json.as_string(value)
    return F.when(parse_date(text).isNotNull(), text)


def _as_object(value: Column) -> Column:
    return F.when(json.as_variant_map(value).isNotNull(), value)


def users_format(join_date_field: str = JOIN_DATE_FIELD) -> JsonFormat:
    """Build the user profile format, reading the join date from `join_date_field`."""
    count_fields = {name: Field(json.as_integer) for name in USER_COUNTS}
    schema = {
        "user_id": Field(json.as_string),
        "average_stars": Field(json.as_decimal),
        **count_fields,
    }
    return JsonFormat(
        "user.json",
        {**schema, "member_since": Field(_as_date_text, key=join_date_field)},
    )


RATINGS = CsvFormat("train.csv", needs_stars=True)
PAIRS = CsvFormat("pairs.csv", needs_stars=False)
USERS = users_format()
BUSINESSES = JsonFormat(
    "business.json",
    {
        "business_id": Field(json.as_string),
        "stars": Field(json.as_decimal),
        "review_count": Field(json.as_integer),
        "is_open": Field(partial(json.as_integer, data_type="int")),
        "attributes": Field(_as_object, required=False),
        "category_text": Field(json.as_string, required=False, key="categories"),
        "category_list": Field(json.as_strings, required=False, key="categories"),
    },
)
CHECKINS = JsonFormat(
    "checkin.json",
    {"business_id": Field(json.as_string), "time": Field(json.as_counts)},
)
PHOTOS = JsonFormat("photo.json", {"business_id": Field(json.as_string)})

ALL_FORMATS = (RATINGS, PAIRS, USERS, BUSINESSES, CHECKINS, PHOTOS)

"""Readers for the job's Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.json_values import ARRAY, OBJECT, as_strings, with_parsed_json
from starcast.session import repartition_small_input
from starcast.sources import storage

# Pointer file in a load's target directory that names the subdirectory containing the current tables.
CURRENT_LOAD = "_CURRENT"

# The columns this library reads. Explicit schemas avoid scanning file footers for schema inference.
TABLE_SCHEMAS = {
    "ratings": "user_id string, business_id string, stars double, rated_at timestamp_ntz",
    "pairs": "user_id string, business_id string, stars double",
    "user_profiles": (
        "user_id string, average_stars double, review_count bigint, useful bigint, fans bigint, "
        "funny bigint, cool bigint, member_since string"
    ),
    "businesses": (
        "business_id string, city string, stars double, review_count bigint, is_open int, "
        "attributes string, categories string"
    ),
    "checkins": "business_id string, time map<string,bigint>",
    "photos": "business_id string",
    "input_lines": "line_id bigint, file_name string, line string",
}


class Inputs(Protocol):
    """The six inputs of the prediction job, read from Parquet tables or raw input files."""

    spark: SparkSession
    ratings: DataFrame
    pairs: DataFrame
    users: DataFrame
    businesses: DataFrame
    checkins: DataFrame
    photos: DataFrame


def decode_businesses(businesses: DataFrame) -> DataFrame:
    """Parse the JSON string columns of the businesses table to match the schema parsed from raw files.

    `attributes` becomes a variant object, or null if it is not a JSON object. `categories` becomes
    `category_list` if it contains a JSON array and `category_text` otherwise.
    """
    parsed_df = with_parsed_json(businesses, "attributes", F.col("attributes"), OBJECT)
    parsed_df = with_parsed_json(parsed_df, "category_list", F.col("categories"), ARRAY)
    list_col = F.col("category_list")
    columns = {
        "category_text": F.when(list_col.isNull(), F.col("categories")),
        "category_list": as_strings(list_col),
    }
    return parsed_df.withColumns(columns).drop("categories")


@dataclass(frozen=True)
class StoredTables:
    """Reader for a directory with a `<table>.parquet` per TABLE_SCHEMAS entry, or with a CURRENT_LOAD pointer.

    Tables are opened lazily, all from the same load.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder if name == 'input_lines' else self._current_load}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def _current_load(self) -> str:
        pointer_path = f"{self.folder}/{CURRENT_LOAD}"
        if not storage.exists(self.spark, pointer_path):
            return self.folder
        return f"{self.folder}/{storage.read_text(self.spark, pointer_path)}"

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.table("pairs")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("user_profiles")

    @cached_property
    def businesses(self) -> DataFrame:
        return decode_businesses(repartition_small_input(self.table("businesses")))

    @cached_property
    def checkins(self) -> DataFrame:
        return self.table("checkins")

    @cached_property
    def photos(self) -> DataFrame:
        return self.table("photos")

    @cached_property
    def delivery(self) -> DataFrame:
        """A subsequent batch of raw input files, one row per line."""
        return self.table("input_lines")

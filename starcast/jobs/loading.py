"""Load an input folder into the six Parquet tables used by the predefined queries."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import run_concurrently
from starcast.sources import storage
from starcast.sources.files import InputFiles, read_file
from starcast.sources.formats import LineFormat
from starcast.sources.tables import CURRENT_LOAD, StoredTables

# Skip control totals for timestamps and for strings whose length depends on JSON formatting.
_COLUMNS_WITHOUT_TOTAL = ("rated_at", "attributes", "categories")


def load_tables(files: InputFiles, table_folder: str) -> DataFrame:
    """Write one row per valid input line and return control totals computed from the written tables.

    Each load writes to its own subfolder and is published atomically once all six tables are complete,
    so `StoredTables` always sees a consistent snapshot, even after an interrupted or repeated run.
    """
    spark = files.spark
    load_id = f"load-{uuid.uuid4().hex}"
    tables = _build_typed_tables(files)
    run_concurrently(
        lambda name: tables[name].write.parquet(
            f"{table_folder}/{load_id}/{name}.parquet"
        ),
        list(tables),
    )
    storage.write_text(spark, f"{table_folder}/{CURRENT_LOAD}", load_id)
    stored = StoredTables(spark, table_folder)
    return reduce(
        DataFrame.union,
        (
            control_totals(spark.read.parquet(stored.path(name)), name)
            for name in tables
        ),
    )


def control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's row count `n`, null count `nulls`, and `total` of values, map counts or string lengths."""

    def build_column_stats(name: str, data_type: str) -> Column:
        sum_of_counts = (
            f"reduce(map_values({name}), 0D, (total, count) -> total + count)"
        )
        value_exprs = {"string": f"length({name})", "map<string,bigint>": sum_of_counts}
        total = (
            "NULL"
            if name in _COLUMNS_WITHOUT_TOTAL
            else f"coalesce(sum(double({value_exprs.get(data_type, name)})), 0)"
        )
        agg_exprs = f"count(*) AS n, count_if({name} IS NULL) AS nulls, double({total}) AS total"
        return F.expr(f"struct('{name}' AS column_name, {agg_exprs})")

    stats_df = df.agg(
        F.array(*(build_column_stats(*column) for column in df.dtypes)).alias("columns")
    )
    return stats_df.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _build_typed_tables(files: InputFiles) -> dict[str, DataFrame]:
    def read(line_format: LineFormat, *columns: str) -> DataFrame:
        return read_file(
            files.spark, files.path(line_format), line_format, files.strict
        ).selectExpr(*columns)

    ratings, pairs, users, businesses, checkins, photos = files.line_formats
    return {
        "ratings": read(ratings, "*", "CAST(NULL AS timestamp_ntz) AS rated_at"),
        "pairs": read(pairs, "*"),
        "user_profiles": read(
            users.with_texts("name"), "user_id", "name", "* EXCEPT (user_id, name)"
        ),
        "businesses": read(
            businesses.with_texts("name", "city"),
            *("business_id", "name", "city", "stars", "review_count", "is_open"),
            "to_json(attributes) AS attributes",
            "coalesce(category_text, to_json(category_list)) AS categories",
        ),
        "checkins": read(checkins, "*"),
        "photos": read(
            photos.with_texts("photo_id", "caption", "label"),
            "photo_id",
            "* EXCEPT (photo_id)",
        ),
    }

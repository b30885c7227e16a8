"""Validate each line of a delivery before downstream jobs consume it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.session import materialize
from starcast.sources import storage
from starcast.sources.formats import ALL_FORMATS, GOOD, HEADER, LineFormat

log = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    file_name: str
    good: int
    header: int
    bad: int


class Validation(NamedTuple):
    """Rejected lines (including headers) with their `reason`, counts per expected file, and the quarantine path."""

    rejected: DataFrame
    counts: list[LineCounts]
    quarantine: str


def validate_delivery(
    delivery: DataFrame,
    output_dir: str,
    line_formats: Sequence[LineFormat] = ALL_FORMATS,
) -> Validation:
    """Validate each `line` against the format for its `file_name`. Lines from unknown files are ignored.

    Invalid lines are written unchanged to a new `quarantine` table in `output_dir` (`quarantine-2` and
    so on for later runs). `report.txt` is written last and contains the counts and that table's name.
    """
    spark = delivery.sparkSession
    existing = storage.list_names(spark, output_dir)
    table_name = next(
        name
        for name in chain(["quarantine"], map("quarantine-{}".format, count(2)))
        if name not in existing
    )
    classified = (
        fmt.classify(fmt.lines_in(delivery)).select(*delivery.columns, "verdict")
        for fmt in line_formats
    )
    results = reduce(DataFrame.union, classified).withColumnRenamed("verdict", "reason")
    rejected = materialize(results.filter(F.col("reason") != GOOD))
    headers = rejected.filter(F.col("reason") == HEADER)
    invalid = rejected.filter(F.col("reason") != HEADER)
    invalid.write.parquet(f"{output_dir}/{table_name}")

    # Derive the valid line count by subtraction to avoid parsing the input twice.
    file_names = [fmt.file_name for fmt in line_formats]
    expected = delivery.filter(F.col("file_name").isin(file_names))
    per_file_counts = [
        dict(df.groupBy("file_name").count().collect())
        for df in (expected, headers, invalid)
    ]
    counts = []
    for name in file_names:
        total, header_count, invalid_count = (
            count_by_file.get(name, 0) for count_by_file in per_file_counts
        )
        counts.append(
            LineCounts(
                name, total - header_count - invalid_count, header_count, invalid_count
            )
        )
    report = "".join(
        f"{file.file_name}: {file.good} good, {file.header} header, {file.bad} bad\n"
        for file in counts
    )
    storage.write_text(
        spark, f"{output_dir}/report.txt", f"{report}bad lines: {table_name}\n"
    )
    log.info("lines per file:\n%s", report)
    return Validation(rejected, counts, f"{output_dir}/{table_name}")

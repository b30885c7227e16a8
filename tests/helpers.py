"""Shared test helpers: table paths, DuckDB connections and order-insensitive row comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.session import create_local_df
from starcast.sources.tables import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return os.path.join(root, scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicate counts, with floats equal within `tolerance`."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, other)
        ), (row, other)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def write_tables(spark: SparkSession, folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every table to `folder` as Parquet and return its path. Tables omitted from `rows` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_local_df(spark, rows.get(name, []), ddl).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def collect_plan_metric(rows: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute the query and return `metric` for each physical plan node whose name starts with `node_name`."""
    with session_conf(rows.sparkSession, {"spark.sql.adaptive.enabled": False}):
        rows = rows.select("*")
        rows.collect()
    values = []
    pending = [rows._jdf.queryExecution().executedPlan()]
    while pending:
        node = pending.pop()
        pending += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName().startswith(node_name):
            values.append(node.metrics().apply(metric).value())
    return values


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [
        round(value, 6) for value in row if isinstance(value, (int, float))
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

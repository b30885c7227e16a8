"""Shared streaming utilities: idempotent micro-batch writes and feature lookups filtered to each batch's keys."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starcast.operators.datasets import FeatureTables
from starcast.schema import PAIR_KEYS
from starcast.session import create_app_temp_dir, materialized_briefly, run_concurrently
from starcast.sources import storage
from starcast.sources.keyed_table import KeyedTable


class MaterializedLookups:
    """Feature tables materialized once and sorted by key for micro-batch lookups."""

    def __init__(self, tables: FeatureTables) -> None:
        spark = tables.users.sparkSession
        temp_dir = create_app_temp_dir(spark, "lookups")
        dfs_by_key = dict(zip(PAIR_KEYS, (tables.users, tables.profile)))
        self._tables = tables
        self._stored = [
            KeyedTable(spark, f"{temp_dir}/{key}", (key,), hot=hot)
            for key, hot in zip(PAIR_KEYS, tables.crowded)
        ]
        run_concurrently(
            lambda table: table.upsert(dfs_by_key[table.keys[0]], "all"), self._stored
        )

    def narrowed_to(self, batch_df: DataFrame) -> FeatureTables:
        """Filter users and profiles to the keys in a materialized batch, so only matching rows are shuffled."""
        users_df, profile_df = (table.read(matching=batch_df) for table in self._stored)
        return replace(self._tables, users=users_df, profile=profile_df)


def read_stream_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and a change ID that is stable across replays."""

    def process_with_change_id(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so prefix them with the stream ID to make them unique.
        process_batch(
            batch_df, f"{read_stream_id(batch_df.sparkSession, checkpoint)}-{batch_id}"
        )

    return stream_df.writeStream.foreachBatch(process_with_change_id).option(
        "checkpointLocation", checkpoint
    )


def write_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Apply `transform` to each micro-batch of a stateless stream and upsert the result into `table` exactly once."""

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        if not table.has(change_id):
            with materialized_briefly(batch_df) as materialized_df:
                table.upsert(transform(materialized_df), change_id)

    return for_each_batch(stream_df, upsert_batch, checkpoint)

"""A versioned Parquet table with atomic, idempotent upserts."""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.errors import IncompleteOutputError
from starcast.operators.sieve import BloomFilter
from starcast.operators.skew import HotKeys, hot_keys, spread_join
from starcast.session import materialized_briefly
from starcast.sources import storage

# Minimum effective version size for compaction, so that small versions are always merged.
SMALL_VERSION_BYTES = 1 << 20

# Roughly the number of pages in a full Parquet row group.
_BUCKETS = 256
_COMMIT_FILE = "_COMMITTED"
_VERSION_NAME = re.compile(r"(\d{10})\.(full|delta|since\d+)\.[0-9a-f]{8}\.([\w.-]+)")


class _Version(NamedTuple):
    number: int
    kind: str
    change_id: str
    path: str

    @property
    def first(self) -> int:
        """The number of the earliest change included in this version."""
        return int(
            {"delta": self.number, "full": 0}.get(
                self.kind, self.kind.removeprefix("since")
            )
        )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table of numbered versions. Without `keys`, it is append-only.

    Each change writes only the rows for its keys to a new directory and becomes visible once its
    commit marker exists. A crash therefore leaves either the old or the new snapshot, and replaying a
    committed change id is a no-op. After `max_deltas` changes, the next one compacts the latest
    versions to bound read amplification, stopping at any version much larger than their combined size.

    `hot` specifies the skewed keys. If omitted, they are detected at read time.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    max_deltas: int = 16
    hot: HotKeys | None = None

    def exists(self) -> bool:
        return self.last_change() is not None

    def has(self, change_id: str) -> bool:
        return self._committed(change_id) is not None

    def last_change(self) -> str | None:
        return next(
            (
                version.change_id
                for version in reversed(self._versions())
                if self._is_committed(version)
            ),
            None,
        )

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the change id `before`.

        `matching` is a materialized table of keys to filter by. Files are sorted by key hash, so a small
        lookup reads only a few pages, and a Bloom filter prunes non-matching rows before any shuffle.
        """
        versions = self._current_versions(before)
        rows = self._scan(versions)
        if matching is not None:
            buckets = [
                bucket
                for (bucket,) in matching.select(self._bucket()).distinct().collect()
            ]
            rows = rows.filter(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
        hot = self._hot_in(rows) if matching is not None or len(versions) > 1 else {}
        if matching is not None:
            key = F.struct(*self.keys)
            lookup_keys = matching.select(*self.keys).distinct()
            rows = spread_join(
                BloomFilter.of(matching, key).sift(rows, key),
                lookup_keys,
                self.keys,
                "left_semi",
                hot,
            )
        if len(versions) > 1:
            rows = self._unreplaced(rows, versions[0].number, hot)
        return rows.drop("_version", "_bucket")

    def hot_keys(self) -> HotKeys:
        return self._hot_in(self._scan(self._current_versions()))

    def written_by(self, change_id: str) -> DataFrame:
        """Return the rows written by the given change."""
        version = self._committed(change_id)
        if version is None:
            raise IncompleteOutputError(f"{self.path} has no change {change_id}")
        return (
            self._scan([version])
            .filter(F.col("_version") == version.number)
            .drop("_version", "_bucket")
        )

    def upsert(self, rows: DataFrame, change_id: str) -> None:
        """Insert `rows`, replacing all existing rows with the same keys. The first upsert creates the table."""
        if not re.fullmatch(r"[\w.-]+", change_id):
            raise ValueError(
                f"a change id may hold letters, digits, '_', '.' and '-' only: {change_id!r}"
            )
        if self.has(change_id):
            return
        versions = self._current_versions()
        version_number = versions[-1].number + 1 if versions else 0
        rows = rows.withColumns(
            {"_version": F.lit(version_number), "_bucket": self._bucket()}
        )
        if len(versions) <= self.max_deltas:
            self._commit(
                rows, version_number, "delta" if versions else "full", change_id
            )
            return
        versions_to_compact = self._worth_merging(versions)
        with materialized_briefly(rows) as updates_df:
            combined_df = self._scan(versions_to_compact).unionByName(updates_df)
            compacted_df = self._unreplaced(
                combined_df, versions_to_compact[0].number, self._hot_in(combined_df)
            )
            kind = (
                f"since{versions_to_compact[0].first}"
                if versions_to_compact[0].first
                else "full"
            )
            self._commit(
                compacted_df.select(rows.columns), version_number, kind, change_id
            )

    def expirable(self) -> list[str]:
        """List the version directories not needed by new readers or by a replay of the last change.

        The table never deletes them itself. Remove them once their changes can no longer be replayed.
        """
        current = self._current_versions()
        retained = {*current, *self._current_versions(before=self.last_change())}
        candidates = (
            version
            for version in self._versions()
            if current and version.number <= current[-1].number
        )
        return [version.path for version in candidates if version not in retained]

    def _bucket(self) -> Column:
        return (
            F.pmod(F.hash(F.xxhash64(*self.keys)), F.lit(_BUCKETS))
            if self.keys
            else F.lit(0)
        )

    def _hot_in(self, stored_df: DataFrame) -> HotKeys:
        return (
            hot_keys(stored_df, self.keys)
            if self.hot is None and self.keys
            else self.hot or {}
        )

    def _unreplaced(
        self, rows: DataFrame, base_version: int, hot: HotKeys
    ) -> DataFrame:
        """Keep each key's rows from its latest version. Rows up to `base_version` never supersede each other."""
        if not self.keys:
            return rows
        latest_df = (
            rows.filter(F.col("_version") > base_version)
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_newest"))
        )
        joined_df = spread_join(rows, latest_df, self.keys, "left", hot)
        return joined_df.filter("_newest IS NULL OR _version = _newest").drop("_newest")

    def _worth_merging(self, versions: list[_Version]) -> list[_Version]:
        sizes = [
            max(storage.size(self.spark, version.path), SMALL_VERSION_BYTES)
            for version in versions
        ]
        start = len(versions) - 1
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return versions[start:]

    def _commit(
        self, rows: DataFrame, version_number: int, kind: str, change_id: str
    ) -> None:
        # Each attempt uses a unique directory, so partial output from a failed one is never modified or read.
        path = f"{self.path}/{version_number:010d}.{kind}.{uuid.uuid4().hex[:8]}.{change_id}"
        rows.sortWithinPartitions("_bucket").write.parquet(path)
        storage.write_text(
            self.spark, f"{path}/{_COMMIT_FILE}", rows.schema.toNullable().toDDL()
        )

    def _versions(self) -> list[_Version]:
        matches = filter(
            None,
            map(_VERSION_NAME.fullmatch, storage.list_names(self.spark, self.path)),
        )
        return [_Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches]

    def _is_committed(self, version: _Version) -> bool:
        return storage.exists(self.spark, f"{version.path}/{_COMMIT_FILE}")

    def _committed(self, change_id: str | None) -> _Version | None:
        attempts = (
            version for version in self._versions() if version.change_id == change_id
        )
        return next(filter(self._is_committed, attempts), None)

    def _current_versions(self, before: str | None = None) -> list[_Version]:
        """Return the minimal list of committed versions covering all changes in the snapshot, oldest first."""
        cutoff = before and self._committed(before)
        upper_bound = cutoff.number if cutoff else math.inf
        current = []
        for version in reversed(self._versions()):
            if version.number < upper_bound and self._is_committed(version):
                upper_bound = version.first
                current = [version, *current]
        return current

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            raise IncompleteOutputError(f"{self.path} holds no committed table")
        schema = StructType.fromDDL(
            storage.read_text(self.spark, f"{versions[-1].path}/{_COMMIT_FILE}")
        )
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

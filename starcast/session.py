"""Spark session defaults and shared storage for intermediate results.

Intermediate results are written under `spark.checkpoint.dir`, never to executor-local
disk, so losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, wraps
from pathlib import Path
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.storage import ScratchDirectory, write_bytes

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

CONTEXT_CONF = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training tasks return a few megabytes of histograms. Send them directly, bypassing the block manager.
    "spark.task.maxDirectResultSize": "16m",
    # Capturing Python call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of businesses, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MIN_TASK_BYTES = 64 << 10
_MAX_TASK_ROWS = 10_000_000
_ROW_GROUP_BYTES = 128 << 20
_MAX_CONCURRENT_JOBS = 6

_active_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. All functions also work with your own session."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**CONTEXT_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only local mode may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_app_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    return ScratchDirectory(spark, f"{get_shared_dir(spark)}/{prefix}").until_exit()


def distribute_library() -> None:
    """Ship this library to the executors so tasks can import it without it being installed."""
    _add_library_to_context(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _add_library_to_context(sc: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_app_temp_dir(spark, 'library')}/{package_dir.name}-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it for reuse.

    The result is kept until the enclosing `materialize_and_cleanup` query or the application ends.
    The Parquet round trip enables column pruning and gives the planner accurate size statistics.
    """
    if workspace := _active_workspace.get():
        return workspace.materialize(rows)
    return _through_parquet(rows, create_app_temp_dir(rows.sparkSession, "table"))


def materialize_and_cleanup(
    query: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a query to materialize its result and then delete its intermediate tables."""

    @wraps(query)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with Workspace() as workspace:
            query_context = copy_context()
            query_context.run(_active_workspace.set, workspace)
            return materialize(query_context.run(query, *args, **kwargs))

    return wrapper


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, so long-running streams do not leak files."""
    spark = rows.sparkSession
    with ScratchDirectory(spark, f"{get_shared_dir(spark)}/table") as temp_dir:
        yield _through_parquet(rows, temp_dir)


class Workspace(ExitStack):
    """Context manager for intermediate tables. Each is deleted when released or when the block exits."""

    def __init__(self) -> None:
        super().__init__()
        self._held: dict[DataFrame, ExitStack] = {}

    def materialize(self, rows: DataFrame) -> DataFrame:
        cleanup_stack = self.enter_context(ExitStack())
        table = cleanup_stack.enter_context(materialized_briefly(rows))
        self._held[table] = cleanup_stack
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._held.pop(table).close()


def _through_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions. Intended for the state of iterative jobs."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count to use for work whose cost is not reflected in its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_min_partitions(rows: DataFrame) -> int:
    """Return the minimum partition count for a stored table that uses all cores and limits rows per task.

    Each task emits one partial aggregate per key, so fewer tasks shuffle less data.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // _MAX_TASK_ROWS),
    )


def get_source_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's sources, using only plan statistics."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small, single-task input to parallelize expensive per-row work. Larger inputs are unchanged."""
    size_bytes = get_source_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame that can be read without running a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Distributed training passes over binned rows checkpointed in shared storage.

Rows are partitioned independently of their keys to avoid skew. Map tasks send only histograms, whose
size depends on the tree settings alone. Reduce tasks aggregate them and choose the splits, so the driver
receives only trees. Between checkpoints, executors cache the rows with updated residuals, which Spark
recomputes from lineage if an executor is lost.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.boosting.binning import BinningMetadata
from starcast.boosting.growth import TreeGrower
from starcast.boosting.tally import (
    TALLY_ROWS,
    Block,
    HistogramBuilder,
    HistogramRequest,
)
from starcast.boosting.trees import CHUNK_ROWS, Tree, to_bins
from starcast.session import truncate_lineage

# Rows are packed into blocks small enough to distribute evenly. Each task coalesces them into larger ones.
BLOCK_ROWS = 1_000
MIN_TASK_ROWS = 8_000
MAX_TASK_ROWS = 8_000_000
# Maximum number of sources whose histograms are merged by one task or by the final aggregation.
FAN_IN = 16
# Up to these limits, collecting the histograms to the driver is faster than launching another stage.
SMALL_JOB_TASKS = 3
SMALL_JOB_ROWS = 30_000
# Below this many rows per task, re-evaluating finished trees is faster than caching the residuals.
MIN_CACHED_TASK_ROWS = 100_000

_BLOCK_SCHEMA = "block binary"
_HISTOGRAM_SCHEMA = "lane bigint, tallies binary"
# Sentinel reducer id (`lane`) for the blocks emitted alongside the histograms when a pass updates residuals.
_BLOCK_REDUCER_ID = -1

# How a pass persists its updated residuals.
PersistMode = Literal["cache", "checkpoint"]

# Histograms keyed by (model id, tree index in that model's request).
_Histograms = dict[tuple[int, int], np.ndarray]


class BinnedRows:
    """Training rows stored in blocks, with one byte per feature and one residual per model."""

    def __init__(
        self,
        rows: DataFrame,
        metadata: BinningMetadata,
        base_scores: Sequence[float],
        cores: int,
    ) -> None:
        """`rows` must be a materialised table with the columns fold, row_hash and label, followed by the features."""
        self._tasks = _choose_task_count(metadata.fold_rows, len(base_scores), cores)
        self._widths, self._cores = metadata.widths, cores
        self._is_small = (
            self._tasks <= SMALL_JOB_TASKS
            and metadata.fold_rows.sum() <= SMALL_JOB_ROWS
        )
        self.is_worth_caching = (
            metadata.fold_rows.sum() >= self._tasks * MIN_CACHED_TASK_ROWS
        )
        self._caches: list[DataFrame] = []
        edges = metadata.edges
        unit = metadata.unit
        num_folds = np.count_nonzero(metadata.fold_rows)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches, num_folds * CHUNK_ROWS):
                fold, row_hash, label = (
                    column.to_numpy() for column in table.columns[:3]
                )
                feature_values = (
                    table["cells"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                )
                bins = to_bins(feature_values.reshape(len(table), len(edges)).T, edges)
                residuals = np.rint(
                    (label - np.array(base_scores)[:, None]) / unit
                ).astype(np.float32)
                for fold_id in np.unique(fold):
                    (row_indices,) = np.nonzero(fold == fold_id)
                    for chunk in np.array_split(
                        row_indices, math.ceil(len(row_indices) / BLOCK_ROWS)
                    ):
                        hashes = row_hash[chunk].astype(np.uint32)
                        yield _serialize_block(
                            Block(
                                fold_id,
                                bins.take(chunk, axis=1),
                                hashes,
                                residuals.take(chunk, axis=1),
                            )
                        )

        assembled_df = rows.select(
            *rows.columns[:3], F.array(*rows.columns[3:]).alias("cells")
        )
        self._blocks = truncate_lineage(
            _rebalance_blocks(
                assembled_df.mapInArrow(build_blocks, _BLOCK_SCHEMA), self._tasks, cores
            )
        )

    def grow(
        self,
        requests: Mapping[int, HistogramRequest],
        growers: Sequence[TreeGrower],
        persist_mode: PersistMode | None = None,
    ) -> dict[int, list[np.ndarray | Tree]]:
        """Compute the requested histograms for several models in one pass and return each grower's results.

        If `persist_mode` is set, the finished trees are applied to the stored residuals, so that later
        passes do not need to re-evaluate them.
        """
        bins_per_feature = self._widths
        is_small = self._is_small
        num_reducers = 1 if is_small else min(self._tasks, self._cores)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[int, list[np.ndarray]] = {
                model_id: [] for model_id in requests
            }
            for block in _coalesce_blocks(_deserialize_blocks(batches), TALLY_ROWS):
                builder = HistogramBuilder(block, bins_per_feature)
                for model_id, request in requests.items():
                    _accumulate_histograms(
                        totals[model_id], builder.tally(model_id, request)
                    )
                if persist_mode:
                    updated_batch = _serialize_block(
                        block._replace(residuals=builder.residuals)
                    )
                    yield pa.record_batch(
                        {"lane": [_BLOCK_REDUCER_ID], "tallies": updated_batch["block"]}
                    )
            for reducer_id, histograms in enumerate(
                _partition_by_reducer(totals, requests, num_reducers)
            ):
                yield pa.record_batch(
                    {"lane": [reducer_id], "tallies": [_encode(histograms)]}
                )

        def merge_group(group: pa.Table) -> pa.Table:
            payload = _encode(_merge(value.as_py() for value in group["tallies"]))
            return pa.table(
                {
                    "lane": group["lane"][:1],
                    "tallies": [payload],
                    "source": group["source"][:1],
                }
            )

        def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = _merge(
                value.as_py() for batch in batches for value in batch["tallies"]
            )
            for model_id, request in requests.items():
                histograms = {
                    index: histogram
                    for (owner_id, index), histogram in totals.items()
                    if owner_id == model_id
                }
                partial_results = _to_picklable(
                    growers[model_id].outcomes(request, histograms)
                )
                yield pa.record_batch(
                    {"outcomes": [pickle.dumps((model_id, partial_results))]}
                )

        histograms_df = self._blocks.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
        num_sources = self._tasks
        if persist_mode:
            histograms_df = self._keep_blocks(histograms_df, persist_mode)
        while num_sources > FAN_IN:
            source_id = (
                F.col("source")
                if "source" in histograms_df.columns
                else F.spark_partition_id()
            )
            groups = histograms_df.withColumn(
                "source", F.floor(source_id / FAN_IN)
            ).groupBy("lane", "source")
            histograms_df = groups.applyInArrow(
                merge_group, f"{_HISTOGRAM_SCHEMA}, source bigint"
            )
            num_sources = math.ceil(num_sources / FAN_IN)
        if is_small:
            results_table = pa.Table.from_batches(
                grow_trees(histograms_df.toArrow().to_batches())
            )
        else:
            partitioned_df = histograms_df.repartitionById(
                num_reducers, F.col("lane").cast("int")
            )
            results_table = partitioned_df.mapInArrow(
                grow_trees, "outcomes binary"
            ).toArrow()
        if persist_mode:
            self.release(spared=int(persist_mode == "cache"))

        results_by_model: dict[int, dict] = {model_id: {} for model_id in requests}
        for model_id, partial_results in map(
            pickle.loads, results_table["outcomes"].to_pylist()
        ):
            results_by_model[model_id] |= {
                index: Tree(*result) if isinstance(result, tuple) else result
                for index, result in partial_results.items()
            }
        return {
            model_id: [results[index] for index in range(len(results))]
            for model_id, results in results_by_model.items()
        }

    def release(self, spared: int = 0) -> None:
        """Unpersist the cached DataFrames, except for the `spared` most recent."""
        while len(self._caches) > spared:
            self._caches.pop(0).unpersist()

    def _keep_blocks(
        self, output_df: DataFrame, persist_mode: PersistMode
    ) -> DataFrame:
        """Cache or checkpoint a pass's output so later passes can read its blocks, and return its histogram rows."""
        if persist_mode == "cache":
            self._caches.append(output_df.persist())
        else:
            output_df = truncate_lineage(output_df)
        is_block = F.col("lane") == _BLOCK_REDUCER_ID
        self._blocks = output_df.filter(is_block).select(
            F.col("tallies").alias("block")
        )
        return output_df.filter(~is_block)


def _choose_task_count(fold_sizes: np.ndarray, num_models: int, cores: int) -> int:
    """Choose the number of tasks. Counts above `cores` are rounded up to a multiple of it to avoid idle cores."""
    num_tasks = math.ceil(fold_sizes.sum() * num_models / MAX_TASK_ROWS)
    if num_tasks > cores:
        return cores * math.ceil(num_tasks / cores)
    # Every task builds a full set of histograms, so it needs enough rows to amortise that cost.
    return max(2, num_tasks, min(cores, math.ceil(fold_sizes.max() / MIN_TASK_ROWS)))


def _rebalance_blocks(
    blocks_df: DataFrame, num_partitions: int, cores: int
) -> DataFrame:
    """Distribute the blocks evenly across at most `num_partitions` partitions."""
    # With several partitions per core, the input file splits are balanced enough to skip the shuffle.
    return (
        blocks_df.coalesce(num_partitions)
        if num_partitions > 2 * cores
        else blocks_df.repartition(num_partitions)
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about `rows` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(tuple(block))]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(*pickle.loads(value.as_py()))
        for batch in batches
        for value in batch["block"]
    )


def _coalesce_blocks(blocks: Iterable[Block], rows: int) -> Iterator[Block]:
    """Concatenate the blocks of each fold into blocks of up to `rows` rows."""
    buffers: dict[int, list[Block]] = {}
    row_counts: dict[int, int] = {}

    def flush(fold: int) -> Block:
        _, *fields = zip(*buffers.pop(fold))
        del row_counts[fold]
        return Block(fold, *(np.concatenate(arrays, axis=-1) for arrays in fields))

    for block in blocks:
        if (
            block.fold in row_counts
            and row_counts[block.fold] + len(block.row_hash) > rows
        ):
            yield flush(block.fold)
        buffers.setdefault(block.fold, []).append(block)
        row_counts[block.fold] = row_counts.get(block.fold, 0) + len(block.row_hash)
    yield from map(flush, list(buffers))


def _accumulate_histograms(
    totals: list[np.ndarray], tallies: Iterable[np.ndarray]
) -> None:
    for index, histogram in enumerate(tallies):
        if index < len(totals):
            totals[index] += histogram
        else:
            totals.append(histogram)


def _partition_by_reducer(
    totals: Mapping[int, list[np.ndarray]],
    requests: Mapping[int, HistogramRequest],
    num_reducers: int,
) -> list[_Histograms]:
    """Assign each tree's histogram to a reducer.

    A model's partial trees at maximum depth depend on each other, so they go to the same reducer.
    """
    partitions: list[_Histograms] = [{} for _ in range(num_reducers)]
    for model_id, request in requests.items():
        is_growing = [False] * len(request.finished) + [
            partial_tree.tree.depth < request.max_depth
            for partial_tree in request.saplings
        ]
        for index, histogram in enumerate(totals[model_id]):
            partitions[(model_id + index * is_growing[index]) % num_reducers][
                model_id, index
            ] = histogram
    return partitions


def _to_picklable(
    outcomes: Mapping[int, np.ndarray | Tree],
) -> dict[int, np.ndarray | tuple]:
    """Convert trees to plain tuples, which an executor can pickle without having this package installed."""
    return {
        index: tuple(result) if isinstance(result, tuple) else result
        for index, result in outcomes.items()
    }


def _encode(tallies: _Histograms) -> bytes:
    """Serialise histograms as non-zero values plus a position bitmask, since those of deep trees are sparse."""
    entries = []
    for key, histogram in tallies.items():
        nonzero_mask = histogram.ravel() != 0
        values = histogram.ravel()[nonzero_mask.nonzero()]
        fits_int32 = values.dtype == np.int64 and np.abs(values).max(initial=0) < 2**31
        entries.append(
            (
                key,
                histogram.shape,
                np.packbits(nonzero_mask),
                values.astype(np.int32) if fits_int32 else values,
            )
        )
    return pickle.dumps(entries)


def _merge(payloads: Iterable[bytes]) -> _Histograms:
    """Decode and sum the histograms from several tasks."""
    totals: _Histograms = {}
    for payload in payloads:
        for key, shape, nonzero_mask, values in pickle.loads(payload):
            if key not in totals:
                totals[key] = np.zeros(shape, np.result_type(values, np.int64))
            totals[key].ravel()[
                np.unpackbits(nonzero_mask).view(bool).nonzero()
            ] += values
    return totals

"""Approximate nearest neighbour search by inner product, using a kd-tree over a few random projections.

The top levels of the tree are fitted on a sample and partition all vectors into cells. Oversized cells are
hash-partitioned into shards, and each task builds the rest of the tree over its shard. A query first searches
its home shard, in its own cell. The k-th score found there sets the radius at which the chi-square test holds,
and the query is then routed only to the other shards whose cells intersect that radius.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.batches import to_list_array
from starcast.llm.kd_tree import KdTree
from starcast.llm.projected_search import Projection, Shard
from starcast.operators.ordering import top_per_group
from starcast.session import Workspace, materialize, distribute_library, get_parallelism

_QUERY_BATCH_SIZE = 1024
_SAMPLE_ROWS_PER_CELL = 16
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "place": pa.int64(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. `confidence` is the minimum probability of finding each true neighbour.

    Each task holds about `shard_values` components of indexed vectors and a quarter as many query components. At
    most `sample_rows` projected vectors are collected to fit the top levels of the tree; all rows are indexed.
    """

    dimensions: int = 8
    confidence: float = 0.97
    shard_values: int = 1 << 21
    sample_rows: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.dimensions, self.shard_values, self.sample_rows) < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "sizes must be positive, and the confidence must lie between 0 and 1"
            )


@dataclass(frozen=True)
class _ShardLayout:
    """Assignment of vectors to shards. Cell c owns the shards in `range(first_shards[c], first_shards[c + 1])`."""

    projection: Projection
    tree: KdTree
    first_shards: np.ndarray
    shard_rows: int

    def shard_of(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        cells = self.tree.leaf_of(points)
        return self.first_shards[cells] + hashes % np.diff(self.first_shards)[cells]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, neighbour id and `score` for each query's approximate k nearest neighbours.

    The score is the exact inner product in double precision, and ties are broken by ascending id. A query
    never matches its own id, and returns all other vectors if there are fewer than k.

    Ids must be integers. Rows are dropped if the id is null, or the vector is null, empty, zero or has a
    null or non-finite component. Shorter vectors are zero-padded. Identical rows are deduplicated; distinct
    vectors with the same id are separate candidates, and share one result list when used as queries. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_library()
    index_df, query_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    with Workspace() as workspace:
        index_df, query_df = workspace.materialize(index_df), workspace.materialize(
            query_df
        )
        layout = _build_shard_layout(index_df, query_df, settings)
        shards = materialize(_with_shard(index_df, layout, layout.projection.of_stored))
        query_df = materialize(
            _with_shard(query_df, layout, layout.projection.of_queries)
        )
    home_results = materialize(
        _search_shards(
            shards, query_df.withColumn("floor", F.lit(-math.inf)), layout, k
        )
    )
    kth_results = home_results.where(F.col("place") == k)
    min_scores = kth_results.groupBy(F.col("query_id").alias("id")).agg(
        F.max("score").alias("floor")
    )
    routed_queries = _route_queries(
        query_df.join(min_scores, "id", "left").fillna(-math.inf, ["floor"]), layout
    )
    candidates = home_results.union(_search_shards(shards, routed_queries, layout, k))
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norm = (
        typed.where(F.col("id").isNotNull())
        .distinct()
        .withColumn("norm", F.sqrt(squared_norm))
    )
    return with_norm.where(F.col("norm").between(math.ulp(0), sys.float_info.max))


def _build_shard_layout(
    index_df: DataFrame, query_df: DataFrame, settings: SearchSettings
) -> _ShardLayout:
    count, largest_norm, width = index_df.agg(
        F.count("*"), F.max("norm"), F.max(F.size("vector"))
    ).first()
    width = max(width or 1, query_df.agg(F.max(F.size("vector"))).first()[0] or 1)
    projection = Projection.draw(
        width,
        largest_norm or 1.0,
        settings.dimensions,
        settings.confidence,
        settings.seed,
    )
    shard_rows = max(settings.shard_values // width, 1)

    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            projection.of_stored(_to_matrix(vectors, width)), np.float64
        )

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_stored(_to_matrix(vectors, width))))

    sample = index_df.where(
        F.pmod(F.hash("id", "vector"), F.lit(2 * count // settings.sample_rows + 1))
        == 0
    )
    points = (
        sample.select(F.arrow_udf(project, "array<double>")("vector"))
        .limit(settings.sample_rows)
        .toArrow()
    )
    num_cells = min(math.ceil(count / shard_rows), len(points) // _SAMPLE_ROWS_PER_CELL)
    tree = KdTree.fit(_to_matrix(points.column(0), settings.dimensions), num_cells)

    sizes = np.ones(tree.leaves)
    for cell, row_count in (
        index_df.groupBy(F.arrow_udf(assign_cells, "long")("vector")).count().collect()
    ):
        sizes[cell] = row_count
    return _ShardLayout(
        projection,
        tree,
        np.append(0, np.cumsum(np.ceil(sizes / shard_rows))).astype(np.int64),
        shard_rows,
    )


def _with_shard(
    df: DataFrame, layout: _ShardLayout, project: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def assign_shards(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            layout.shard_of(
                project(_to_matrix(vectors, layout.projection.width)), hashes.to_numpy()
            )
        )

    shard = F.arrow_udf(assign_shards, "long")("vector", F.xxhash64("id", "vector"))
    return df.select("id", "vector", shard.alias("shard"))


def _route_queries(query_df: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Replicate each query to every non-home shard that may contain a vector scoring above its `floor`."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = layout.projection
        for batch in batches:
            queries = _to_matrix(batch["vector"], projection.width)
            home_shards = batch["shard"].to_numpy()
            radii = projection.stopping_radii(
                batch["floor"].to_numpy(), projection.best_possible(queries)
            )
            for cell, rows in layout.tree.leaves_within(
                projection.of_queries(queries), radii
            ):
                for shard in range(*layout.first_shards[cell : cell + 2]):
                    routed_batch = batch.take(
                        rows[home_shards[rows] != shard]
                    ).drop_columns("shard")
                    yield routed_batch.append_column(
                        "shard", pa.repeat(shard, len(routed_batch))
                    )

    input_df = query_df.select("id", "vector", "floor", "shard")
    return input_df.mapInArrow(route, input_df.schema)


def _search_shards(
    shards: DataFrame, queries: DataFrame, layout: _ShardLayout, k: int
) -> DataFrame:
    """Return the top k matches per query and shard. Hot shards are replicated per query block to mitigate skew."""
    blocks = materialize(
        queries.groupBy("shard").agg(
            F.ceil(4 * F.count("*") / layout.shard_rows).alias("blocks")
        )
    )
    index_side = shards.join(blocks, "shard").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    query_side = queries.join(blocks, "shard").withColumn(
        "block", F.pmod(F.hash("id", "vector"), F.col("blocks"))
    )

    def search(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(index_table, query_table, layout.projection, k),
            _RESULT_SCHEMA,
        )

    num_partitions = get_parallelism(shards.sparkSession)
    keys = ["shard", "block"]
    index_side, query_side = (
        df.drop("blocks").repartition(num_partitions, *keys).groupBy(keys)
        for df in (index_side, query_side)
    )
    return index_side.cogroup(query_side).applyInArrow(
        search, from_arrow_schema(_RESULT_SCHEMA)
    )


def _search_shard(
    vectors: pa.Table, queries: pa.Table, projection: Projection, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(vectors) or not len(queries):
        return
    shard = Shard(
        vectors["id"].to_numpy(),
        _to_matrix(vectors["vector"], projection.width),
        projection,
        k,
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["id"].to_numpy()
        top_k = shard.search(
            query_ids,
            _to_matrix(batch["vector"], projection.width),
            batch["floor"].to_numpy(),
        )
        row, rank = np.nonzero(top_k.scores > -np.inf)
        yield pa.record_batch(
            [query_ids[row], rank + 1, top_k.ids[row, rank], top_k.scores[row, rank]],
            _RESULT_SCHEMA,
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix

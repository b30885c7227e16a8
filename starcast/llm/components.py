"""Distributed connected components for graphs of any size.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), so even a long chain converges in a logarithmic number of iterations. Before each
shuffle, every task contracts its edges into stars, leaving one edge per node and task regardless of degree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.joins import salted_join
from starcast.session import Workspace, materialize, distribute_library

_EDGE_BATCH_BYTES = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every non-isolated node. A component's id is its smallest node.

    `edges` has two columns of the same numeric or string type. Direction, duplicate edges, self-loops
    and edges with a null endpoint are ignored. Each iteration is materialized in the shared folder.
    """
    distribute_library()
    edges = edges.toDF("node", "parent").filter(F.col("node") != F.col("parent"))
    with Workspace() as workspace:
        edges = workspace.materialize(_small_star(edges))
        while True:
            nodes = workspace.materialize(_compute_node_states(edges))
            unconverged = nodes.filter("unsettled")
            if unconverged.isEmpty():
                return materialize(
                    nodes.select("node", F.coalesce("least", "node").alias("component"))
                )
            previous_edges, edges = edges, workspace.materialize(
                _small_star(_large_star(edges, unconverged))
            )
            workspace.release(previous_edges, nodes)


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract `node, parent` edges into stars with the same components. Each edge points to a smaller node."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _EDGE_BATCH_BYTES:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    stars = edges.mapInArrow(as_stars, edges.schema)
    grouped = stars.groupBy("node").agg(
        F.collect_set("parent").alias("parents"), F.min("parent").alias("parent")
    )
    nodes_to_link = F.array_append(
        F.array_remove("parents", F.col("parent")), F.col("node")
    )
    return grouped.select(F.explode(nodes_to_link).alias("node"), "parent")


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent."""
    grandparents = unconverged.select(F.col("node").alias("parent"), "least")
    joined = salted_join(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _compute_node_states(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent (`least`) and whether it has yet to converge (`unsettled`).

    A node has converged if it has no parent, or one parent and no children. Once all nodes have
    converged, every component is a star.
    """
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    min_parent = F.min("parent")
    has_child = F.count("parent") < F.count("*")
    is_unconverged = min_parent.isNotNull() & (
        has_child | (min_parent != F.max("parent"))
    )
    return endpoints.groupBy("node").agg(
        min_parent.alias("least"), is_unconverged.alias("unsettled")
    )

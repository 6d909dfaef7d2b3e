"""Connected components of a graph given as an edge list of string or numeric ids.

Edges are rewritten until each points from a node to the minimum id in its component, using the
large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the length of the longest chain. Before
each iteration, every task merges the components in its local edges, which saves most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace

# Approximate number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Map each node to its component's minimum id, given undirected ``(node, root)`` edges.

    The minimum id is returned as ``root`` and has no row of its own.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.write(_merge_local_components(edges, chunk_size))
        while not _has_converged(edges):
            previous = edges
            edges = workspace.write(
                _merge_local_components(_small_star(_large_star(edges)), chunk_size)
            )
            workspace.release(previous)
        return workspace.keep(edges)


def merge_components(
    left: np.ndarray, right: np.ndarray, root: np.ndarray
) -> np.ndarray:
    """Merge edges into a copy of ``root``, which maps each node index to its component's minimum."""
    root = root.copy()
    while (root[left] != root[right]).any():
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among it and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        lookup_join(
            edges,
            min_neighbours.withColumnRenamed("node", "root"),
            "root",
            ["smallest"],
        )
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        lookup_join(edges, min_neighbours, "node", ["smallest"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root also appears as a node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    per_id = endpoints.groupBy("id").agg(
        F.bool_or("is_node").alias("is_node"), F.count("*").alias("n")
    )
    return per_id.filter("is_node AND n > 1").isEmpty()


def _merge_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Rewrite each chunk of edges so every node points to the minimum id in its local component."""

    def merge_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch.column(side) for side in (0, 1) for batch in chunk]
        )
        ids = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, ids).to_numpy(), 2)
        root = merge_components(left, right, np.arange(len(ids)))
        non_roots = np.flatnonzero(root != np.arange(len(ids)))
        return pa.record_batch(
            [ids.take(non_roots), ids.take(root[non_roots])], ["node", "root"]
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield merge_chunk(chunk)
                chunk = []
        if chunk:
            yield merge_chunk(chunk)

    id_type = edges.schema["node"].dataType.simpleString()
    return edges.select("node", "root").mapInArrow(
        merge_partition, f"node {id_type}, root {id_type}"
    )

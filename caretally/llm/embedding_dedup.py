"""Exact near-duplicate detection for embeddings, using tiled int8 matrix multiplication.

Each unit vector is quantised as ``u = scale * codes + e``, with int8 codes and a known error norm
``|e|``. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within
``|e| + |f| + |e||f|`` of their cosine similarity. Pairs whose upper bound is below the threshold
are pruned, and the remaining candidates are verified in double precision. There are no false
negatives.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into
tiles, and each tile pair is one unit of work, so a large label is distributed across the cluster.
A unit returns at most one row per vector rather than the matching pairs. As in any exact search,
compute is quadratic in label size, so labels should be clusters of at most a few million vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.rows import join_results, alias_columns
from caretally.operators.components import connected_components, merge_components
from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace, materialize

# Approximate number of pairs a task scores, or vector elements it gathers, per batch.
_ELEMENTS_PER_BATCH = 1 << 20
# Safety margin, well above the floating-point error in a similarity estimate and its bound.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised to int8 ``codes``, with a per-vector ``scale`` and ``error`` norm."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float, *, tile_rows: int = 4096
) -> DataFrame:
    """Cluster rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum
    ``vec_id`` in the row's connected component) and ``kept`` (whether that is the row's own id).

    A row has no matches if its label is null, or its vector is null, empty or zero, or has a null
    or non-finite element. Vectors of different dimensions are not compared. Identical valid vectors
    always match, so duplicate rows count towards each other's ``n_links``. A row with a null id is
    matched normally, but is kept only if every id in its component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    is_valid = _is_valid_embedding()
    join_keys = {
        f"_half_{n}": F.xxhash64(F.lit(n), is_valid, "label", "embedding")
        for n in (0, 1)
    }
    with Workspace(embeddings_df.sparkSession) as workspace:
        distinct_df = workspace.write(
            embeddings_df.filter(is_valid)
            .groupBy(
                *alias_columns(join_keys),
                F.col("label").alias("label"),
                F.col("embedding").alias("vector"),
            )
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        matches_df = workspace.write(_compare_tiles(distinct_df, threshold, tile_rows))
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_df = (
            distinct_df.join(degrees_df, "node", "left")
            .join(
                connected_components(matches_df.filter("node != root")), "node", "left"
            )
            .withColumn("root", F.coalesce("root", "node"))
        )
        components_df = nodes_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        results_df = materialize(
            lookup_join(nodes_df, components_df, "root", ["component_id"]).select(
                *join_keys,
                F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
                "component_id",
            )
        )
    return (
        join_results(embeddings_df, join_keys, results_df)
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", "vec_id").cast("bigint"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise non-zero vectors and quantise them to int8."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return QuantisedVectors(codes, scale.astype(np.float32), error.astype(np.float32))


def cosine_upper_bounds(
    vectors: QuantisedVectors, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on cosine similarity for each pair of ``left`` and ``right`` rows."""
    # BLAS has no int8 matmul, so use a float type that represents the integer sums exactly.
    dtype = np.float32 if vectors.codes.shape[1] * 127**2 < 2**24 else np.float64
    upper_bounds = (
        vectors.codes[left].astype(dtype) @ vectors.codes[right].astype(dtype).T
    )
    upper_bounds *= np.outer(vectors.scale[left], vectors.scale[right])
    upper_bounds += np.outer(1 + vectors.error[left], 1 + vectors.error[right])
    upper_bounds += _ROUNDING_TOLERANCE - 1
    return upper_bounds


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def _compare_tiles(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return the match count (``links``) and local ``root`` per tile pair and matched ``node``."""
    group_keys = ["label", "dimensions"]
    vectors_df = distinct_df.withColumn("dimensions", F.size("vector"))
    tile_counts_df = vectors_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiled_df = lookup_join(
        vectors_df, tile_counts_df, group_keys, ["tiles"]
    ).selectExpr(
        *group_keys,
        "node",
        "copies",
        "vector",
        "pmod(_half_0, tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS partner",
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        nodes = tile_pair["node"].to_numpy()
        copies = tile_pair["copies"].to_numpy()
        vectors = tile_pair["vector"].combine_chunks().flatten().to_numpy()
        vectors = vectors.astype(np.float64).reshape(len(nodes), -1)
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in _find_similar_pairs(vectors, tile_pair, threshold):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = merge_components(left, right, roots)
        return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
            degrees > 0
        )

    return (
        tiled_df.selectExpr(
            "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
        )
        .groupBy(*group_keys, "low", "high")
        .applyInArrow(compare_tile_pair, "node bigint, links bigint, root bigint")
    )


def _find_similar_pairs(
    vectors: np.ndarray, tile_pair: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of matching pairs across two tiles or within one, without duplicates."""
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = quantise(vectors)
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    low_rows, high_rows = (
        np.flatnonzero(tile_pair["tile"].to_numpy() == tile) for tile in (low, high)
    )
    for rows in _iter_batches(low_rows, len(high_rows)):
        row_idx, col_idx = np.nonzero(
            cosine_upper_bounds(quantised, rows, high_rows) >= threshold
        )
        candidates = np.stack([rows[row_idx], high_rows[col_idx]], axis=1)
        if low == high:
            candidates = candidates[candidates[:, 0] < candidates[:, 1]]
        for pairs in _iter_batches(candidates, vectors.shape[1]):
            left, right = pairs.T
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= threshold
            yield left[is_match], right[is_match]


def _iter_batches(rows: np.ndarray, elements_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(_ELEMENTS_PER_BATCH // max(elements_per_row, 1), 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )

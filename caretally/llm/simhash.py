"""Near-duplicate document detection using SimHash and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints
(pivots). By the triangle inequality, the largest coordinate difference between two vectors is a
lower bound on the Hamming distance between their fingerprints. Candidate pairs are pruned with this
bound, and the exact distance is computed only for the remaining pairs.

The search is distributed by bucketing fingerprints into cells, with no false negatives: when the
bits are split into d + 1 blocks, fingerprints within distance d match on at least one block and
share that block's cell. Oversized cells are split recursively on the bits that vary within them.
Each task emits one edge per fingerprint that it merges into a component, rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caretally.llm.rows import (
    DOCUMENT_KEY,
    join_results,
    columns_except,
    document_key,
    alias_columns,
    apply_arrow_udf,
    utf8_text,
    rebatch_by_key,
)
from caretally.operators.components import connected_components, merge_components
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace, materialize

FINGERPRINT_BITS = 64
SEED = 42
NUM_PIVOTS = 32
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    cell_rows: int = 1024,
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Adds ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the cluster's smallest
    ``doc_id``, or null if it has none) and ``kept``, which flags that document. Ties between
    different texts with that id are broken by hash; exact duplicates of the kept row are all
    flagged. Null texts and texts without words have fingerprint 0 and are clustered like any other.
    ``cell_rows`` limits the size of the cells a task processes and does not affect the result.
    """
    clusters = _cluster_documents(documents, shingle_words, max_distance, cell_rows)
    return join_results(documents, document_key(), clusters)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return exactly one row per :func:`find_near_duplicates` cluster, with the input columns."""
    representatives = _cluster_documents(
        documents, shingle_words, max_distance, cell_rows
    ).filter("kept")
    input_row = F.struct(*alias_columns(columns_except(documents, []))).alias("own")
    distinct_docs = documents.select(
        *alias_columns(document_key()), input_row
    ).dropDuplicates(list(DOCUMENT_KEY))
    return distinct_docs.join(representatives, list(DOCUMENT_KEY)).select("own.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. ASCII
    letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Compute the connected components of distinct ``fingerprint`` values.

    Maps each ``node`` to ``root``, the smallest fingerprint in its component. Roots have no row.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    spark = fingerprints.sparkSession
    (blocks,) = spark.range(1).select(_split_mask("-1L", max_distance + 1)).first()
    initial_cell = {
        "cell": F.lit(0).cast("bigint"),
        "blocks": F.lit(blocks).cast("array<bigint>"),
    }
    cells = _split_cells(
        fingerprints.select("fingerprint", *alias_columns(initial_cell))
    )
    final_cells = []
    with Workspace(spark) as workspace:
        while True:
            varying_bits = F.expr(
                "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
            )
            oversized = workspace.write(
                cells.groupBy("cell")
                .agg(F.count("*").alias("n"), varying_bits)
                .filter(f"n > {cell_rows} AND bit_count(varying) > {max_distance}")
                .select(
                    "cell", _split_mask("varying", max_distance + 1).alias("blocks")
                )
            )
            if oversized.isEmpty():
                break
            final_cells.append(lookup_join(cells, oversized, "cell", how="anti"))
            cells = workspace.write(
                _split_cells(
                    lookup_join(cells, oversized, "cell", ["blocks"], how="inner")
                )
            )
        by_cell = (
            union_all([*final_cells, cells])
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        find_edges = partial(_link_cells, max_distance=max_distance)
        # Materialize the edges: connected_components also runs Python, so sharing a stage with it
        # would require two Python workers per task.
        edges = workspace.write(
            by_cell.mapInArrow(find_edges, "node bigint, root bigint")
        )
        return connected_components(edges)


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances from unsigned fingerprints (rows) to pivots (columns)."""
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(NUM_PIVOTS)], np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_col = apply_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), utf8_text(), "bigint"
    )
    member = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), *alias_columns(document_key())
    )
    with Workspace(documents.sparkSession) as workspace:
        members = workspace.write(
            documents.select(
                member.alias("member"), fingerprint_col.alias("fingerprint")
            ).distinct()
        )
        fingerprints = workspace.write(members.select("fingerprint").distinct())
        roots = cluster_fingerprints(fingerprints, max_distance, cell_rows).toDF(
            "fingerprint", "root"
        )
        members = lookup_join(members, roots, "fingerprint", ["root"])
        members = members.withColumn("root", F.coalesce("root", "fingerprint"))
        representatives = members.groupBy("root").agg(F.min("member").alias("first"))
        return materialize(
            lookup_join(members, representatives, "root", ["first"]).selectExpr(
                *(f"member.{name}" for name in DOCUMENT_KEY),
                "fingerprint",
                "if(first.has_no_id, null, first._id) AS component_id",
                "member = first AS kept",
            )
        )


def _split_mask(mask: str, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    set_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit({mask}, bit) = 1)"
    )
    block_bits = f"filter({set_bits}, (bit, turn) -> turn % {num_blocks} = block)"
    block_mask = (
        f"aggregate({block_bits}, 0L, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {num_blocks - 1}), block -> {block_mask})")


def _split_cells(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "fingerprint", "cell", "explode(blocks) AS block"
    ).selectExpr("fingerprint", "xxhash64(cell, block, fingerprint & block) AS cell")


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints, node_ids = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        cell_ids = np.unique(batch["cell"].to_numpy(), return_inverse=True)[1]
        root_ids = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            fingerprints[node_ids].view(np.uint64), cell_ids, max_distance
        ):
            root_ids = merge_components(node_ids[left], node_ids[right], root_ids)
        edges = pa.record_batch({"node": fingerprints, "root": fingerprints[root_ids]})
        yield edges.filter(fingerprints != fingerprints[root_ids])


def _find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that share a cell and are within ``max_distance`` bits."""
    distances = compute_pivot_distances(fingerprints)
    # Sorting by cell and first pivot distance puts a row's candidates in a short range after it.
    sort_key = cell_ids * 4 * FINGERPRINT_BITS + distances[:, 0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    range_end = np.searchsorted(sort_key, sort_key + max_distance, side="right")
    rows, offset = np.arange(len(order)), 1
    while len(rows := rows[rows + offset < range_end[rows]]):
        left, right = order[rows], order[rows + offset]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        offset += 1

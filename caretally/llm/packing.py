"""Best-fit packing of token pieces into training sequences, in bulk-synchronous rounds.

Each round range-partitions and sorts the pending pieces together with the gaps (free space in open
sequences), largest first. Conceptually, a scan in that order pushes each gap onto a stack, and each
piece pops the top one: the smallest free gap that fits it. Pieces competing for the same gap are
assigned in sort order, with later pieces getting the next larger gaps.

The stack is never materialized. A piece matches the gap most recently pushed at the current stack
depth, so only that depth is needed for each row. It is derived from the row's rank in its partition
and a carry computed from the per-partition counts by size. Gaps are then updated, and unassigned
pieces are retried in the next round. The number of rounds depends on the length distribution, not
on the number of pieces.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.rows import columns_except, alias_columns
from caretally.operators.frames import create_literal_df, union_all
from caretally.scratch import Workspace, materialize

log = logging.getLogger(__name__)

# Each round's state has one row per pending piece, gap and newly placed piece.
_IS_PENDING = "sequence_id IS NULL"
_IS_GAP = "item IS NULL"
_IS_PLACED = "item IS NOT NULL AND sequence_id IS NOT NULL"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0, and no sequence exceeds ``capacity`` tokens.
    Pieces of equal length are assigned in input order, and duplicate rows are placed separately.
    Both columns are null for rows whose length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    payload = F.struct(
        *alias_columns(columns_except(pieces, ["sequence_id", "offset"]))
    )
    items = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("length").cast("bigint").alias("size"),
            payload.alias("own"),
        )
    )
    state = items.filter(F.col("size").between(1, capacity)).selectExpr(
        "item", "size", "bigint(null) AS sequence_id", "bigint(null) AS offset"
    )
    placed_dfs, num_sequences = [state.limit(0)], 0
    while True:
        pending_counts, gap_counts = _count_by_size(state, capacity)
        if not pending_counts.any():
            break
        num_new = _min_new_sequences(pending_counts, gap_counts)
        log.info(
            "Packing: %d pieces wait, opening %d sequences",
            pending_counts.sum(),
            num_new,
        )
        new_sequences = spark.range(num_sequences, num_sequences + num_new).select(
            F.col("id").alias("sequence_id"),
            F.lit(capacity).cast("bigint").alias("size"),
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new
        slots = _build_slots(
            union_all([state.filter(_IS_GAP), new_sequences]),
            pending_counts,
            gap_counts,
        )
        with Workspace(spark) as workspace:
            partitioned_df = workspace.write(
                _range_partition_by_size(union_all([slots, state.filter(_IS_PENDING)]))
            )
            state = materialize(
                _update_gaps(_assign_pieces_to_gaps(partitioned_df), capacity)
            )
        placed_dfs.append(state.filter(_IS_PLACED))
    placements = union_all(placed_dfs).drop("size")
    return items.join(placements, "item", "left").select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered ``ids``, ``length`` and ``pieces``.

    ``pieces`` records the document boundaries, which a trainer uses to build attention masks.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _count_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending pieces and the gaps of each size up to ``capacity``."""
    counts = np.zeros((2, capacity + 1), np.int64)
    counts_df = state.groupBy("size").agg(
        F.count_if(F.expr(_IS_PENDING)), F.count_if(F.expr(_IS_GAP))
    )
    for size, *size_counts in counts_df.collect():
        counts[:, size] = size_counts
    return counts[0], counts[1]


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, to avoid opening unnecessary ones.

    For any length, pieces at least that long need enough token capacity and enough slots in gaps at
    least that large. The bound is at least 1 whenever the longest piece fits in no gap.
    """
    sizes = np.arange(len(pending_counts))
    capacity = sizes[-1]
    lower_bound = 0
    for length in np.flatnonzero(pending_counts):
        token_deficit = (pending_counts - gap_counts)[length:] @ sizes[length:]
        slot_deficit = pending_counts[length:].sum() - gap_counts @ (sizes // length)
        lower_bound = max(
            lower_bound,
            -(-token_deficit // capacity),
            -(-slot_deficit // (capacity // length)),
        )
    return int(lower_bound)


def _build_slots(
    open_sequences: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Explode each usable gap into as many slots as fit the longest pending piece, at least one.

    This lets short pieces fill a sequence in one round. The limit on slots per gap stops growing
    once there is a slot for every piece.
    """
    min_length, max_length = map(int, np.flatnonzero(pending_counts)[[0, -1]])
    slots_by_size = np.arange(len(gap_counts)) // max_length
    max_slots = 1
    while (
        max_slots < slots_by_size[-1]
        and gap_counts @ np.minimum(slots_by_size, max_slots) < pending_counts.sum()
    ):
        max_slots *= 2
    slots_sql = (
        f"sequence(1, int(greatest(1, least(size DIV {max_length}, {max_slots}))))"
    )
    usable_gaps = open_sequences.filter(F.col("size") >= min_length)
    return usable_gaps.selectExpr(
        "sequence_id", "size", f"explode({slots_sql}) AS slot"
    )


def _range_partition_by_size(df: DataFrame) -> DataFrame:
    """Sort by descending size, gaps before pieces. Ids in the key avoid skew on common sizes."""
    return df.orderBy(
        F.desc("size"), F.asc_nulls_first("item"), "sequence_id", "slot"
    ).select(
        "item",
        "size",
        "sequence_id",
        "slot",
        F.expr(_IS_GAP).alias("is_gap"),
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("rank"),
    )


def _assign_pieces_to_gaps(partitioned_df: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its matching gap, and keep one row per gap."""
    run_keys = ["range", "size", "is_gap"]
    # Safe to collect: at most two rows per size plus one per partition, for any number of pieces.
    runs = partitioned_df.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    carries, depth = [], 0
    for row in sorted(runs.collect(), key=lambda row: row["first"]):
        carries.append({**row.asDict(), "carry": depth})
        depth = depth + row["n"] if row["is_gap"] else max(depth - row["n"], 0)
    schema = "range int, size bigint, is_gap boolean, first bigint, carry bigint"
    carries = create_literal_df(partitioned_df.sparkSession, carries, schema)

    # Gap depths start at 1. If the stack is empty, a piece gets its own window partition.
    row_depth = F.expr("if(is_gap, carry + (rank - first) + 1, carry - (rank - first))")
    stack_level = F.when(row_depth > 0, row_depth).otherwise(-F.col("rank"))
    matched_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy(stack_level).orderBy("rank")
    )
    sequence_id = F.when(F.col("is_gap"), F.col("sequence_id")).otherwise(
        matched_sequence_id
    )
    return (
        partitioned_df.join(F.broadcast(carries), run_keys)
        .select("item", "size", "slot", sequence_id.alias("sequence_id"))
        .filter("slot IS NULL OR slot = 1")
    )


def _update_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Append newly assigned pieces to each sequence and shrink its gap."""
    is_gap = F.expr(_IS_GAP)
    # Pending pieces have a null sequence_id, so partition them by item to avoid skew.
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(F.expr(_IS_PENDING), F.col("item"))
    )
    ordered_window = sequence_window.orderBy(F.asc_nulls_first("item"))
    used_tokens = F.when(is_gap, capacity - F.col("size")).otherwise(F.col("size"))
    offset = F.sum(used_tokens).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.when(is_gap, capacity - F.sum(used_tokens).over(full_window)).otherwise(
        F.col("size")
    )
    return matched_df.select(
        "item", size.alias("size"), "sequence_id", offset.alias("offset")
    )

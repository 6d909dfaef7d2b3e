"""Sharding by jump consistent hashing.

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table to
maintain. Going from n to n + 1 shards moves one row in n + 1, and only into the new shard. See
Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.rows import columns_except, alias_columns
from caretally.operators.joins import lookup_join
from caretally.scratch import materialize

# The multiplier of the algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = 2862933555777941757


class ShardWriteResult(NamedTuple):
    """The ``rows`` written to the shards, and a ``manifest`` with one row per file."""

    rows: DataFrame
    manifest: DataFrame


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard id for each 64-bit key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(_JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard id for a key of any type. All null keys map to the same shard."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(assign_shards, "int")(F.xxhash64(key))


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> ShardWriteResult:
    """Write ``df`` as Parquet under ``output_dir/shard=N``. The directory must not exist yet.

    Within a shard, rows are sorted by a hash of their key for a deterministic pseudorandom order.
    Multiple tasks write each shard, one range partition per task. Rows with equal or null keys are
    adjacent in one shard, in unspecified order, and can still be split across tasks.

    The returned rows are read back from the files, with their ``shard`` and ``slot`` (a contiguous,
    zero-based position in the shard). The manifest lists each file's ``shard``, ``file``, ``rows``
    and ``first_slot``. Empty shards have no directory.
    """
    sharded_df = df.select(
        *alias_columns(columns_except(df, ["shard", "slot"])),
        shard_for_key(key, num_shards).alias("shard"),
    )
    sort_keys = [F.col("shard"), F.xxhash64(F.lit("order"), key), F.col(key)]
    partitioned_df = sharded_df.repartitionByRange(*sort_keys, F.spark_partition_id())
    partitioned_df.sortWithinPartitions(*sort_keys).write.partitionBy("shard").parquet(
        output_dir
    )

    stored_df = df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
    file_metadata = stored_df.metadataColumn("_metadata")
    indexed_df = stored_df.select(
        F.struct(*alias_columns(columns_except(stored_df, ["shard"]))).alias("own"),
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("row_index"),
    )
    # Task numbers in file names can outgrow their five-digit padding, so sort by length first.
    file_window = Window.partitionBy("shard").orderBy(F.length("file"), "file")
    manifest = materialize(
        indexed_df.groupBy("shard", "file")
        .agg(F.count("*").alias("rows"))
        .withColumn("first_slot", F.sum("rows").over(file_window) - F.col("rows"))
    )
    joined_df = lookup_join(indexed_df, manifest, ["shard", "file"], ["first_slot"])
    return ShardWriteResult(
        joined_df.selectExpr("own.*", "shard", "first_slot + row_index AS slot"),
        manifest,
    )


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return rows whose ``shard`` differs from their ``new_shard`` when the shard count changes."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")

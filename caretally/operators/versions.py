"""Deduplicate rows by key.

Each task deduplicates its own rows first, so even a heavily skewed key sends only one row per
task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.operators.joins import split_by_bloom_filter


def latest(
    rows: DataFrame, *key: str, order: str = "row_no", by_key: bool = False
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Tied rows must be exact duplicates.

    Spark optimizes the rank filter into a window group limit that runs before the shuffle.

    Ids share a common prefix, which makes them slow to sort, so rows are sorted by the key's hash
    first. ``by_key`` leaves them partitioned and sorted by the key itself instead, which avoids
    another shuffle and sort when a one-to-one join on the key follows.
    """
    partition_cols = key if by_key else (F.hash(*key), *key)
    window = Window.partitionBy(*partition_cols).orderBy(F.desc(order))
    ranked_df = rows.select("*", F.row_number().over(window).alias("_rank"))
    return ranked_df.filter("_rank = 1").drop("_rank")


def deduplicate_keep_first(
    rows: DataFrame, key: str, order: str = "row_no"
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key and count the rest in ``dropped_rows``."""
    return (
        rows.groupBy(key)
        .agg(
            F.min_by(F.struct(*rows.columns), order).alias("first"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select("first.*", "dropped_rows")
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is guaranteed to be unique.

    Null keys compare equal. Only key hashes are shuffled, regardless of the row or duplicate count.
    """
    hashed_df = rows.withColumn("_key_hash", F.xxhash64(key))
    duplicate_hashes_df = (
        hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, ["_key_hash"]
    )
    return candidates_df.drop("_key_hash"), unique_df.drop("_key_hash")

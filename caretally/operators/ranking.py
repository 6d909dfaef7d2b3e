"""Rank rows globally without moving them all to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import MONEY_TYPE, total
from caretally.operators.frames import create_literal_df
from caretally.scratch import checkpointed

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def get_top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], running_amount: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` and ``row_count``. The ordering must have no ties.

    If ``running_amount`` names a non-null money column, also add its ``running_total``.

    Rows are range-partitioned, sorted and numbered within each partition. Checkpointing keeps the
    partition boundaries stable if an executor is lost. Only one summary row per shuffle partition
    is collected and broadcast, to give each partition its starting offsets.
    """
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1
    )
    sorted_df = checkpointed(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_place": local_row_number}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"),
        total(running_amount or F.lit(0), MONEY_TYPE).alias("amount"),
    )
    partition_stats = sorted(partition_stats.collect())
    row_offsets = accumulate((stats["rows"] for stats in partition_stats), initial=0)
    amount_offsets = accumulate(
        (stats["amount"] for stats in partition_stats), initial=0
    )
    offsets_df = create_literal_df(
        df.sparkSession,
        (
            {"_range": stats["_range"], "_rows_before": count, "_amount_before": amount}
            for stats, count, amount in zip(
                partition_stats, row_offsets, amount_offsets
            )
        ),
        f"_range int, _rows_before bigint, _amount_before {MONEY_TYPE}",
    )

    extra_cols = [
        F.lit(sum(stats["rows"] for stats in partition_stats))
        .cast("bigint")
        .alias("row_count")
    ]
    if running_amount:
        running_window = Window.partitionBy("_range").orderBy("_place")
        running_total = F.col("_amount_before") + F.sum(running_amount).over(
            running_window
        )
        extra_cols.append(running_total.cast(MONEY_TYPE).alias("running_total"))
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        F.expr("_rows_before + _place AS position"), *df.columns, *extra_cols
    )

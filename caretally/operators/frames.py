"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from caretally.functions.dates import days_of_year


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from a query plan literal, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    values = F.from_json(F.lit(json.dumps(rows, default=str)), ArrayType(struct_type))
    df = spark.range(1, numPartitions=1).select(F.inline(values))
    return df if rows else df.limit(0)


def calendar_days(spark: SparkSession, year: int) -> DataFrame:
    """Return one row for each ``day`` of the year."""
    return spark.range(1, numPartitions=1).select(
        F.explode(days_of_year(F.lit(year))).alias("day")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different numeric columns into one row."""
    unioned = union_all(metric_dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def count_rows_by_frame(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return each DataFrame's name in ``label_col`` and its row count in ``count_col``."""
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS {label_col}", "1 AS row")
        for name, df in dfs.items()
    ]
    # Include every name so that empty DataFrames still get a row with a zero count.
    names = create_literal_df(
        tagged_dfs[0].sparkSession, ({label_col: n} for n in dfs), f"{label_col} string"
    )
    return (
        union_all([*tagged_dfs, names])
        .groupBy(label_col)
        .agg(F.count("row").alias(count_col))
    )

"""Helpers for computing on narrow projections and joining the results back to the full rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caretally.operators.joins import lookup_join

# A word is a run of characters other than ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ("_id", "_content")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def utf8_text() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key(*extra_cols: Column) -> dict[str, Column]:
    """Build a non-null composite key that distinguishes documents even with null or duplicate ids.

    Rows share a key only if they have the same id, text and ``extra_cols``.
    """
    doc_id = F.col("doc_id").cast("bigint")
    content_hash = F.xxhash64(doc_id.isNull(), "text", *extra_cols)
    return dict(zip(DOCUMENT_KEY, (F.coalesce(doc_id, F.lit(0)), content_hash)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> dict[str, Column]:
    """Return the columns of ``df`` by name, except those whose lowercase name is in ``excluded``."""
    excluded = set(excluded)
    names = [name for name in df.columns if name.lower() not in excluded]
    return {name: F.col("`" + name.replace("`", "``") + "`") for name in names}


def join_results(
    df: DataFrame, join_key: Mapping[str, Column], results: DataFrame
) -> DataFrame:
    """Join the non-key columns of ``results``, which must be unique on ``join_key``, onto ``df``.

    Input columns use temporary aliases during the join to avoid name collisions.
    """
    result_cols = [name for name in results.columns if name not in join_key]
    passthrough_cols = columns_except(df, result_cols)
    temp_cols = {
        f"_own_{i}": column for i, column in enumerate(passthrough_cols.values())
    }
    joined_df = lookup_join(
        df.select(*alias_columns(temp_cols), *alias_columns(join_key)),
        results,
        list(join_key),
        result_cols,
    )
    return joined_df.select(*temp_cols, *result_cols).toDF(
        *passthrough_cols, *result_cols
    )


def apply_arrow_udf(func: Callable, values: Column, result_type: str) -> Column:
    """Apply a Python function element-wise to a non-null column using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(apply, spark_type)(values)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric ``key`` so that no key spans two batches."""
    buffered = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        if buffered is not None:
            split_index = int(
                np.searchsorted(buffered[key].to_numpy(), batch[key][0].as_py())
            )
            if split_index:
                yield buffered.slice(0, split_index)
            table = pa.concat_tables([buffered.slice(split_index), table])
        buffered = table
    if buffered is not None:
        yield buffered

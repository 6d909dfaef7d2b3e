"""Skew-tolerant joins for tables where one key holds a large share of the rows.

Only Bloom filters, whose size is bounded, are always broadcast. Spark broadcasts any other side
that is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys pushed down as a scan filter. Larger batches use an equivalent join.
MAX_FILTER_KEYS = 1000

# Up to this many rows, shuffling a table costs less than the extra stages that would avoid it.
SMALL_TABLE_MAX_ROWS = 100_000

# Maximum number of blocks in a Bloom filter. Each holds four 64-bit words, for 16 MB in total.
FILTER_BLOCKS = 1 << 19
_BLOOM_BLOCK_WORDS = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str] = (),
    *,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` and add the lookup's ``columns``. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A freshly deduplicated
    table is already partitioned by its key, which would prevent the split. The join therefore also
    compares a hash of the keys, using a different hash function from ``latest``. The result is the
    same, but the join gets its own partitioning and sorts faster.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_sought_{name}" for name in join_keys]
    lookup_df = lookup_df.selectExpr(
        *(f"{name} AS {alias}" for name, alias in zip(join_keys, lookup_keys)), *columns
    )
    hash_condition = (
        f"xxhash64({', '.join(join_keys)}) = xxhash64({', '.join(lookup_keys)})"
    )
    keys_match = F.expr(
        " AND ".join(
            [hash_condition, *(f"{a} = {b}" for a, b in zip(join_keys, lookup_keys))]
        )
    )
    joined_df = df.join(
        lookup_df, keys_match if condition is None else keys_match & condition, how
    )
    return joined_df.drop(*lookup_keys)


def filter_by_batch_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    nullable: bool = False,
) -> DataFrame:
    """Filter a large stored table to the keys in ``batch_df``, which should be cheap to read.

    A small batch is pushed down as a predicate on the first key column. If the table is sorted by
    the key, the rows scanned then scale with the batch size rather than the table size. A larger
    batch uses a Bloom filter, so that the rows shuffled scale with the batch size.
    """
    key_sample = batch_df.select(key[0]).take(MAX_FILTER_KEYS + 1)
    if len(key_sample) <= MAX_FILTER_KEYS:
        ids = {value for (value,) in key_sample}
        in_batch = F.col(key[0]).isin(sorted(ids - {None}))
        stored_df = stored_df.filter(
            in_batch | F.isnull(key[0]) if nullable and None in ids else in_batch
        )
        if len(key) == 1:
            return stored_df
    elif is_large(stored_df):
        candidates_df, _ = split_by_bloom_filter(stored_df, batch_df.select(*key), key)
        matched_df = _filter_by_key(
            candidates_df, batch_df.select(*key).distinct(), key, nullable, "inner"
        )
        return matched_df.select(stored_df.columns)
    return semi_join(stored_df, batch_df.select(*key).distinct(), key, nullable)


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify avoiding a shuffle. Assumes a cheap count."""
    return df.count() > SMALL_TABLE_MAX_ROWS


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *probe_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Each of ``probe_keys`` lists columns of ``df`` to test against a Bloom filter of ``keys_df``,
    using null-safe equality. The false positive rate is about 4% per probe with 20 million keys,
    and over half with 100 million. Verify the candidates with an inner or outer join: Spark would
    push a semi or anti join below the filter and shuffle every row.
    """
    dtypes = dict(df.dtypes)
    block, masks = _bloom_filter_bits(
        [
            f"try_cast({name} AS {dtypes[probe_col]})"
            for name, probe_col in zip(keys_df.columns, probe_keys[0])
        ]
    )
    bloom_df = keys_df.groupBy(F.expr(block)).agg(
        *(F.expr(f"bit_or({mask})") for mask in masks)
    )
    match_conditions = []
    for n, probe_key in enumerate(probe_keys):
        block, masks = _bloom_filter_bits(probe_key)
        words = [f"_word_{n}_{index}" for index in range(_BLOOM_BLOCK_WORDS)]
        broadcast_df = F.broadcast(bloom_df.toDF(f"_block_{n}", *words))
        df = df.join(broadcast_df, F.expr(f"{block} = _block_{n}"), "left")
        match_conditions.append(
            " AND ".join(f"({word} & {mask}) != 0" for word, mask in zip(words, masks))
        )
    is_candidate = F.expr(f"({' OR '.join(match_conditions)}) IS TRUE")
    return df.filter(is_candidate).select(*dtypes), df.filter(~is_candidate).select(
        *dtypes
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``right_df``. ``nullable`` enables null-safe equality.

    When ``right_df`` is a small batch, this filters a large stored table without shuffling it.
    """
    return _filter_by_key(left_df, right_df, key, nullable, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``right_df``. ``nullable`` enables null-safe equality."""
    return _filter_by_key(left_df, right_df, key, nullable, "left_anti")


def _bloom_filter_bits(key: Sequence[str]) -> tuple[str, list[str]]:
    """Return SQL for a key's Bloom filter block index and one single-bit mask per block word."""
    key_hash = f"xxhash64({', '.join(key)})"
    bit_offsets = (
        f"int(shiftright({key_hash}, {32 + 6 * n}) & 63)"
        for n in range(_BLOOM_BLOCK_WORDS)
    )
    return f"({key_hash} & {FILTER_BLOCKS - 1})", [
        f"shiftleft(1L, {offset})" for offset in bit_offsets
    ]


def _filter_by_key(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    nullable: bool,
    how: str,
) -> DataFrame:
    keys_df = right_df.selectExpr(*(f"{name} AS _sought_{name}" for name in key))
    eq_op = "<=>" if nullable else "="
    return left_df.join(
        keys_df, F.expr(" AND ".join(f"{n} {eq_op} _sought_{n}" for n in key)), how
    )

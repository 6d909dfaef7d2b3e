"""Parallel CSV reader that assigns sequential record numbers in files of any size.

Spark's built-in reader uses one task per file in multiline mode and provides no line numbers. This
reader processes file splits in parallel, in two passes. The first pass counts each split's records
for both possible initial states: outside and inside a quoted field. Those counts determine each
split's actual starting state, which the second pass uses to number its lines.
No global sort is needed, and only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.scratch import materialize

# Match a line that ends inside a quoted field. Only a quote at the start of a field opens one.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)

_COUNTS_SCHEMA = "file_name string, offset bigint, split bigint, records array<bigint>, open array<boolean>"
_NUMBERED_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string,"
    " offset bigint, place bigint, is_whole boolean"
)


class _SplitStart(NamedTuple):
    """A split's initial state: total preceding records, records in earlier files and quote state."""

    records: int
    of_earlier_files: int
    inside: bool


def read_records(
    spark: SparkSession, path: str, multi_line: bool, **options: object
) -> DataFrame:
    """Read records as ``file_name``, ``line_text``, per-file ``line_no`` and global ``line_id``.

    Both numbers start at 1, with files ordered by name. Lines end in LF or CRLF. With
    ``multi_line``, quoted fields may contain line breaks. ``options`` select the files to read.
    """
    line = F.col("value")
    lines_df = spark.read.text(path, lineSep="\n", **options).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        (
            F.lit(multi_line) & line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("opens"),
        (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays_open"),
        line.alias("line_text"),
    )
    starts = _compute_split_starts(
        lines_df.drop("line_text").mapInArrow(_count_records, _COUNTS_SCHEMA).collect()
    )
    numbered_df = materialize(
        lines_df.mapInArrow(
            partial(_number_lines, starts=starts), _NUMBERED_LINES_SCHEMA
        )
    )

    record_keys = ["line_id", "file_name", "line_no"]
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("offset", "place", "line_text"))
    )
    record_text = F.array_join(sorted_lines["line_text"], "\n").alias("line_text")
    records_df = numbered_df.filter("is_whole").select(*record_keys, "line_text")
    if multi_line:
        records_df = records_df.unionByName(
            numbered_df.filter("NOT is_whole").groupBy(*record_keys).agg(record_text)
        )
    return records_df.withColumn(
        "line_text", F.regexp_replace("line_text", r"\r\z", "")
    )


def _count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stats_by_split = {}
    for split_id, lines in _iter_batches_by_split(batches):
        (metadata,) = lines.select(["file_name", "offset", "split"])[:1].to_pylist()
        stats = stats_by_split.setdefault(
            split_id, {**metadata, "records": [0, 0], "open": [False, True]}
        )
        for initial_state in (0, 1):
            ends_in_quotes = _compute_quote_states(lines, stats["open"][initial_state])
            stats["records"][initial_state] += int((~ends_in_quotes).sum())
            stats["open"][initial_state] = bool(ends_in_quotes[-1])
    if stats_by_split:
        yield pa.RecordBatch.from_pylist(list(stats_by_split.values()))


def _compute_split_starts(split_stats: list) -> dict[int, _SplitStart]:
    starts = {}
    start = _SplitStart(0, 0, False)
    current_file = None
    for file_name, _, split_id, record_counts, ends_in_quotes in sorted(split_stats):
        if file_name != current_file:
            # A record with an unclosed quote is terminated at the end of its file.
            total = start.records + start.inside
            start = _SplitStart(total, total, False)
            current_file = file_name
        starts[split_id] = start
        completed_count = start.records + record_counts[start.inside]
        start = _SplitStart(
            completed_count, start.of_earlier_files, ends_in_quotes[start.inside]
        )
    return starts


def _number_lines(
    batches: Iterator[pa.RecordBatch], starts: Mapping[int, _SplitStart]
) -> Iterator[pa.RecordBatch]:
    state_by_split, line_index = {}, 0
    for split_id, lines in _iter_batches_by_split(batches):
        start = state_by_split.get(split_id, starts[split_id])
        ends_in_quotes = _compute_quote_states(lines, start.inside)
        completed_counts = start.records + np.cumsum(~ends_in_quotes)
        state_by_split[split_id] = _SplitStart(
            int(completed_counts[-1]), start.of_earlier_files, bool(ends_in_quotes[-1])
        )
        yield pa.record_batch(
            {
                "line_id": completed_counts + ends_in_quotes,
                "file_name": lines["file_name"],
                "line_no": completed_counts + ends_in_quotes - start.of_earlier_files,
                "line_text": lines["line_text"],
                "offset": lines["offset"],
                "place": line_index + np.arange(len(lines)),
                "is_whole": ~ends_in_quotes
                & ~np.append(start.inside, ends_in_quotes[:-1]),
            }
        )
        line_index += len(lines)


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial quote state."""
    opens, stays_open = (
        np.append(starts_in_quotes, lines[name].to_numpy(zero_copy_only=False))
        for name in ("opens", "stays_open")
    )
    # Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    return ((opens[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2 == 1)[
        1:
    ]


def _iter_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        split_ids = batch["split"].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1),
            len(split_ids),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield int(split_ids[start]), batch[start:end]

"""Column-wise suffix array construction for a string collection.

All strings are scanned right to left in lockstep. Each iteration inserts one suffix per string and
updates the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of the suffixes
inserted so far. Suffixes are never compared directly: a suffix's insert position and its LCPs with
adjacent rows are derived from the row of the suffix one symbol shorter. See Bauer, Cox, Rosone and
Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets" (2012).

The index is partitioned into segments by the first symbol of each suffix. An iteration reads a
segment file sequentially, merges in the new rows and writes a new file, so only one segment is in
memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

END = 0
ALPHABET_SIZE = 256
SEGMENT_ROWS = 1 << 18


class Segment(NamedTuple):
    """Sorted suffixes: start offset, LCP with the previous row, and preceding (BWT) symbol."""

    suffix: np.ndarray
    lcp: np.ndarray
    bwt: np.ndarray


_SEGMENT_DTYPES = Segment(np.dtype("<u4"), np.dtype("<u2"), np.dtype("u1"))


class _SuffixBatch(NamedTuple):
    """Suffixes to insert: start offset, target row, and LCPs with the rows above and below."""

    suffix: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _SuffixBatch:
        return _SuffixBatch(*(values[indexer] for values in self))


def build_index(
    text: np.ndarray, spill_dir: str | None = None, segment_rows: int = SEGMENT_ROWS
) -> Iterator[Segment]:
    """Build the suffix index of the strings in ``text`` and yield its segments in order.

    ``text`` is uint8, with ``END`` at the start and after every string. Each string must be shorter
    than 65,536 symbols. Common prefixes stop at string boundaries, and equal suffixes are ordered
    by offset. Segments spill to a temporary subdirectory of ``spill_dir`` that is removed
    afterwards, or stay in memory if ``spill_dir`` is not set.
    """
    ends = np.flatnonzero(text == END)[1:]
    frequency = np.bincount(text[1:], minlength=ALPHABET_SIZE)
    first_symbols = np.unique(
        _exclusive_cumsum(frequency) // segment_rows, return_index=True
    )[1]
    # Per-segment BWT symbol counts, and the number of suffixes starting with each symbol.
    bwt_counts = np.zeros((len(first_symbols), ALPHABET_SIZE), np.int64)
    bucket_sizes = np.zeros(ALPHABET_SIZE, np.int64)
    bucket_sizes[END] = len(ends)
    batch = _SuffixBatch(
        ends, np.arange(len(ends)), np.zeros_like(ends), np.zeros_like(ends)
    )

    with closing(
        _FileSegmentStore(spill_dir) if spill_dir else _InMemorySegmentStore()
    ) as store:
        while len(batch.row):
            segment_offsets = _exclusive_cumsum(bucket_sizes)[first_symbols]
            bounds = np.append(
                np.searchsorted(batch.row, segment_offsets), len(batch.row)
            )
            extended_batches = []
            for segment_id in np.flatnonzero(np.diff(bounds)):
                inserts = batch.take(slice(bounds[segment_id], bounds[segment_id + 1]))
                inserts = inserts._replace(
                    row=inserts.row - segment_offsets[segment_id]
                )
                symbols = text[inserts.suffix - 1]
                segment, is_new = _merge_suffixes(
                    store.take(segment_id), inserts, symbols
                )
                store.put(segment_id, segment)
                bwt_counts[segment_id] += np.bincount(symbols, minlength=ALPHABET_SIZE)
                extended = _extend_suffixes(
                    segment, is_new, inserts, bwt_counts[segment_id]
                )
                extended_batches.append(
                    extended._replace(
                        row=extended.row + bwt_counts[:segment_id].sum(0)[symbols]
                    )
                )
            bucket_sizes[1:] = bwt_counts.sum(0)[1:]
            batch = _next_suffix_batch(
                text,
                _SuffixBatch(*map(np.concatenate, zip(*extended_batches))),
                bucket_sizes,
            )
        yield from map(store.take, range(len(first_symbols)))


def _merge_suffixes(
    segment: Segment, inserts: _SuffixBatch, symbols: np.ndarray
) -> tuple[Segment, np.ndarray]:
    is_new = np.zeros(len(segment.bwt) + len(symbols), bool)
    is_new[inserts.row] = True
    is_old = ~is_new
    merged = Segment(*(np.empty(len(is_new), dtype) for dtype in _SEGMENT_DTYPES))
    for values, old_values, new_values in zip(
        merged, segment, (inserts.suffix, inserts.above, symbols)
    ):
        values[is_old] = old_values
        values[inserts.row] = new_values
    has_next = inserts.row + 1 < len(is_new)
    merged.lcp[inserts.row[has_next] + 1] = inserts.below[has_next]
    return merged, is_new


def _extend_suffixes(
    segment: Segment, is_new: np.ndarray, inserts: _SuffixBatch, counts: np.ndarray
) -> _SuffixBatch:
    """Extend each new suffix left by its BWT symbol, with ``row`` set to the symbol's segment rank.

    The extended suffix's neighbours come from the nearest rows with the same BWT symbol. Its LCP
    with each is 1 plus the minimum LCP over the intervening range. That minimum is 0 across
    segment boundaries.
    """
    symbols = segment.bwt[inserts.row]
    bwt_order = np.argsort(segment.bwt, kind="stable")
    sorted_pos = np.empty(len(symbols), np.int64)
    sorted_pos[np.argsort(symbols, kind="stable")] = np.flatnonzero(is_new[bwt_order])
    rank = sorted_pos - _exclusive_cumsum(counts)[symbols]
    lcp_above = np.ones_like(rank)
    lcp_below = np.ones_like(rank)
    lcp = np.append(segment.lcp, np.uint16(0))
    mask = rank > 0
    lcp_above[mask] += _range_min_lcp(
        lcp, bwt_order[sorted_pos[mask] - 1], inserts.row[mask]
    )
    mask = rank + 1 < counts[symbols]
    lcp_below[mask] += _range_min_lcp(
        lcp, inserts.row[mask], bwt_order[sorted_pos[mask] + 1]
    )
    return _SuffixBatch(inserts.suffix - 1, rank, lcp_above, lcp_below)


def _next_suffix_batch(
    text: np.ndarray, batch: _SuffixBatch, bucket_sizes: np.ndarray
) -> _SuffixBatch:
    """Convert ranks within each first-symbol bucket to global rows, dropping finished strings."""
    batch = batch.take(text[batch.suffix] != END)
    symbols = text[batch.suffix]
    batch.above[batch.row == 0] = 0
    batch.below[batch.row + 1 == bucket_sizes[symbols]] = 0
    rows = batch.row + _exclusive_cumsum(bucket_sizes)[symbols]
    return batch._replace(row=rows).take(np.argsort(symbols, kind="stable"))


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows, as a range minimum over the LCP array."""
    # reduceat also reduces the gaps between ranges. Reversing the range order avoids that work.
    bounds = np.stack([start_rows + 1, end_rows + 1], axis=1)[::-1].ravel()
    return np.minimum.reduceat(lcp, bounds)[::2][::-1]


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _empty_segment() -> Segment:
    return Segment(*(np.empty(0, dtype) for dtype in _SEGMENT_DTYPES))


class _InMemorySegmentStore:
    def __init__(self) -> None:
        self._segments: dict[int, Segment] = {}

    def put(self, segment_id: int, segment: Segment) -> None:
        self._segments[segment_id] = segment

    def take(self, segment_id: int) -> Segment:
        return self._segments.pop(segment_id, None) or _empty_segment()

    def close(self) -> None:
        self._segments.clear()


class _FileSegmentStore:
    """File-backed segment store. Each segment version is written once, read once and deleted."""

    def __init__(self, parent_dir: str) -> None:
        self._files, root = FileSystem.from_uri(parent_dir)
        self._own_folder = f"{root}/segments-{uuid.uuid4().hex}"
        self._files.create_dir(self._own_folder)
        self._rows: dict[int, int] = {}

    def put(self, segment_id: int, segment: Segment) -> None:
        self._rows[segment_id] = len(segment.bwt)
        with self._files.open_output_stream(
            self._path(segment_id), compression=None
        ) as file:
            for values in segment:
                file.write(values.data)

    def take(self, segment_id: int) -> Segment:
        if segment_id not in self._rows:
            return _empty_segment()
        path = self._path(segment_id)
        num_rows = self._rows.pop(segment_id)
        with self._files.open_input_stream(path, compression=None) as file:
            columns = [
                np.frombuffer(file.read(num_rows * dtype.itemsize), dtype)
                for dtype in _SEGMENT_DTYPES
            ]
        self._files.delete_file(path)
        return Segment(*columns)

    def close(self) -> None:
        self._files.delete_dir(self._own_folder)

    def _path(self, segment_id: int) -> str:
        return f"{self._own_folder}/{segment_id}-{self._rows[segment_id]}"

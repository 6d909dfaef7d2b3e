"""Exact substring deduplication using suffix arrays built column by column.

A *window* is a substring of ``min_bytes`` bytes. It is a duplicate if its suffix has a longest
common prefix (LCP) of at least that length with a neighbour in the suffix array. Building a single
array for the corpus column by column would take one iteration per byte of the longest document, so
the corpus is first partitioned into small collections of short strings, co-locating equal windows:

1. Each window selects an *anchor*, a long substring chosen by content alone (a minimizer).
   Consecutive windows with the same anchor position form a *fragment*. Equal windows have equal
   anchors.
2. A fragment with a unique anchor contains no duplicates. Identical fragments are duplicates in
   full, and only one representative is processed further. Both checks shuffle hashes, not text.
   Periodic text produces one fragment per period; these are collapsed into a few rows beforehand.
3. The distinct fragments of each anchor are indexed by :mod:`caretally.llm.collection_bwt`, with
   many anchors per collection, and the LCP values identify their duplicate windows.
4. A skewed anchor with too many distinct fragments for one collection, such as at the edges of a
   very common passage, is split by reprocessing its fragments with longer anchors. In the final
   pass the anchor is the whole window, so no fragments remain unresolved.

Fragments are treated as identical if two 64-bit hashes match: the anchor hash (``anchor``) and the
content hash (``shape``). All other comparisons are bytewise.

Windows of ``min_words`` words also go through the first two steps. Their distinct fragments are
then split into individual windows, which are compared by the same hashes without an index.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caretally.llm.collection_bwt import END, build_index
from caretally.llm.rows import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    alias_columns,
    utf8_text,
    rebatch_by_key,
)
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace, freeing_shuffles, get_scratch_uri, materialize

log = logging.getLogger(__name__)

# Window length minus anchor length, for each pass.
_SLACKS = (192, 16, 0)
_WINDOWS_PER_STRING = 32
# An offset within a text block and the hash of the bytes at that offset are packed into 32 bits.
_OFFSET_BITS = 15
_BYTES_PER_BLOCK = (1 << _OFFSET_BITS) - max(_SLACKS)
_FRAGMENTS_PER_BATCH = 1 << 16
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))

# ``base`` and ``start`` are the byte offsets of the source text and the fragment in the document.
# ``windows`` is the fragment's window count, and ``lead`` is the number of bytes before its anchor.
_TEXT_COLUMNS = [*DOCUMENT_KEY, "base"]
_POSITION_COLUMNS = ["start", "windows", "lead"]
_FRAGMENT_COLUMNS = [*_TEXT_COLUMNS, *_POSITION_COLUMNS, "anchor", "shape"]
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "windows"]
# Yields the positions, anchor hashes and content hashes of a text's fragments, one block at a time.
_Fragmenter = Callable[[bytes], Iterator[list[np.ndarray]]]

# 0xFE and 0xFF never occur in UTF-8. 0xFE replaces the zero byte, which is the index's string
# terminator. 0xFF prefixes a label, which is a placeholder for an anchor.
_ZERO_BYTE = b"\xfe"
_LABEL_FORMAT = b"\xff%06x"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int,
    *,
    min_words: int | None = None,
    mark_words: int | None = None,
    fragments_per_anchor: int = 256,
    in_memory: bool = False,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap. All are removed, including the first.
    Substrings never span documents and are matched against the input, not the remaining text.

    If ``min_words`` is set, duplicate sequences of that many words are also removed, regardless of
    byte length. Words are split on ASCII whitespace, ignoring its type and length.

    Adds ``removed``, the maximal removed spans as byte offsets ``start`` and ``end`` (exclusive),
    and ``kept_bytes``, the concatenated remainder. Texts shorter than the minimum match length are
    unchanged, and a null text produces no bytes. Duplicate rows match each other, so their text is
    removed entirely if it is long enough.

    If ``mark_words`` is set, also adds ``passages``: the maximal input spans covered by duplicate
    sequences of that many words, in the same format as ``removed``. Marking removes nothing.

    ``fragments_per_anchor`` limits the size of the groups a task processes and does not affect the
    result. Index files are written to the shared scratch directory. If ``in_memory`` is set (useful
    for storage where small files are slow) or PyArrow cannot access that directory, each task keeps
    its collection's index, a few MB, in memory instead.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    if mark_words is not None and mark_words < 1:
        raise ValueError("mark_words must be at least 1")
    spark = documents.sparkSession
    key = document_key()
    texts = documents.select(
        *alias_columns(key),
        F.lit(0).cast("bigint").alias("base"),
        utf8_text().alias("bytes"),
    )
    index_dir = None if in_memory else _get_index_dir(spark)
    with Workspace(spark) as workspace, freeing_shuffles(spark):
        if mark_words:
            marked_spans = _merge_runs(
                _find_repeated_word_spans(texts, mark_words, workspace), 1, "passages"
            )
        runs = []
        if min_words:
            # These lengths already include the min_bytes - 1 that _merge_runs adds, so subtract it.
            word_spans = _find_repeated_word_spans(texts, min_words, workspace)
            runs.append(
                word_spans.withColumn("windows", F.col("windows") - (min_bytes - 1))
            )
        for slack in sorted(
            {min(slack, min_bytes // 2) for slack in _SLACKS}, reverse=True
        ):
            fragmenter = partial(_byte_fragments, min_bytes=min_bytes, slack=slack)
            distinct_fragments, duplicate_runs = _deduplicate_fragments(
                texts, fragmenter, workspace
            )
            runs.append(duplicate_runs)
            if not slack:
                break
            candidates = workspace.write(
                _extract_candidate_fragments(distinct_fragments, texts, min_bytes)
            )
            is_skewed = F.col("shapes") > fragments_per_anchor
            runs.append(
                _find_repeated_runs(candidates.filter(~is_skewed), min_bytes, index_dir)
            )
            texts = candidates.filter(is_skewed).selectExpr(
                *DOCUMENT_KEY, "start AS base", "bytes"
            )
            if texts.isEmpty():
                break
        spans = _merge_runs(union_all(runs), min_bytes, "removed")
        spans = materialize(
            spans.join(marked_spans, list(key), "full") if mark_words else spans
        )
    return (
        join_results(documents, key, spans)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in spans.drop(*key).columns}
        )
        .withColumn("kept_bytes", utf8_text())
        .withColumn(
            "kept_bytes",
            F.array_join(_retained_substrings(F.col("kept_bytes")), "").cast("binary"),
        )
    )


def deduplicated_text() -> Column:
    """Return the ``text`` that remains after :func:`remove_duplicate_substrings`.

    Partial UTF-8 characters at span boundaries are dropped. A text with no removed spans is
    unchanged, and a null text stays null.
    """

    def trim_partial_characters(part: Column) -> Column:
        trimmed = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
        return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)

    # Wrap the text in a single-element array so it is converted once rather than once per part.
    parts = F.transform(
        F.array(utf8_text()), lambda content: _retained_substrings(content)
    )[0]
    retained_text = F.array_join(F.transform(parts, trim_partial_characters), "")
    return F.when(F.size("removed") > 0, retained_text).otherwise(F.col("text"))


def _get_index_dir(spark: SparkSession) -> str | None:
    index_dir = get_scratch_uri(spark)
    try:
        FileSystem.from_uri(index_dir)
    except (pa.ArrowException, OSError) as exc:
        log.warning(
            "Indexes stay in memory, because PyArrow cannot open %s: %s", index_dir, exc
        )
        return None
    return index_dir


def _retained_substrings(content: Column) -> Column:
    """Return the substrings between ``removed`` spans. They may start or end mid-character."""
    starts = F.array_prepend(F.col("removed.end"), F.lit(0))
    ends = F.array_append(F.col("removed.start"), F.length(content))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the spans covered by duplicate word windows, with their byte length in ``windows``."""
    fragmenter = partial(
        _word_fragments, min_words=min_words, slack=min(max(_SLACKS), min_words // 2)
    )
    distinct_fragments, fragment_runs = _deduplicate_fragments(
        texts, fragmenter, workspace
    )
    candidates = _extract_candidate_fragments(distinct_fragments, texts, min_bytes=1)
    candidates = workspace.write(
        candidates.selectExpr(*DOCUMENT_KEY, "start AS base", "bytes")
    )
    fragmenter = partial(_word_windows, min_words=min_words)
    distinct_windows, window_runs = _deduplicate_fragments(
        candidates, fragmenter, workspace
    )
    workspace.release(distinct_fragments, candidates, distinct_windows)
    return fragment_runs.union(window_runs)


def _deduplicate_fragments(
    texts: DataFrame, cut: _Fragmenter, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fragments with shared anchors and the runs of all duplicate fragments."""
    fragments = _fragments_sharing_anchors(texts, cut, workspace)
    distinct_fragments = workspace.write(_deduplicate_by_content(fragments))
    duplicates = lookup_join(
        fragments,
        distinct_fragments.filter("copies > 1"),
        ["anchor", "shape"],
        how="semi",
    )
    runs = workspace.write(duplicates.select(*_RUN_COLUMNS))
    workspace.release(fragments)
    return distinct_fragments, runs


def _fragments_sharing_anchors(
    texts: DataFrame, cut: _Fragmenter, workspace: Workspace
) -> DataFrame:
    fragment_partition = partial(_fragment_texts, cut=cut)
    fragments = workspace.write(
        texts.mapInArrow(fragment_partition, _bigint_schema(_FRAGMENT_COLUMNS))
    )
    shared_anchors = fragments.groupBy("anchor").count().filter("count > 1")
    matched_fragments = workspace.write(
        lookup_join(fragments, shared_anchors, "anchor", how="semi")
    )
    workspace.release(fragments)
    return matched_fragments


def _deduplicate_by_content(fragments: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct fragment, with its count in ``copies``."""
    first = F.min(F.struct(*_TEXT_COLUMNS, *_POSITION_COLUMNS)).alias("first")
    distinct_fragments = fragments.groupBy("anchor", "shape").agg(
        F.count("*").alias("copies"), first
    )
    return distinct_fragments.select("anchor", "shape", "copies", "first.*")


def _extract_candidate_fragments(
    distinct_fragments: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the ``bytes`` of the distinct fragments whose anchor still has unresolved windows."""
    unresolved_anchors = (
        distinct_fragments.groupBy("anchor")
        .agg(F.count("*").alias("shapes"), F.min("copies").alias("fewest"))
        .filter("shapes > 1 AND fewest = 1")
    )
    candidates_by_text = (
        lookup_join(
            distinct_fragments, unresolved_anchors, "anchor", ["shapes"], how="inner"
        )
        .groupBy(*_TEXT_COLUMNS)
        .agg(
            F.collect_list(F.struct("anchor", "shapes", *_POSITION_COLUMNS)).alias(
                "wanted"
            )
        )
    )
    content = f"substring(bytes, int(start - base + 1), int(windows + {min_bytes - 1})) AS bytes"
    return (
        lookup_join(texts, candidates_by_text, _TEXT_COLUMNS, ["wanted"], how="inner")
        .select(*_TEXT_COLUMNS, "bytes", F.inline("wanted"))
        .selectExpr(*DOCUMENT_KEY, "anchor", "shapes", *_POSITION_COLUMNS, content)
        .distinct()
    )


def _find_repeated_runs(
    fragments: DataFrame, min_bytes: int, index_dir: str | None
) -> DataFrame:
    """Find runs of duplicate windows, building one index per batch of complete anchor groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in rebatch_by_key(batches, "anchor"):
            yield from _search_collection(collection, min_bytes, index_dir).to_batches()

    by_anchor = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_partition, _bigint_schema(_RUN_COLUMNS))


def _search_collection(
    collection: pa.Table, min_bytes: int, index_dir: str | None
) -> pa.Table:
    context_bytes = min(_WINDOWS_PER_STRING, min_bytes) - 1
    strings, origins = _build_labelled_strings(collection, min_bytes, context_bytes)
    text = np.frombuffer(bytes([END]).join([b"", *strings, b""]), np.uint8)

    is_duplicate = np.zeros(len(text), bool)
    for segment in build_index(text, index_dir):
        rows = np.flatnonzero(segment.lcp >= context_bytes + len(_LABEL_FORMAT % 0))
        is_duplicate[segment.suffix[rows]] = is_duplicate[segment.suffix[rows - 1]] = (
            True
        )

    run_starts, run_ends = (np.flatnonzero(np.diff(is_duplicate)) + 1).reshape(-1, 2).T
    string_starts = np.flatnonzero(text == END) + 1
    string_idx = np.searchsorted(string_starts, run_starts, side="right") - 1
    fragment_idx, window_offsets = origins[string_idx].T
    starts = (
        collection["start"].to_numpy()[fragment_idx]
        + window_offsets
        + run_starts
        - string_starts[string_idx]
    )
    doc_keys = collection.select(DOCUMENT_KEY).take(fragment_idx)
    return pa.table([*doc_keys.columns, starts, run_ends - run_starts], _RUN_COLUMNS)


def _build_labelled_strings(
    collection: pa.Table, min_bytes: int, context_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the strings to index, with the fragment index and first window offset of each.

    Indexing takes one iteration per byte of the longest string, so fragments are split at fixed
    offsets from their anchor into chunks of a few windows. The windows in a chunk overlap in a long
    substring (the core), which is replaced with a short label that preserves window equality.
    Chunks with a unique core are skipped.
    """
    chunks_by_core = defaultdict(list)
    fragments = zip(
        *collection.select(["bytes", "lead", "windows"]).to_pydict().values()
    )
    for fragment_idx, (content, anchor_offset, num_windows) in enumerate(fragments):
        content = content.replace(bytes([END]), _ZERO_BYTE)
        for core_start in range(
            anchor_offset % (context_bytes + 1),
            num_windows + context_bytes,
            context_bytes + 1,
        ):
            core_end = core_start + min_bytes - context_bytes
            first_window = max(core_start - context_bytes, 0)
            last_window = min(core_start, num_windows - 1)
            context = (
                content[first_window:core_start],
                content[core_end : last_window + min_bytes],
            )
            chunks_by_core[content[core_start:core_end]].append(
                (context, (fragment_idx, first_window))
            )

    strings, origins = [], []
    for label, chunks in enumerate(
        chunks for chunks in chunks_by_core.values() if len(chunks) > 1
    ):
        strings += [(_LABEL_FORMAT % label).join(context) for context, _ in chunks]
        origins += [origin for _, origin in chunks]
    return strings, np.array(origins, np.int64).reshape(-1, 2)


def _merge_runs(runs: DataFrame, min_bytes: int, output_col: str) -> DataFrame:
    """Merge each document's runs of duplicate windows into maximal spans in ``output_col``."""
    span = f"struct(int(start) AS start, int(start + windows + {min_bytes - 1}) AS end)"
    # With starts and ends sorted separately, a gap occurs where a start exceeds the previous end.
    merged_starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    merged_ends = (
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1])"
    )
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (a, b) -> struct(a AS start, b AS end))"
    return (
        runs.groupBy(*DOCUMENT_KEY)
        .agg(F.expr(f"collect_set({span}) AS spans"))
        .selectExpr(
            "*", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
        )
        .selectExpr(*DOCUMENT_KEY, f"{merged_spans} AS {output_col}")
    )


def _fragment_texts(
    batches: Iterator[pa.RecordBatch], cut: _Fragmenter
) -> Iterator[pa.RecordBatch]:
    """Yield batches of fragment metadata. Long texts are processed in blocks to bound memory."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for *key, base, content in zip(
            *batch.select(_TEXT_COLUMNS).to_pydict().values(), batch["bytes"]
        ):
            for starts, *rest in cut(content.as_py()):
                fragments = np.empty((len(_FRAGMENT_COLUMNS), len(starts)), np.int64)
                for field_idx, values in enumerate([*key, base, starts + base, *rest]):
                    fragments[field_idx] = values
                buffer.append(fragments)
                num_buffered += len(starts)
                if num_buffered >= _FRAGMENTS_PER_BATCH:
                    yield pa.record_batch(list(np.hstack(buffer)), _FRAGMENT_COLUMNS)
                    buffer, num_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), _FRAGMENT_COLUMNS)


def _byte_fragments(
    content: bytes, min_bytes: int, slack: int
) -> Iterator[list[np.ndarray]]:
    for offset in range(0, len(content) - min_bytes + 1, _BYTES_PER_BLOCK):
        block = content[offset : offset + _BYTES_PER_BLOCK + min_bytes - 1]
        starts, *rest = _fragment_block(block, min_bytes, slack)
        yield [starts + offset, *rest]


def _word_fragments(
    content: bytes, min_words: int, slack: int
) -> Iterator[list[np.ndarray]]:
    """Yield word-window fragments, with byte offsets and the full byte length in ``windows``."""
    word_spans = _word_offsets(content)
    for offset in range(0, len(word_spans) - min_words + 1, _BYTES_PER_BLOCK):
        word_starts, word_ends = word_spans[
            offset : offset + _BYTES_PER_BLOCK + min_words - 1
        ].T
        block = b" ".join(content[word_starts[0] : word_ends[-1]].split()) + b" "
        block_offsets = np.append(0, np.cumsum(word_ends - word_starts + 1))
        anchor_words = min_words - slack
        prefixes = _anchor_prefixes(block, 2 * anchor_words)[
            block_offsets[:-anchor_words]
        ]
        starts, ends, anchor_starts = _pick_anchors(prefixes, slack)
        # Exclude the trailing space so the two hashes differ when an anchor spans a whole window.
        anchor_hashes = _hash_slices(
            block,
            block_offsets[anchor_starts],
            block_offsets[anchor_starts + anchor_words] - 1,
        )
        content_hashes = _hash_slices(
            block, block_offsets[starts], block_offsets[ends + (min_words - 1)]
        )
        # Single-word windows do not overlap, so collapsing them would also remove the whitespace.
        rows = (
            _select_fragments_to_emit(anchor_hashes, content_hashes)
            if min_words > 1
            else np.arange(len(starts))
        )
        byte_starts = word_starts[starts[rows]]
        byte_ends = word_ends[np.append(starts[rows[1:]], ends[-1]) + (min_words - 2)]
        yield [
            byte_starts,
            byte_ends - byte_starts,
            word_starts[anchor_starts[rows]] - byte_starts,
            anchor_hashes[rows],
            content_hashes[rows],
        ]


def _word_windows(fragment: bytes, min_words: int) -> Iterator[list[np.ndarray]]:
    """Emit each word window as its own fragment and anchor. Few windows reach this stage."""
    words = fragment.split()
    word_spans = _word_offsets(fragment)
    windows = [
        b" ".join(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
    ]
    hashes = [
        [xxh3_64_intdigest(window + suffix) for window in windows]
        for suffix in (b"", b" ")
    ]
    anchor_hashes, content_hashes = np.array(hashes, np.uint64).view(np.int64)
    starts = word_spans[: len(windows), 0]
    ends = word_spans[min_words - 1 :, 1]
    yield [
        starts,
        ends - starts,
        np.zeros(len(windows), np.int64),
        anchor_hashes,
        content_hashes,
    ]


def _word_offsets(content: bytes) -> np.ndarray:
    """Return the start and end (exclusive) byte offsets of each word."""
    in_word = np.frombuffer((b" %b " % content).translate(_IS_WORD_BYTE), bool)
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)


def _fragment_block(block: bytes, min_bytes: int, slack: int) -> list[np.ndarray]:
    """Return each fragment's start, window count, anchor offset, anchor hash and content hash."""
    anchor_bytes = min_bytes - slack
    starts, ends, anchor_starts = _pick_anchors(
        _anchor_prefixes(block, anchor_bytes), slack
    )
    anchor_hashes = _hash_slices(block, anchor_starts, anchor_starts + anchor_bytes)
    content_hashes = _hash_slices(block, starts, ends + (min_bytes - 1))
    rows = _select_fragments_to_emit(anchor_hashes, content_hashes)
    num_windows = np.append(starts[rows[1:]], ends[-1]) - starts[rows]
    return [
        starts[rows],
        num_windows,
        (anchor_starts - starts)[rows],
        anchor_hashes[rows],
        content_hashes[rows],
    ]


def _anchor_prefixes(block: bytes, anchor_bytes: int) -> np.ndarray:
    """Return up to eight leading bytes of each substring of length ``anchor_bytes`` as a uint64."""
    prefixes = np.ndarray(
        len(block) - anchor_bytes + 1, "<u8", block + bytes(7), strides=1
    )
    return prefixes & np.uint64((1 << 8 * min(anchor_bytes, 8)) - 1)


def _pick_anchors(
    prefixes: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's start and end (exclusive) window indices and its anchor position."""
    # The anchor starts at the eight-byte prefix with the lowest hash, taking the leftmost on ties.
    hashes = (prefixes * np.uint64(0x9E3779B97F4A7C15) >> 32 + _OFFSET_BITS).astype(
        np.uint32
    )
    minimizers = hashes << _OFFSET_BITS | np.arange(len(prefixes), dtype=np.uint32)
    lookahead = 0
    while lookahead < slack:
        step = min(lookahead + 1, slack - lookahead)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        lookahead += step

    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    starts, ends = bounds[:-1], bounds[1:]
    return starts, ends, (minimizers[starts] & (1 << _OFFSET_BITS) - 1).astype(np.int64)


def _select_fragments_to_emit(
    anchor_hashes: np.ndarray, content_hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of the fragments to emit. Each row covers the windows up to the next row.

    Two occurrences are enough to detect a duplicate fragment, so later ones are always removed.
    When those are adjacent, as in a line of dashes or a repeated phrase, they collapse into one row.
    """
    order = np.lexsort([anchor_hashes, content_hashes])
    later, earlier = order[2:], order[:-2]
    is_known_duplicate = np.zeros(len(order), bool)
    is_known_duplicate[later] = (content_hashes[later] == content_hashes[earlier]) & (
        anchor_hashes[later] == anchor_hashes[earlier]
    )
    return np.flatnonzero(
        np.append(True, ~(is_known_duplicate[1:] & is_known_duplicate[:-1]))
    )


def _hash_slices(block: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(block[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _bigint_schema(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)

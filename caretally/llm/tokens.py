"""Tokenize documents and split them into pieces that each fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caretally.llm.rows import text_or_empty

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXTS_PER_CALL = 256
_BYTES_PER_BATCH = 8 << 20
# Approximate size limit of each worker's word-to-token-ids cache. Entries are never evicted.
_MAX_CACHE_BYTES = 32 << 20

# Common trailing punctuation, and a single-token separator that almost never occurs in text.
_TRAILING_MARKS = ".,;:!?%$&*#"
_SEPARATOR = "\x01"


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    *,
    uncased_words: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``max_length`` ids.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Other columns are dropped.
    A null or empty text produces only ``end_id``, and duplicate rows produce duplicate pieces.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file and is only needed on the driver.
    Set ``uncased_words`` if the tokenizer ignores case and whitespace and encodes each run of
    letters independently. The ids are the same, but workers cache them to avoid re-encoding words.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers cache broadcast values across tasks, so an encoder stored in one is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", _CachingEncoder(broadcast_state.value["definition"])
        )
        encode = encoder.word_by_word if uncased_words else encoder.whole_texts
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy())
                // _BYTES_PER_BATCH
            )
            for start, num_rows in zip(
                *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
            ):
                doc_ids, texts = batch.slice(start, num_rows).columns
                yield _split_into_pieces(doc_ids, encode(texts), end_id, max_length)
        # The worker is reused, so Arrow would otherwise retain freed memory through later stages.
        pa.default_memory_pool().release_unused()

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.toDF("doc_id", "text").mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    start = piece_idx * max_length
    length = np.minimum(doc_lengths[doc_idx] - start, max_length)
    byte_offsets = (np.append(0, np.cumsum(length)) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._definition)

    def whole_texts(self, texts: pa.Array) -> pa.ListArray:
        return _encode_in_blocks(
            texts, lambda block: pa.array(self._encode(block), _ID_LIST_TYPE)
        )

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        return _encode_distinct_words(texts, self._spellings)

    def _spellings(self, words: pa.Array) -> pa.ListArray:
        """Normalize and encode words so that 'Word,' and 'word.' share the cached 'word'."""
        is_alpha = pc.ascii_is_alpha(pc.ascii_rtrim(words, _TRAILING_MARKS))
        words = pc.if_else(is_alpha, pc.ascii_lower(words), words)
        words = pc.replace_substring_regex(
            words, rf"([a-zà-ö])([{_TRAILING_MARKS}])", r"\1 \2"
        )
        return _encode_distinct_words(words, self._recall_or_encode)

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._known
        words = words.cast(pa.string())
        input_idx = pc.index_in(cached_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        )
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [cached_ids, _encode_in_blocks(new_words, self._encode_joined)]
        )
        if cached_words.nbytes + cached_ids.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_idx)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string for speed, then split the token ids by word."""
        ids = np.array(*self._encode([f" {_SEPARATOR} ".join([*words, ""])]), np.uint32)
        separator_idx = np.flatnonzero(ids == ids[-1])
        if len(separator_idx) != len(words):
            return pa.array(self._encode(words), _ID_LIST_TYPE)
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _encode_in_blocks(
    texts: pa.Array, encode: Callable[[list[str]], pa.ListArray]
) -> pa.ListArray:
    starts = range(0, len(texts), _TEXTS_PER_CALL)
    blocks = [
        encode(texts.slice(start, _TEXTS_PER_CALL).to_pylist()) for start in starts
    ]
    return pa.concat_arrays([pa.array([], _ID_LIST_TYPE), *blocks])

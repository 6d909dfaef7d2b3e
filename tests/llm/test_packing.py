from __future__ import annotations

import bisect
import logging
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from caretally.llm.packing import assemble_sequences, pack
from caretally.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "uncased_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_pieces_match_full_text_tokenization(spark, name, uncased_words):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x01\x00\x1c\x85\xa0\u2003.,!'#1éİΣ😀",
        "J\u030c",
        "\u0301",
        "'S",
        "'re",
        "It",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "word", "WORD,"]
    texts = [None, "", " \n ", generate_prose(rng, 30_000), "x" * 3000]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "piece", "ids")

    pieces = tokenize_documents(
        docs, get_tokenizer_path(name), 1, 64, uncased_words=uncased_words
    ).collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert sorted(map(tuple, pieces)) == expected


def test_packing_is_within_one_percent_of_sequential_best_fit(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(4.5, 0.9)) + 1, 512) for _ in range(3000)]
    pieces = spark.createDataFrame(
        [(n,) for n in [*lengths, None, 0, 513]], "length bigint"
    )

    rows = pack(with_conflicting_columns(pieces, "OFFSET", "size"), 512).collect()

    packed_rows = [row for row in rows if row.sequence_id is not None]
    assert (
        sorted(row.length for row in packed_rows) == sorted(lengths)
        and len(rows) == 3003
    )
    assert count_valid_sequences(packed_rows, 512) <= 1.01 * sequential_best_fit(
        lengths, 512
    )
    assert preserves_conflicting_columns(rows)


def test_assigns_each_piece_to_best_fit_sequence(spark):
    pieces = spark.createDataFrame(
        [(n,) for n in (70, 60, 55, 40, 30, 30)], "length bigint"
    )
    sequences = defaultdict(list)
    for row in pack(pieces, 100).orderBy("offset").collect():
        sequences[row.sequence_id].append(row.length)
    assert sorted(sequences.values()) == [[55, 30], [60, 40], [70, 30]]


@pytest.mark.parametrize(("length", "sequences"), [(1, 5), (400, 2500), (1000, 5000)])
def test_equal_lengths_are_packed_optimally_in_one_round(
    spark, caplog, length, sequences
):
    with caplog.at_level(logging.INFO, "caretally.llm.packing"):
        rows = pack(spark.range(5000).selectExpr(f"{length} AS length"), 1000).collect()
    assert (len(rows), count_valid_sequences(rows, 1000)) == (5000, sequences)
    assert caplog.text.count("pieces wait") == 1


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [(1, "one two three " * 6), (2, "four"), (2, "four"), (None, None)]
    pieces = tokenize_documents(documents(spark, texts), get_tokenizer_path(), 1, 8)

    sequences = assemble_sequences(pack(pieces, 8)).collect()

    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in sequences
        for piece in row.pieces
    ]
    expected = map(tuple, pieces.select("doc_id", "piece", "ids").collect())
    assert sorted(unpacked, key=str) == sorted(expected, key=str)
    assert [row.length for row in sequences] == [8, 8, 8]


def test_empty_corpus_returns_no_pieces(spark):
    packed = pack(
        tokenize_documents(documents(spark, []), get_tokenizer_path(), 1, 8), 8
    )
    assert packed.columns[-2:] == ["sequence_id", "offset"] and packed.isEmpty()

from __future__ import annotations

import os.path
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm.collection_bwt import build_index
from caretally.llm.suffix_dedup import (
    _fragment_block,
    deduplicated_text,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict


def assert_valid_suffix_array(
    strings: list[bytes], spill_dir: str | None, segment_rows: int
):
    text = b"\0".join([b"", *strings, b""])
    segments = list(build_index(np.frombuffer(text, np.uint8), spill_dir, segment_rows))
    suffix_array, lcp, bwt = (
        np.concatenate(column).tolist() for column in zip(*segments)
    )

    expected = sorted((text[n : text.index(0, n)], n) for n in range(1, len(text)))
    assert suffix_array == [n for _, n in expected]
    assert bwt == [text[n - 1] for _, n in expected]
    suffixes = [suffix for suffix, _ in expected]
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcé", max_size=12).map(str.encode), max_size=8),
    st.integers(1, 40),
)
def test_build_index_sorts_all_suffixes(strings, segment_rows):
    assert_valid_suffix_array(strings, None, segment_rows)


def test_disk_backed_build_is_correct_and_removes_spill_files(tmp_path):
    rng = random.Random(0)
    strings = [generate_prose(rng, 20).encode() for _ in range(20)] * 2 + [b"a" * 300]
    assert_valid_suffix_array(strings, tmp_path.as_uri(), 500)
    assert not list(tmp_path.iterdir())


def brute_force_dedup(texts: list[str | None], min_bytes: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[n : n + min_bytes] for c in contents for n in range(len(c) - min_bytes + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for n in range(len(content) - min_bytes + 1):
            if counts[content[n : n + min_bytes]] > 1:
                mask[n : n + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        results.append(([run.span() for run in re.finditer(b"x+", mask)], kept_bytes))
    return results


def brute_force_passages(texts: list[str | None], min_words: int) -> list[list[tuple]]:
    occurrences = {}
    contents = [(text or "").encode() for text in texts]
    for row_index, content in enumerate(contents):
        tokens = list(re.finditer(rb"\S+", content))
        for first, last in zip(tokens, tokens[min_words - 1 :]):
            start, end = first.start(), last.end()
            occurrences.setdefault(tuple(content[start:end].split()), []).append(
                (row_index, start, end)
            )
    masks = [bytearray(len(content)) for content in contents]
    for row_index, start, end in (
        span for spans in occurrences.values() if len(spans) > 1 for span in spans
    ):
        masks[row_index][start:end] = b"x" * (end - start)
    return [[run.span() for run in re.finditer(b"x+", mask)] for mask in masks]


@pytest.mark.parametrize(
    ("size", "per_anchor"), [(400, 256), (400, 3), (11, 4), (1, 4)]
)
def test_substring_dedup_matches_brute_force(spark, size, per_anchor):
    rng = random.Random(size)
    shared_text = generate_prose(rng, 120)
    source = generate_prose(rng, 900).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "ab\0" * 300,
        generate_prose(rng, 25_000),
    ]
    texts += [
        generate_prose(rng, 30) + shared_text + generate_prose(rng, rng.randint(0, 30))
        for _ in range(25)
    ]
    # Add duplicates just below, at and just above the length threshold, plus one split across two documents.
    for start, length in ((0, 399), (500, 400), (1000, 401)):
        texts += [
            f"{delimiter}{source[start : start + length]}{delimiter}"
            for delimiter in "<>"
        ]
    texts += [
        source[2000:2600],
        source[2000:2300],
        source[2300:2600],
        source[3000:3500] * 2,
    ]
    texts += [
        texts[7][62_000:66_000].replace("ka ", "ko ", 3),
        "😀" * 99 + "é" + "😁" * 99,
    ]
    ids = [*range(len(texts)), 1, None, None, 500, 500]
    texts += [
        generate_prose(rng, 90),
        generate_prose(rng, 90),
        shared_text,
        *[generate_prose(rng, 90)] * 2,
    ]
    input_df = documents(spark, zip(ids, texts, range(len(texts))), "place int")

    result = remove_duplicate_substrings(
        with_conflicting_columns(input_df, "removed"),
        size,
        fragments_per_anchor=per_anchor,
    )

    result = sorted(result.collect(), key=lambda row: row.place)
    assert [(row.removed, row.kept_bytes) for row in result] == brute_force_dedup(
        texts, size
    )
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize("period", [b"-", b"buy now ", b"=" * 30 + b"\n"])
def test_periodic_text_fragment_count_is_independent_of_length(period):
    short_text, long_text = (period * (size // len(period)) for size in (3000, 30_000))
    starts, window_counts, *_ = _fragment_block(long_text, 400, 192)
    assert len(starts) == len(_fragment_block(short_text, 400, 192)[0])
    assert [*starts, len(long_text) - 399] == [0, *np.cumsum(window_counts)]


def test_removes_periodic_runs_and_preserves_surrounding_text(spark):
    rng = random.Random(5)
    texts = ["-" * 70_000 + "!" + "-" * 399]
    for size in (1, 2, 9, 31, 192, 193, 194, 450):
        period = generate_prose(rng, 120)[:size]
        runs = [(period * 3000)[:length] for length in (399 + size, 400 + size, 3000)]
        texts += [
            generate_prose(rng, 70) + run + generate_prose(rng, 70) for run in runs
        ]
        texts.append(
            generate_prose(rng, 5).join([runs[-1]] * 2) + generate_prose(rng, 70)
        )

    result = (
        remove_duplicate_substrings(documents(spark, enumerate(texts)), 400)
        .orderBy("doc_id")
        .collect()
    )

    assert [(row.removed, row.kept_bytes) for row in result] == brute_force_dedup(
        texts, 400
    )


def test_deduplicated_text_drops_partial_utf8_characters(spark):
    # In UTF-8, é and è share their first byte; é and © share their last byte.
    texts = ["1é shared part é2", "3© shared part è4", None, "\ufffd alone"]
    result_df = remove_duplicate_substrings(documents(spark, enumerate(texts)), 12)
    assert collect_as_dict(
        result_df.withColumn("kept", deduplicated_text()),
        "doc_id",
        "kept",
        "kept_bytes",
    ) == {
        0: ("12", b"1\xc3\xa92"),
        1: ("34", b"3\xc2\xa84"),
        2: (None, b""),
        3: (texts[3], texts[3].encode()),
    }


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, []), 400).isEmpty()


@pytest.mark.parametrize("min_words", [1, 7, 51])
def test_removes_both_word_level_and_byte_level_duplicates(spark, min_words):
    rng = random.Random(min_words)
    words = rng.choices(["a", "é", "no", "\0", "word", "longer"], k=34_000)
    word_lists = [
        words,
        words[32_550:32_650],
        ["ha", "ho"] * 40,
        words[:51],
        words[-51:],
        words[900:950],
    ]
    word_lists += [
        words[n : n + rng.randint(40, 130)] + [f"x{n}"] for n in range(2000, 4000, 37)
    ]
    texts = [" ".join(word_list) for word_list in word_lists] + [
        "\t\n".join(words[500:560]) + " ",
        "",
        " ",
    ]
    rows = [*enumerate(texts), *[(None, " ".join(f"w{n}" for n in range(55)))] * 2]

    occurrences = {}
    for row_index, (_, text) in enumerate(rows):
        content = text.encode()
        tokens = list(re.finditer(rb"\S+", content))
        for n in range(len(tokens) - min_words + 1):
            start = tokens[n].start()
            end = tokens[n + min_words - 1].end()
            occurrences.setdefault(tuple(content[start:end].split()), []).append(
                (row_index, start, end)
            )
        for start in range(len(content) - 249):
            occurrences.setdefault(content[start : start + 250], []).append(
                (row_index, start, start + 250)
            )
    removed_offsets = [set() for _ in rows]
    for row_index, start, end in (
        span for spans in occurrences.values() if len(spans) > 1 for span in spans
    ):
        removed_offsets[row_index].update(range(start, end))
    expected = {
        doc_id: bytes(byte for n, byte in enumerate(text.encode()) if n not in offsets)
        for (doc_id, text), offsets in zip(rows, removed_offsets)
    }

    result = remove_duplicate_substrings(
        documents(spark, rows), 250, min_words=min_words
    ).collect()
    assert {row.doc_id: row.kept_bytes for row in result} == expected


def test_marked_passages_match_brute_force_and_do_not_affect_removal(spark):
    rng = random.Random(3)
    short_text = " ".join(f"é{n}" for n in range(51))
    long_text = generate_prose(rng, 120)
    unspaced_text = "=" * 401
    texts = [
        None,
        "",
        f"a {short_text} b",
        short_text.replace(" ", "\t\n"),
        f"{long_text} c {short_text}",
        long_text,
    ]
    texts += [
        unspaced_text,
        "ha ho " * 40,
        generate_prose(rng, 90),
        *[generate_prose(rng, 60)] * 2,
    ]
    ids = [0, 1, 2, 2, None, None, 3, 4, 5, 6, 6]
    input_df = documents(spark, zip(ids, texts, range(len(texts))), "place int")

    result = remove_duplicate_substrings(
        with_conflicting_columns(input_df, "removed", "passages"), 400, mark_words=51
    )

    result = sorted(result.collect(), key=lambda row: row.place)
    assert [row.passages for row in result] == brute_force_passages(texts, 51)
    assert [(row.removed, row.kept_bytes) for row in result] == brute_force_dedup(
        texts, 400
    )
    assert preserves_conflicting_columns(result)

"""Edge-case tests for each pipeline stage in isolation, and for resuming a failed run."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caretally.llm import queries
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.llm.test_packing import count_valid_sequences, get_tokenizer_path
from tests.support import values

RESULT_NAMES = (
    "score kept fingerprint removed kept_bytes SIZE copies epoch ids length".split()
)
LONG = -(2**63)
REPEATED = 2**63 - 1
SHARED = 5
SHORT = 6


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write an unlabelled synthetic corpus with duplicate rows and an id shared by two texts."""
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("odd")
    rows = [
        (None, None, None, None),
        (1, "", "a", 0),
        (2, " \n\t", "a", None),
        (None, generate_prose(rng, 100), None, None),
        (LONG, generate_prose(rng, 60_000), "a", None),
        (SHARED, generate_prose(rng, 100), "b", None),
        (SHARED, generate_prose(rng, 100), "b", None),
        *[(REPEATED, generate_prose(rng, 200), "", None)] * 2,
        *[(SHORT, "Too short to be a passage.", "b", 26)] * 2,
    ]
    corpus = documents(spark, rows, "source string, n_chars int")
    with_conflicting_columns(corpus, *RESULT_NAMES).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    corpus.selectExpr("doc_id", "int(null) AS quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return queries.read_table(spark, odd_dir, "documents")


def test_classifier_keeps_all_rows_when_no_labels_exist(spark, docs, odd_dir):
    result_df = corpus_pipeline.keep_good_documents(spark, docs, odd_dir)
    assert result_df.dtypes == docs.dtypes and Counter(result_df.collect()) == Counter(
        docs.collect()
    )


def test_deduplicates_blank_texts_and_identical_rows(spark, docs, odd_dir):
    result_rows = corpus_pipeline.keep_one_of_each_group(spark, docs, odd_dir).collect()
    assert set(result_rows) <= set(docs.collect())
    expected = [1, None, LONG, SHARED, SHARED, REPEATED, SHORT]
    assert Counter(row.doc_id for row in result_rows) == Counter(expected)


def test_substring_dedup_drops_only_long_duplicate_rows(spark, docs, odd_dir):
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs, odd_dir)
    expected = Counter(row for row in docs.collect() if row.doc_id != REPEATED)
    assert result_df.dtypes == docs.dtypes and Counter(result_df.collect()) == expected


def test_removes_duplicate_substrings_over_fifty_words_below_byte_threshold(
    spark, odd_dir
):
    over_fifty_words, fifty_words = (
        " ".join(f"{w}{n}" for n in range(count)) for w, count in [("é", 51), ("b", 50)]
    )
    assert len(over_fifty_words.encode()) + 2 < queries.MIN_REPEAT_BYTES
    texts = [
        f"A {over_fifty_words} B",
        f"C {over_fifty_words} D".replace(" ", "\n"),
        f"E {fifty_words} F",
        f"G {fifty_words} H",
    ]
    input_df = documents(
        spark, [(n, text, len(text)) for n, text in enumerate(texts)], "n_chars int"
    )

    result_df = corpus_pipeline.cut_repeated_passages(spark, input_df, odd_dir)

    expected = ["A  B", "C\n\nD", *texts[2:]]
    assert sorted(result_df.collect()) == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_small_sources_are_upsampled_three_times_regardless_of_name(
    spark, docs, odd_dir
):
    input_counts = Counter(docs.collect())
    sampled_counts = Counter(
        corpus_pipeline.mix_sources(spark, docs, odd_dir).collect()
    )
    assert set(sampled_counts) <= set(input_counts)
    assert all(
        sampled_counts[row] == 3 * count
        for row, count in input_counts.items()
        if row.source != "a"
    )
    assert [count for row, count in sampled_counts.items() if row.doc_id == LONG] == [1]


def test_every_token_of_every_row_is_packed(spark, docs, odd_dir):
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd_dir).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected_counts = Counter()
    packed_counts = Counter()
    for row in docs.collect():
        expected_counts[row.doc_id] += (
            len(tokenizer.encode(row.text or "", add_special_tokens=False)) + 1
        )
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts
    assert count_valid_sequences(pieces, 4096) <= expected_counts.total() / 4096 + 2


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    started_stages = []

    def keep_short(spark, docs, sf_dir):
        started_stages.append("short")
        return docs.filter(f"doc_id = {SHORT}")

    def fail_once(spark, docs, sf_dir):
        started_stages.append("fragile")
        return docs.filter(
            f"assert_true(doc_id = {SHORT} AND {len(started_stages) > 2}) IS NULL"
        )

    def drop_all_rows(spark, docs, sf_dir):
        started_stages.append("nothing")
        return docs.limit(0)

    stages = [("short", keep_short), ("fragile", fail_once), ("nothing", drop_all_rows)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_or_resume(spark, odd_dir, str(tmp_path))

    for _ in range(2):
        results = corpus_pipeline.run_or_resume(spark, odd_dir, str(tmp_path))
        ids_by_stage = {name: values(df, "doc_id") for name, df in results.items()}
        assert ids_by_stage == {
            "short": [SHORT] * 2,
            "fragile": [SHORT] * 2,
            "nothing": [],
        }
        assert started_stages == ["short", "fragile", "fragile", "nothing"]

    other_dir = str(tmp_path / "other")
    documents(spark, []).write.parquet(f"{other_dir}/documents.parquet")
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_or_resume(spark, other_dir, str(tmp_path))

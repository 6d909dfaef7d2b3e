"""End-to-end tests for the LLM queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caretally.llm import queries
from caretally.llm.__main__ import main
from caretally.scratch import materialize
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns, words
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import brute_force_dedup, brute_force_passages
from tests.support import (
    area_under_roc,
    simulate_executor_loss,
    collect_as_dict,
    values,
)


@pytest.fixture(scope="module")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.source_mix,
            "documents",
            "size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (
            queries.embedding_duplicates,
            "embeddings",
            "n_links:bigint,component_id:bigint,kept:boolean",
        ),
        (
            queries.line_quality,
            "documents",
            "n_words:bigint,word_chars:bigint,n_symbols:bigint",
        ),
        (
            queries.url_verdicts,
            "pages",
            "host:string,path:string,rule:string,verdict:string",
        ),
    ],
)
def test_query_returns_one_row_per_input_row(spark, small_dir, query, table, columns):
    result_df = query(spark, small_dir)
    input_df = queries.read_table(spark, small_dir, table)
    key = input_df.columns[0]
    assert result_df.schema.simpleString().startswith(f"struct<{key}:bigint,{columns}")
    assert values(result_df, key) == values(input_df, key)


def test_shard_passage_and_simhash_outputs_match_reference(spark, small_dir, texts):
    for row in queries.document_shards(spark, small_dir).collect():
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert row.grown_shard in (row.shard, 16)

    expected = []
    passages = dict(zip(texts, brute_force_passages(list(texts.values()), 51)))
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_dedup(list(texts.values()), 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        passage_stats = sum(end - start for start, end in passages[doc_id]), len(
            passages[doc_id]
        )
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), digest, *passage_stats)
        )
    assert values(queries.repeated_passages(spark, small_dir)) == sorted(expected)

    fingerprints = collect_as_dict(
        queries.simhash_duplicates(spark, small_dir), "doc_id", "fingerprint"
    )
    assert fingerprints == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_short_passage_over_fifty_words_is_reported_but_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{prefix}{n:02}" for n in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit}",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = queries.repeated_passages(spark, str(tmp_path))

    assert collect_as_dict(
        result_df, "doc_id", "n_removed", "n_passage_bytes", "n_passages"
    ) == {
        0: (0, len(over_limit), 1),
        1: (0, len(over_limit), 1),
        2: (0, 0, 0),
        3: (0, 0, 0),
    }


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_classifiers_meet_holdout_auc_and_accuracy_thresholds(
    spark, sample_dir, query, label, least_area
):
    scores = query(spark, sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    holdout = scores[scores.held_out].merge(labels)
    assert area_under_roc(holdout.score, holdout[label]) >= least_area
    assert (holdout.predicted == holdout[label]).mean() >= 0.93


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus and its quality labels, and return the directory.

    IDs start at 0 for clean documents, 100 for low-quality documents, 200 for duplicates
    and 300 for documents that share a passage.
    """
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts_by_id = {n: generate_prose(rng, 150) for n in range(60)}
    texts_by_id |= {100 + n: "!! ".join(words(rng, 150)) for n in range(30)}
    texts_by_id |= {200: texts_by_id[0], 201: texts_by_id[1].replace(" ", "  ")}
    passage = generate_prose(rng, 100)
    texts_by_id |= {
        300 + n: f"{generate_prose(rng, 200)}{n}{passage}" for n in range(3)
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 4}", len(text))
        for doc_id, text in texts_by_id.items()
    ]
    rows += [
        rows[2],
        (None, generate_prose(rng, 150), None, None, None),
        (400, None, "en", "s0", None),
    ]
    corpus_df = documents(spark, rows, "lang string, source string, n_chars bigint")
    with_conflicting_columns(corpus_df, "score", "removed", "copies").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = corpus_df.selectExpr(
        "doc_id", "int(doc_id NOT BETWEEN 100 AND 199) AS quality"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    results = [queries.read_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], planted_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, filtered, deduplicated, trimmed, sampled, packed = (
        df.collect() for df in results
    )

    clean_ids = {*range(60), 300, 301, 302, None}
    assert {row.doc_id for row in filtered} - {400} == clean_ids | {200, 201}
    assert Counter(row.doc_id for row in deduplicated if row.text) == Counter(clean_ids)
    untrimmed_by_id = {row.doc_id: row for row in deduplicated}
    assert len(trimmed) == len(untrimmed_by_id)
    for row in trimmed:
        if row.doc_id in (300, 301, 302):
            unique_prefix = "".join(
                untrimmed_by_id[row.doc_id].text.partition(str(row.doc_id - 300))[:2]
            )
            assert (row.text, row.n_chars) == (unique_prefix, len(unique_prefix))
        else:
            assert row == untrimmed_by_id[row.doc_id]
    source_counts = Counter(row.source for row in sampled)
    assert (
        set(sampled) <= set(trimmed)
        and source_counts["s0"] > source_counts["s1"] > source_counts["s2"]
    )
    assert Counter(row.doc_id for row in packed) == Counter(
        row.doc_id for row in sampled
    )
    assert (
        count_valid_sequences(packed, 4096)
        <= sum(row.length for row in packed) / 4096 + 2
    )


def test_pipeline_handles_empty_corpus(spark, planted_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, planted_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("query", [queries.source_mix, queries.simhash_duplicates])
def test_results_are_unchanged_after_executor_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected


def test_cli_runs_query(spark, small_dir, texts, tmp_path):
    main(["line_quality", small_dir, str(tmp_path / "result")])
    assert values(spark.read.parquet(str(tmp_path / "result")), "doc_id") == sorted(
        texts
    )

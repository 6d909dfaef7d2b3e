from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caretally.llm.mixing import apply_mix_plan, plan_mix, prose_ratio
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, get_physical_plan, settings, values


@pytest.fixture(scope="module")
def corpus(spark):
    """Build sources of 100, 6000, 3000, 0 and 900 words, in code-point order with null last."""
    doc_counts = {"B": 10, "a": 600, "b": 300, None: 90}
    rows = [
        ("w " * 10, source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [(None, "é"), (" \t", "é")]
    return documents(spark, [(n, *row) for n, row in enumerate(rows)], "source string")


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(corpus):
    plan = plan_mix(with_conflicting_columns(corpus, "size", "Target"), (5, 2, 1))
    rows = plan.collect()

    # B, é and null are capped at three epochs, so a and b split the remaining 7000 words 2:1.
    targets = {"B": 300, "a": 14000 / 3, "b": 7000 / 3, "é": 0, None: 2700}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_words = defaultdict(int)
    copies = defaultdict(set)
    for row in rows:
        sampled_words[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
    assert sampled_words == pytest.approx(targets, abs=5)
    assert copies == {"B": {3}, "a": {0, 1}, "b": {0, 1}, "é": {0}, None: {3}}
    assert preserves_conflicting_columns(rows) and "Python" not in get_physical_plan(
        plan
    )


def test_full_epochs_come_first_and_plan_is_independent_of_partitioning(spark, corpus):
    weights = {"b": 3, "a": 1}
    plan = plan_mix(corpus, weights)
    assert set(values(plan, "source", "copies")) >= {
        ("b", 2),
        ("b", 3),
        ("B", 0),
        (None, 0),
    }
    epoch_counts = apply_mix_plan(plan).filter("source = 'b'").groupBy("epoch").count()
    assert values(epoch_counts) == [(0, 300), (1, 300), (2, 150)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_plan = plan_mix(corpus.repartition(5), weights)
    assert collect_as_dict(repartitioned_plan, "doc_id", "copies") == collect_as_dict(
        plan, "doc_id", "copies"
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    plan = plan_mix(docs, [1], budget_share=0.3, quality=quality)
    sample_rates = collect_as_dict(
        plan.groupBy(quality.alias("q")).avg("copies"), "q", "avg(copies)"
    )
    # An exponential sampling key with rate q is below the cutoff t with probability 1 - exp(-q t).
    assert 1 - sample_rates[4.0] == pytest.approx(
        (1 - sample_rates[1.0]) ** 4, abs=0.03
    )
    assert sample_rates[4.0] + sample_rates[1.0] == pytest.approx(0.6)


def test_includes_null_ids_duplicates_and_invalid_quality_scores(spark):
    rng = random.Random(3)
    rows = [(1, "a b", "s", None)] * 2
    rows += [(1, "a b", "t", float("nan")), (None, "a\xa0b c", "s", -1.0)]
    rows.append((None, " ".join(rng.choices("ab", k=200_000)), "t", 1.0))
    corpus = documents(spark, rows, "source string, q double")

    plan = plan_mix(corpus, [1], budget_share=9, max_epochs=2, quality=F.col("q"))

    assert values(plan, "size", "source_size", "copies") == [
        *[(2, 6, 2)] * 3,
        (2, 200_002, 2),
        (200_000, 200_002, 2),
    ]


def test_prose_ratio_scores_prose_above_symbols(spark):
    docs = documents(spark, enumerate(["plain café", "AB$$", None]))
    assert collect_as_dict(docs.withColumn("q", prose_ratio()), "doc_id", "q") == {
        0: 1.0,
        1: 0.0,
        2: None,
    }


def test_empty_corpus_returns_empty_mix(spark):
    assert apply_mix_plan(
        plan_mix(documents(spark, [], "source string"), (5, 2, 1))
    ).isEmpty()

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from caretally.llm.examples import is_held_out, sample_training_examples
from caretally.llm.quality_classifier import (
    HashedNgramFeatures,
    FtrlConfig,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_as_dict, values


def generate_corrupted_text(rng: random.Random, corruption_type: int) -> str:
    """Generate low-quality text with repeated words or symbol separators."""
    if corruption_type == 0:
        return " ".join(word for word in words(rng, 5) for _ in range(15))
    return ("!! ", " | ")[corruption_type - 1].join(words(rng, 70))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(n, generate_corrupted_text(rng, n % 3), 0) for n in range(150)]
    rows += [(n, generate_prose(rng, 70), 1) for n in range(150, 600)]
    return documents(spark, rows, "good int")


@pytest.fixture(scope="module")
def model(labelled):
    examples = sample_training_examples(labelled, labelled, "good", 1000)
    return fit_quality_model(examples, shard_examples=200)


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 3))
    example = np.array([0, 2]), np.array([1.0, 0.1])
    ftrl.learn(state, *example, 1)
    first_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.2)
    assert ftrl.weights(*state) == pytest.approx([first_weight, 0, 0])

    ftrl.learn(state, *example, 0)
    gradient = 1 / (1 + math.exp(-first_weight))
    sigma = (math.hypot(0.5, gradient) - 0.5) / 0.5
    assert state[:, 0] == pytest.approx(
        [-0.5 + gradient - sigma * first_weight, 0.25 + gradient**2]
    )


def test_word_order_changes_the_features():
    features, reordered_features = (
        set(HashedNgramFeatures().of(text)[0])
        for text in ("dog bites man", "man bites dog")
    )
    assert len(features) == 3 + 3 + 2 and len(features - reordered_features) == 2


def test_held_out_documents_are_classified_correctly(labelled, model):
    predictions = values(
        score_quality(labelled, model).filter(is_held_out()), "good", "score"
    )
    assert len(predictions) > 100 and all(
        (score >= 0.5) == label for label, score in predictions
    )
    assert np.count_nonzero(model.weights) < len(model.weights) / 10


def test_held_out_labels_and_partitioning_do_not_affect_the_model(
    spark, labelled, model
):
    true_labels = collect_as_dict(labelled, "doc_id", "good")
    flipped = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 5 == 0))
        for n, label in true_labels.items()
    ]
    labels = spark.createDataFrame(flipped, "doc_id bigint, good int")
    examples = sample_training_examples(labelled.repartition(7), labels, "good", 1000)
    assert (
        fit_quality_model(examples, shard_examples=200).weights == model.weights
    ).all()


def test_sampling_respects_limit_and_handles_conflicting_or_invalid_labels(
    spark, labelled
):
    assert sample_training_examples(labelled, labelled, "good", 40).count() == 40
    rows = [
        (1, "b", 0),
        (1, "a", 1),
        (2, None, 0),
        (3, "c", None),
        (4, "d", 7),
        (None, "e", 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows, "good int"), "label")
    assert values(sample_training_examples(docs, docs, "good", 10)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rng = random.Random(1)
    prose = generate_prose(rng, 5000)
    rows = [
        (1, None),
        (None, ""),
        (None, ""),
        (2, prose),
        (3, prose + "!! spam" * 100_000),
    ]
    result_rows = score_quality(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    scores = {row.doc_id: row.score for row in result_rows}
    assert (
        len(result_rows) == 5
        and 0 <= scores[1] == scores[None] <= 1
        and scores[3] < 0.3 < scores[2]
    )
    assert preserves_conflicting_columns(result_rows)


def test_model_without_training_examples_scores_one_half(spark):
    empty_df = documents(spark, [], "label int")
    model = fit_quality_model(empty_df)
    assert model.score("anything") == 0.5 and score_quality(empty_df, model).isEmpty()

"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm import toxicity
from caretally.llm.lexicon import FuzzyLexicon, max_edit_distance
from caretally.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "dunderhead", "clod"]
MODEL = ToxicityModel(
    dict.fromkeys(INSULTS, 0.9), innocent=frozenset(["cloud"]), base_rate=0.01
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abé", max_size=12)),
)
def test_fuzzy_lookup_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words + [term[1:] + "b" for term in terms]:
        distances = ((edit_distance(word, term), term) for term in terms)
        matches = [
            (distance, term)
            for distance, term in distances
            if distance <= max_edit_distance(term)
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What a NITWIT.", True),
        ("What a n1twit.", True),
        ("What a n!twit.", True),
        ("Such a dundrhed", True),
        ("I said you are a clod", True),
        ('"Hello" nitwit "goodbye"', True),
        ("It's that nitwit's fault", True),
        ("What a nutwut.", False),
        ("A dark cloud.", False),
        ('The sign read "no nitwit may enter".', False),
        ("Sie sagte „clod“ und ging.", False),
        ("> you nitwit\nPlease be kind.", False),
        ("The word dunderhead is old.", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(text, is_toxic):
    assert (MODEL.judge(text)[0] >= 0.5) == is_toxic


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "‘’", "''"])
def test_long_quotation_ends_at_matching_closing_quote(marks):
    text = "{0}{2}nitwit{1} what a clod {0}bye{1}".format(*marks, "and so on " * 100)
    score, hits = MODEL.judge(text)
    assert {hit.term: hit.quoted for hit in hits} == {"nitwit": True, "clod": False}
    assert score > 0.5


def test_ignores_quotes_not_closed_on_same_line():
    hits = MODEL.judge("«„‘" * 50_000 + ' clod "nitwit"\ndunderhead»”’')[1]
    assert [hit.quoted for hit in hits] == [False, True, False]


def test_learns_lexicon_from_labels(spark):
    rng = random.Random(0)
    rows = [(n, f"{generate_prose(rng, 40)} cloud", 0) for n in range(300)]
    rows += [
        (300 + n, f"{generate_prose(rng, 40)} {INSULTS[n % 3]}", 1) for n in range(90)
    ]

    model = fit_toxicity_model(documents(spark, rows, "label int"), seed_terms=["Oaf"])

    assert {term for term, weight in model.weights.items() if weight > 0.5} == {
        *INSULTS,
        "oaf",
    }
    assert "cloud" in model.innocent
    assert model.judge(generate_prose(rng, 300))[0] < 0.5 < model.judge("a nitwlt")[0]


@pytest.mark.parametrize(("ending", "rant_terms"), [("", 0), (" post{}", 8)])
def test_duplicated_long_document_does_not_dominate_lexicon(spark, ending, rant_terms):
    long_text = " ".join(f"rare{n}" for n in range(6000))
    rows = [(n, f"what a day {n}", 0) for n in range(300)]
    rows += [(n, f"what a {INSULTS[n % 3]} {n}", 1) for n in range(300, 390)]
    rows += [(n, long_text + ending.format(n), 1) for n in range(400, 600)]

    model = fit_toxicity_model(documents(spark, rows, "label int"))

    assert all(model.judge(f"such a {insult}")[0] > 0.5 for insult in INSULTS)
    assert len(model.weights) == len(INSULTS) + rant_terms
    assert model.judge("such a day")[0] < 0.5


def test_model_is_independent_of_batch_size(spark, monkeypatch):
    rng = random.Random(0)
    vocabulary = [f"{letter}{n}" for letter in "aéя" for n in range(5)]
    rows = [(n, " ".join(rng.sample(vocabulary, 4)), int(n < 24)) for n in range(27)]
    train_df = documents(spark, rows, "label int")

    baseline_model = fit_toxicity_model(train_df)

    assert len(baseline_model.weights) > 3
    assert fit_toxicity_model(train_df, words_per_batch=3) == baseline_model
    monkeypatch.setattr(toxicity, "_USES_PER_BATCH", 1)
    assert fit_toxicity_model(train_df) == baseline_model


def test_scores_null_empty_and_long_texts_without_truncation(spark):
    rows = [(1, None), (None, ""), (None, ""), (2, "fine " * 200_000 + "clod")]
    result = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), MODEL
    ).collect()
    assert sorted(row.score for row in result) == pytest.approx(
        [0.01, 0.01, 0.01, 0.901]
    )
    assert [row.hits for row in result if row.hits] == [
        [("clod", "clod", 200_000, False, 0.9)]
    ]
    assert preserves_conflicting_columns(result)


def test_empty_training_set_yields_zero_toxicity(spark):
    empty_df = documents(spark, [], "label int")
    model = fit_toxicity_model(empty_df)
    assert (
        model.judge("nitwit") == (0, []) and score_toxicity(empty_df, model).isEmpty()
    )

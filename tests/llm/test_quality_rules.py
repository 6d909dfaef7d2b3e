from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from caretally.llm.quality_rules import (
    QualityThresholds,
    first_violated_rule,
    clean_lines,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_as_dict, get_physical_plan, values

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigram_counts = Counter(tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2))
    repeat_starts = [
        n
        for n in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[n : n + 3])] > 1
    ]
    n_repeat_words = len({n + offset for n in repeat_starts for offset in range(3)})
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        None,
        "",
        "\n \n \n",
        generate_prose(rng, 50_000),
        " ".join(unique_words[:49]),
    ]
    texts += [
        " ".join(unique_words[:50]),
        *(" ".join(unique_words[:n] + unique_words[:15]) for n in (44, 45)),
    ]
    fragments = [*"ab \n\n\t\r\x0b\x0c\x1c\x85\xa0#<😀\0", "a b a "]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]

    cleaned = clean_lines(
        with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS", "lines")
    )

    result_rows = cleaned.collect()
    assert len(result_rows) == len(rows) and preserves_conflicting_columns(result_rows)
    for row in result_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text or ""
        )
        assert row.kept is False or not row.base_failed
    assert "Exchange" not in get_physical_plan(cleaned)


def test_each_rule_flags_expected_lines(spark):
    expected = {
        "It rained.": None,
        "“Did it?”\r": None,
        "今日は雨です。": None,
        " \t": None,
        "It costs $5 > nothing, and that is 10% of what the whole long afternoon was worth.": None,
        "A long line. It has a sentence, and then it breaks off in the middle of a next one": None,
        "Home | News | Sport | Weather.": "navigation",
        "Shop > Garden > Tools": "navigation",
        " Read more...": "navigation",
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "Posted by admin": "punctuation",
        "tag " * 40: "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big*** today.": "punctuation",
    }
    lines = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        collect_as_dict(
            lines.withColumn("rule", first_violated_rule(F.col("line"))), "line", "rule"
        )
        == expected
    )


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    rng = random.Random(1)
    article = generate_prose(rng, 200).replace("\n", " ")[:699] + "."
    menu = " | ".join(words(rng, 100))
    texts = [f"{menu[:size]}\n{article}\n" for size in (300, 301)]

    cleaned = clean_lines(documents(spark, enumerate(texts)))

    assert collect_as_dict(
        cleaned, "doc_id", "kept", "clean_text", "removed_lines"
    ) == {
        0: (True, article + "\n", [(0, "navigation")]),
        1: (False, article + "\n", [(0, "navigation")]),
    }
    lenient_thresholds = QualityThresholds(
        max_lost_share=0.5, navigation_lines=(), boilerplate_phrases=()
    )
    assert values(
        clean_lines(documents(spark, enumerate(texts)), lenient_thresholds), "kept"
    ) == [True, True]


def test_empty_corpus_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).isEmpty()

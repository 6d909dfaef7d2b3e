"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much.

Filtering lines first preserves a good article that includes a menu and a cookie notice, while a
page made up mostly of such lines is rejected entirely. The rules are Spark expressions and require
no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.rows import (
    WORD_PATTERN,
    columns_except,
    alias_columns,
    apply_arrow_udf,
    text_or_empty,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
# Separators between menu or breadcrumb entries.
_SEPARATOR_PATTERN = r"\s[|>»›·•/](?=\s|$)"
# Sentence-ending punctuation, and the closing characters that may follow it.
_SENTENCE_MARKS = ".!?…。！？؟।"
_CLOSING_MARKS = "\"'”’»)] \t\r"

# Lines that consist of one of these are links or buttons.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines containing one of these phrases are site-wide boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "lost_share",
    "removed_lines",
    "clean_text",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    # Minimum words per document, and the maximum percentage of them in repeated 3-grams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum fraction of a document's characters, excluding newlines, that may be removed.
    max_lost_share: float = 0.3
    # Lines up to this length must end with sentence punctuation; longer lines must contain some.
    short_line_chars: int = 80
    # Maximum fraction of a line made up of symbols and runs of exclamation or question marks.
    max_symbol_share: float = 0.1
    # A line with two or more separators is a menu if its entries average at most this length.
    menu_entry_chars: int = 30
    notice_chars: int = 200
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that fail the quality rules, and flag which documents to keep.

    Adds these metrics for the original text: ``n_words``; ``word_chars``, the characters in those
    words; ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, words in a repeated 3-gram; and ``base_failed``, whether the text is too
    short or repetitive.

    Also adds ``clean_text``; ``removed_lines``, each with its zero-based ``line_no`` and the first
    ``rule`` it violated; ``lost_share``; and ``kept``. Values equal to a threshold pass. Blank
    lines are preserved. A null or empty text has zero counts and an empty ``clean_text``, and is
    not kept. Rows are evaluated independently, so ids and duplicate rows do not affect the result.
    """
    passthrough_cols = columns_except(documents, _OUTPUT_COLUMNS)
    text = F.col("text")
    word_counts_schema = "n_words bigint, word_chars bigint, n_repeat_words bigint"

    def evaluate_line(line: Column, line_no: Column) -> Column:
        rule = first_violated_rule(line, thresholds)
        return F.struct(
            line.alias("line"), line_no.alias("line_no"), rule.alias("rule")
        )

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    evaluated_df = documents.select(
        F.struct(*alias_columns(passthrough_cols)).alias("own"),
        text_or_empty().alias("text"),
    )
    evaluated_df = evaluated_df.select(
        "own",
        apply_arrow_udf(_count_words, text.cast("binary"), word_counts_schema).alias(
            "words"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        F.transform(F.split(text, "\n"), evaluate_line).alias("lines"),
    ).select(
        "*",
        "words.*",
        F.filter("lines.line", lambda line: line.rlike(WORD_PATTERN)).alias("worded"),
        F.filter("lines", lambda line: line["rule"].isNotNull()).alias("failed"),
    )
    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())
    removed_ratio = F.try_divide(
        count_chars(F.col("failed.line")), count_chars(F.col("lines.line"))
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return (
        evaluated_df.withColumns(
            {
                "n_dup_lines": F.expr(
                    "bigint(size(worded) - size(array_distinct(worded)))"
                ),
                "base_failed": (F.col("n_words") < thresholds.min_words)
                | is_repetitive,
                "lost_share": F.coalesce(removed_ratio, F.lit(0.0)),
                "removed_lines": F.transform(
                    "failed", lambda line: line.dropFields("line")
                ),
                "clean_text": F.array_join(valid_lines["line"], "\n"),
            }
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= thresholds.max_lost_share),
        )
        .select("own.*", *_OUTPUT_COLUMNS)
    )


def first_violated_rule(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first violated rule ('navigation', 'boilerplate' or 'punctuation'), or null."""
    length = F.length(line)
    num_separators = F.regexp_count(line, F.lit(_SEPARATOR_PATTERN))
    is_menu = num_separators >= F.greatest(
        F.lit(2), length / thresholds.menu_entry_chars - 1
    )
    is_short = length <= thresholds.short_line_chars
    normalized_line = F.lower(F.btrim(line, F.lit(_SENTENCE_MARKS + _CLOSING_MARKS)))
    is_link = is_short & normalized_line.isin(*thresholds.navigation_lines)

    boilerplate_pattern = (
        "|".join(map(re.escape, thresholds.boilerplate_phrases)) or "(?!)"
    )
    is_boilerplate = (length <= thresholds.notice_chars) & F.lower(line).rlike(
        boilerplate_pattern
    )

    sentence_end_pattern = f"[{_SENTENCE_MARKS}]"
    last_char = F.right(F.rtrim(line, F.lit(_CLOSING_MARKS)), F.lit(1))
    has_sentence = (
        F.when(is_short, last_char).otherwise(line).rlike(sentence_end_pattern)
    )
    symbol_runs = F.regexp_extract_all(line, F.lit(f"{SYMBOL_PATTERN}+|[!?]{{2,}}"), 0)
    is_noisy = (
        F.length(F.array_join(symbol_runs, "")) > thresholds.max_symbol_share * length
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~has_sentence | is_noisy, "punctuation")
    )


def _count_words(text: bytes) -> tuple[int, int, int]:
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = set()
    if len(trigram_counts) < len(trigrams):
        for i, trigram in enumerate(trigrams):
            if trigram_counts[trigram] > 1:
                repeated_positions.update((i, i + 1, i + 2))
    return len(words), len(b"".join(words).decode()), len(repeated_positions)

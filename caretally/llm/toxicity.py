"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is looked up in a :class:`~caretally.llm.lexicon.FuzzyLexicon`. A hit starts with its
term's weight, discounted if misspelled. The context window then lowers that score if the term is
quoted or reported, and raises it if it is directed at someone. The highest-scoring hit of each term
is treated as independent evidence, and the hits are combined with a noisy-OR.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.lexicon import FuzzyLexicon
from caretally.llm.rows import apply_arrow_udf, text_or_empty
from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace

# Words may be obfuscated by replacing letters with digits or symbols.
_WORD_PATTERN = re.compile(r"\w+(?:[@$*!]\w+)*")
# A quotation starts with an opening quote mark, or with ">" at the start of a line.
_OPENING_QUOTE_PATTERN = re.compile(r"""(?m)["“„«‘]|(?<!\w)'|^>""")
# Terminator for each opening mark. The capture group matches only if the quotation is closed.
_CLOSING_QUOTE_PATTERNS = {
    '"': re.compile(r'(?m)(")|$'),
    "“": re.compile(r"(?m)([”“])|$"),
    "„": re.compile(r"(?m)([”“])|$"),
    "«": re.compile(r"(?m)(»)|$"),
    "‘": re.compile(r"(?m)(’)|$"),
    "'": re.compile(r"(?m)('(?!\w))|'|$"),
    ">": re.compile(r"(?m)($)"),
}
# Context cues for reported speech and for direct address.
REPORTING_WORDS = frozenset(
    "alleged called insult means quote quoted reported said says slur term word wrote".split()
)
ADDRESSING_WORDS = frozenset("you your yours yourself yourselves".split())

# Pseudo-count of clean documents used to smooth each term's weight.
_PRIOR_CLEAN = 2.5
# Assumed fraction of a term's toxic occurrences that are misspelled.
_MISSPELLED_SHARE = 0.02
_SEED_WEIGHT = 0.9
# A candidate batch is full once its total occurrences in toxic examples exceed this limit.
_USES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class ContextWeights:
    """Settings that adjust a hit's score for context and misspelling."""

    window_words: int = 5
    misspelled: float = 0.7
    quoted: float = 0.2
    reported: float = 0.45
    reporting_words: frozenset[str] = REPORTING_WORDS
    addressing_words: frozenset[str] = ADDRESSING_WORDS

    def adjust(self, score: float, window: Sequence[str], is_quoted: bool) -> float:
        """Adjust a hit's score for quoting and the context words in ``window``."""
        is_reported = not self.reporting_words.isdisjoint(window)
        if is_quoted:
            return score * self.quoted * (self.reported if is_reported else 1)
        if not self.addressing_words.isdisjoint(window):
            return 1 - (1 - score) ** 2
        return score * self.reported if is_reported else score


class Hit(NamedTuple):
    """A term's highest-scoring occurrence in a text, with its spelling and 0-based word index."""

    term: str
    word: str
    position: int
    quoted: bool
    worth: float


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and its fitted parameters."""

    # Probability that a text containing the term is toxic.
    weights: Mapping[str, float]
    # Probability that an unseen fuzzy match is a misspelling of the term; defaults to 1.
    trust: Mapping[str, float] = field(default_factory=dict)
    # Allowlist of benign words that fuzzy-match a term.
    innocent: frozenset[str] = frozenset()
    # Score of a text with no hits.
    base_rate: float = 0.0
    context: ContextWeights = ContextWeights()

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.weights)

    def judge(self, text: str) -> tuple[float, list[Hit]]:
        """Return the text's toxicity score and the hits that contributed to it."""
        text = text.lower()
        words = _WORD_PATTERN.findall(text)
        nearest = self._lexicon.nearest
        matches = {
            word: match
            for word in set(words) - self.innocent
            if (match := nearest(word))
        }
        if not matches:
            return self.base_rate, []

        quote_boundaries = _find_quote_boundaries(text)
        radius = self.context.window_words
        hits: dict[str, Hit] = {}
        for position, token in enumerate(_WORD_PATTERN.finditer(text)):
            if token[0] not in matches:
                continue
            edits, term = matches[token[0]]
            score = self.weights[term]
            if edits:
                score *= self.trust.get(term, 1.0) * self.context.misspelled
            is_quoted = bisect_right(quote_boundaries, token.start()) % 2 == 1
            window = words[max(position - radius, 0) : position + radius + 1]
            score = self.context.adjust(score, window, is_quoted)
            if term not in hits or score > hits[term].worth:
                hits[term] = Hit(term, token[0], position, is_quoted, score)
        clean_prob = math.prod(
            (1 - hit.worth for hit in hits.values()), start=1 - self.base_rate
        )
        return 1 - clean_prob, list(hits.values())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its ``hits``, computed from the text alone.

    Null or empty text gets the model's base rate. If occurrences of a term tie on score, the first
    is reported. Requires no shuffle.
    """
    hit_type = (
        "struct<term string, word string, position int, quoted boolean, worth double>"
    )
    result = apply_arrow_udf(
        model.judge, text_or_empty(), f"score double, hits array<{hit_type}>"
    )
    return documents.withColumns({"score": result["score"], "hits": result["hits"]})


def fit_toxicity_model(
    examples: DataFrame,
    *,
    words_per_batch: int = 5000,
    min_precision: float = 0.7,
    seed_terms: Iterable[str] = (),
) -> ToxicityModel:
    """Fit a model on a bounded sample from :func:`~caretally.llm.examples.sample_training_examples`.

    Candidate terms are all words whose documents are toxic at a rate of at least ``min_precision``.
    Examples are deduplicated by label and set of words. ``seed_terms`` are always included, and are
    the only terms if there are no toxic examples. ``words_per_batch`` limits how many candidates
    are collected to the driver at a time and does not affect the result.
    """
    if words_per_batch < 1:
        raise ValueError("words_per_batch must be at least 1")
    with Workspace(examples.sparkSession) as workspace:
        distinct_words = apply_arrow_udf(_distinct_words, F.col("text"), "string")
        examples = workspace.write(
            examples.select("doc_id", "label", distinct_words.alias("words"))
            .groupBy("label", "words")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        tokens = examples.selectExpr(
            "doc_id", "label", "explode(split(words, ' ')) AS word"
        )
        label_counts = [
            F.count_if(F.col("label") == 1),
            F.count_if(F.col("label") == 0),
        ]
        toxic_count, clean_count = examples.agg(*label_counts).first()
        word_counts = workspace.write(
            tokens.filter("word != ''")
            .groupBy("word")
            .agg(*label_counts)
            .toDF("word", "toxic", "clean")
        )
        candidates = word_counts.filter(
            f"toxic >= 2 AND toxic >= {min_precision} * (toxic + clean)"
        )
        inverted_index = (
            lookup_join(
                tokens.filter("label = 1"), candidates, "word", ["clean"], how="inner"
            )
            .groupBy("word", "clean")
            .agg(F.collect_list("doc_id").alias("doc_ids"))
        )
        weights, covered = _select_terms(
            inverted_index, min_precision, words_per_batch, workspace
        )
        weights.update({term.lower(): _SEED_WEIGHT for term in seed_terms})
        trust, allowlist = _analyse_fuzzy_matches(word_counts, weights)
    missed = toxic_count - covered
    return ToxicityModel(
        weights, trust, allowlist, missed / (missed + clean_count + _PRIOR_CLEAN)
    )


def _find_quote_boundaries(text: str) -> list[int]:
    """Return alternating start and end offsets of quotations of any length within a line.

    The last closing match is cached per quote mark, so unclosed quotes still take linear time.
    """
    boundaries, closing_matches, offset = [], {}, 0
    while opening := _OPENING_QUOTE_PATTERN.search(text, offset):
        mark, offset = opening[0], opening.end()
        if mark not in closing_matches or closing_matches[mark].start() < offset:
            closing_matches[mark] = _CLOSING_QUOTE_PATTERNS[mark].search(text, offset)
        if closing_matches[mark][1] is not None:
            offset = closing_matches[mark].end()
            boundaries += [opening.start(), offset]
    return boundaries


def _distinct_words(text: str) -> str:
    return " ".join(sorted(set(_WORD_PATTERN.findall(text.lower()))))


def _select_terms(
    inverted_index: DataFrame,
    min_precision: float,
    words_per_batch: int,
    workspace: Workspace,
) -> tuple[dict[str, float], int]:
    """Select terms greedily; return their weights and the number of toxic examples they cover.

    An example's contribution is halved for each selected term it contains. This filters out words
    that only co-occur with toxic terms, or that appear in many near-duplicates of one toxic text.

    Support never increases, so selection can continue within a batch while its best candidate
    outranks the best one outside it. Support is then recomputed for all remaining words, and the
    process repeats until none qualifies.
    """
    weights, picks = {}, Counter()
    remaining = workspace.write(
        inverted_index.withColumn("support", F.size("doc_ids").cast("double"))
    )
    while True:
        heap, cutoff = _get_top_candidates(remaining, words_per_batch)
        heapq.heapify(heap)
        selected = []
        while heap and (cutoff is None or heap[0] < cutoff):
            rank, word, clean_count, doc_ids = heapq.heappop(heap)
            support = _discounted_support(picks, doc_ids)
            if not _meets_term_thresholds(support, clean_count, min_precision):
                continue
            if clean_count - support > rank:
                heapq.heappush(
                    heap, (clean_count - support, word, clean_count, doc_ids)
                )
                continue
            weights[word] = support / (support + clean_count + _PRIOR_CLEAN)
            picks.update(doc_ids)
            selected.append(word)
        if cutoff is None:
            return weights, len(picks)
        previous = remaining
        remaining = workspace.write(
            previous.filter(~F.col("word").isin(selected))
            .withColumn(
                "support",
                apply_arrow_udf(
                    partial(_discounted_support, picks), F.col("doc_ids"), "double"
                ),
            )
            .filter(
                _meets_term_thresholds(F.col("support"), F.col("clean"), min_precision)
            )
        )
        workspace.release(previous)


def _get_top_candidates(
    candidates: DataFrame, limit: int
) -> tuple[list[tuple], tuple | None]:
    """Collect a batch of top candidates, plus the ``(rank, word)`` of the next one, if any."""
    ranked = candidates.selectExpr(
        "clean - support AS rank", "word", "clean", "doc_ids"
    )
    top = (
        ranked.select("rank", "word", F.size("doc_ids"))
        .orderBy("rank", "word")
        .take(limit + 1)
    )
    num_within_budget = bisect_right(
        list(accumulate(size for *_, size in top)), _USES_PER_BATCH
    )
    limit = min(limit, num_within_budget + 1)
    cutoff = top[limit][:2] if limit < len(top) else None
    if cutoff:
        rank, word = F.col("rank"), F.col("word")
        ranked = ranked.filter(
            (rank < cutoff[0]) | ((rank == cutoff[0]) & (word < cutoff[1]))
        )
    return [tuple(row) for row in ranked.collect()], cutoff


def _discounted_support(picks: Counter[int], doc_ids: Iterable[int]) -> float:
    return math.fsum(0.5 ** picks[doc_id] for doc_id in doc_ids)


def _meets_term_thresholds(
    support: float | Column, clean_count: int | Column, min_precision: float
) -> bool | Column:
    return (support > 1) & (support >= min_precision * (support + clean_count))


def _analyse_fuzzy_matches(
    word_counts: DataFrame, terms: Iterable[str]
) -> tuple[dict[str, float], frozenset[str]]:
    """Estimate each term's fuzzy-match confidence and build the allowlist of benign words.

    Fuzzy matches that occur at least as often in clean texts as in toxic ones are allowlisted.
    Those seen in just one clean text give the Good-Turing estimate of how often new clean text
    contains an unseen match, which determines the confidence in a misspelling.
    """
    nearest = apply_arrow_udf(
        FuzzyLexicon(terms).nearest, F.col("word"), "edits int, term string"
    )
    matches = word_counts.select(
        "word", "toxic", "clean", F.inline(F.array(nearest))
    ).filter("edits >= 0")
    allowlist = set()
    misspelled = Counter()
    singletons = Counter()
    for word, toxic_count, clean_count, edits, term in sorted(matches.collect()):
        if not edits:
            misspelled[term] += _MISSPELLED_SHARE * toxic_count
        elif clean_count >= toxic_count:
            allowlist.add(word)
            singletons[term] += clean_count == 1
    trust = {
        term: misspelled[term] / (misspelled[term] + n)
        for term, n in singletons.items()
        if n
    }
    return trust, frozenset(allowlist)

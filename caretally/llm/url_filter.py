"""URL filtering with explicit rules and empirical-Bayes host reputation.

A host's bad-page rate is uncertain when few of its pages are labelled, so it is smoothed with
hierarchical beta priors: the host's prior is centred on the estimate for its registered domain, the
domain's on its suffix, and the suffix's on the whole corpus. The prior strength at each level is
estimated from the variance between siblings. Reputation blocks a host only if its posterior lower
bound exceeds the threshold. No Python runs on executors, and pages are aggregated by host first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.rows import join_results
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join
from caretally.scratch import Workspace, materialize

# Two-label public suffixes. For all other hosts, the last label is the suffix.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "gov.uk",
    "org.uk",
)
# Keywords that indicate gambling, adult, pharmacy and link spam.
SPAM_WORDS = tuple("adult bets betting casino pills poker porn spam viagra xxx".split())

# Prior strength as a page pseudo-count: minimum, maximum, and default when it can't be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_USUAL_PRIOR = 10.0
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Allow or block a ``host`` and its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.5,
    deviations: float = 1.645,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each row's ``url``, given labelled ``outcomes`` with ``url`` and ``bad``.

    Adds ``host`` and ``path``, both empty for a null URL or one without '://'; ``rule``, the host
    and path of the longest matching rule, or null; ``bad_rate`` and ``bad_rate_low`` as in
    :func:`compute_host_reputation`; and ``verdict``. A matching rule sets the verdict. Otherwise it
    is 'block' if ``bad_rate_low`` exceeds ``max_bad_rate``, else 'allow'. Ties on rule length go to
    the first rule listed. Duplicate pages get the same verdict.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    host, path = F.col("host"), F.col("path")
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    conditions = [
        (
            rule,
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rule_name = F.coalesce(
        *(F.when(matches, rule.host + rule.path) for rule, matches in conditions),
        rule_name,
    )
    verdict = F.coalesce(
        *(F.when(matches, rule.verdict) for rule, matches in conditions), verdict
    )

    all_urls = union_all([outcomes.select("url", "bad"), pages.select("url")])
    reputation = compute_host_reputation(
        all_urls, deviations=deviations, suffixes=suffixes
    )
    rates = reputation.select("site", "bad_rate", "bad_rate_low")
    return (
        join_results(pages, {"site": _extract_site()}, rates)
        .withColumns({"host": _extract_host(), "path": _extract_url_part(2)})
        .withColumns({"rule": rule_name, "verdict": verdict})
    )


def compute_host_reputation(
    outcomes: DataFrame,
    *,
    deviations: float = 1.645,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate per ``site`` (the host without user info, port or trailing dot).

    Returns each site's ``domain`` and ``suffix``, its ``labelled`` and ``bad`` page counts, the
    posterior mean ``bad_rate``, and ``bad_rate_low``, which is ``deviations`` standard deviations
    below the mean. Input rows are not deduplicated, and a null ``bad`` means unlabelled. A site
    without labels inherits its domain's rate. With no labels at all, every rate is 0.5. URLs
    without a host are grouped under the empty site.
    """
    site = F.col("site")
    last_two_labels = F.substring_index(site, ".", -2)
    is_ip_address = site.rlike(r"^(\[.*|[0-9.]+)$")
    has_two_label_suffix = last_two_labels.isin(*suffixes)
    suffix = F.when(is_ip_address, "").when(has_two_label_suffix, last_two_labels)
    domain = F.when(is_ip_address, site).when(
        has_two_label_suffix, F.substring_index(site, ".", -3)
    )
    is_bad = F.col("bad").cast("boolean")
    totals = [F.sum(name).alias(name) for name in ("labelled", "bad")]

    with Workspace(outcomes.sparkSession) as workspace:
        sites = workspace.write(
            outcomes.groupBy(_extract_site().alias("site"))
            .agg(F.count(is_bad).alias("labelled"), F.count_if(is_bad).alias("bad"))
            .withColumn("domain", domain.otherwise(last_two_labels))
            .withColumn("suffix", suffix.otherwise(F.substring_index(site, ".", -1)))
            .withColumn("corpus", F.lit(0))
        )
        levels = ["corpus", "suffix", "domain", "site"]
        estimates = sites.groupBy("corpus").agg(*totals)
        estimates = estimates.withColumn(
            "bad_rate", F.expr("(bad + 0.5D) / (labelled + 1)")
        )
        for depth in range(1, len(levels)):
            children = sites.groupBy(*levels[: depth + 1]).agg(*totals)
            parents = estimates.selectExpr(
                *levels[:depth],
                "bad_rate AS prior_rate",
                "labelled AS family_labelled",
                "try_divide(bad, labelled) AS family_rate",
            )
            level_stats = lookup_join(
                children, parents, levels[:depth], parents.columns[depth:]
            )
            estimates = _smooth_bad_rates(workspace.write(level_stats), deviations)
        output_columns = [
            "site",
            "domain",
            "suffix",
            "labelled",
            "bad",
            "bad_rate",
            "bad_rate_low",
        ]
        return materialize(estimates.select(output_columns))


def derive_weak_labels(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return the ``url`` and a heuristic ``bad`` label for pages that have not been reviewed.

    A page is bad if it contains any of the ``spam_words``, or more than one run of symbols per 200
    characters. A page with null or empty ``html`` gets a null label.
    """
    html = F.nullif(F.col("html"), F.lit(""))
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words) or "(?!)"
    is_spam = html.rlike(rf"(?i)\b(?:{spam_pattern})\b")
    is_symbol_heavy = 200 * F.regexp_count(
        html, F.lit(r"[!#*$%&]{2,}\s| \| ")
    ) > F.length(html)
    return pages.select("url", (is_spam | is_symbol_heavy).alias("bad"))


def _smooth_bad_rates(level_stats: DataFrame, deviations: float) -> DataFrame:
    prior_strength = _estimate_prior_strength(level_stats)
    effective_count = F.col("labelled") + prior_strength
    rate = (F.col("bad") + prior_strength * F.col("prior_rate")) / effective_count
    lower_bound = F.greatest(
        rate - deviations * F.sqrt(rate * (1 - rate) / (effective_count + 1)),
        F.lit(0.0),
    )
    return level_stats.withColumns({"bad_rate": rate, "bad_rate_low": lower_bound})


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate the prior strength, as a page pseudo-count, by the method of moments.

    In a beta-binomial model with prior strength s, the overdispersion of sibling rates around
    their pooled rate is proportional to 1 / (s + 1).
    """
    sampling_variance = (
        "family_rate * (1 - family_rate) * (1 - labelled / family_labelled)"
    )
    excess_variance, scale = (
        level_stats.filter("labelled > 0")
        .selectExpr(
            f"sum(labelled * pow(bad / labelled - family_rate, 2) - {sampling_variance})",
            f"sum((labelled - 1) * {sampling_variance})",
        )
        .first()
    )
    if not scale:
        return _USUAL_PRIOR
    strength = scale / excess_variance - 1 if excess_variance > 0 else _STRONGEST_PRIOR
    return round(min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6)


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url"), F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_host() -> Column:
    return F.translate(_extract_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_site() -> Column:
    return F.regexp_replace(_extract_host(), r"^.*@|\.?(:[0-9]*)?$", "")

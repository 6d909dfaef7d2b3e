"""Tests for URL filtering. All URLs, logins and pages are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from caretally.llm.queries import URL_RULES
from caretally.llm.url_filter import (
    derive_weak_labels,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import collect_as_dict, get_physical_plan, values


def make_page_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labelled URLs from ``{host: (bad_pages, total_pages)}``."""
    rows = [
        (f"http://{host}/{n}", n < num_bad)
        for host, (num_bad, total) in host_counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "https://A.Example.NET/en/X?q#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x\n://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "ftp://me@x.net:21/": ("me@x.net:21", "/", None, "allow"),
        f"http://planet{long_path}": ("planet", long_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame([(url,) for url in expected] * 2, "url string")

    result_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "site", "bad"),
        make_page_outcomes(spark, {}),
        URL_RULES,
    )

    rows = result_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected) and preserves_conflicting_columns(rows)
    assert "Python" not in get_physical_plan(result_df)


def test_domain_prior_dominates_for_hosts_with_few_pages(spark):
    host_counts = {f"{n}.bad.co.uk": (37 + n, 40) for n in range(4)}
    host_counts |= {f"{n}.good.co.uk": (n, 40) for n in range(4)} | {
        "unlucky.good.co.uk": (1, 1)
    }
    hosts = [
        "0.bad.co.uk",
        "me@new.bad.co.uk.:80",
        "unlucky.good.co.uk",
        "other.co.uk",
        "10.0.0.1",
    ]
    pages_df = spark.createDataFrame(
        [(f"http://{host}/",) for host in hosts], "url string"
    )

    verdicts = collect_as_dict(
        filter_urls(pages_df, make_page_outcomes(spark, host_counts)), "host", "verdict"
    )

    assert verdicts == dict(zip(hosts, ["block", "block", "allow", "allow", "allow"]))


def test_applies_shrinkage_at_every_level_for_single_host(spark):
    (site,) = compute_host_reputation(
        make_page_outcomes(spark, {"www.one.test": (3, 4)})
    ).collect()
    rate = 3.5 / 5
    for _ in ("suffix", "domain", "site"):
        rate = (3 + 10 * rate) / (4 + 10)
    lower_bound = rate - 1.645 * math.sqrt(rate * (1 - rate) / 15)
    assert tuple(site) == pytest.approx(
        ("www.one.test", "one.test", "test", 4, 3, rate, lower_bound)
    )


def test_fitted_prior_recovers_generating_distribution(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(12, rng.beta(2, 6, 1500))
    host_counts = {
        f"h{n}.site.test": (int(count), 12) for n, count in enumerate(bad_counts)
    }
    rates = collect_as_dict(
        compute_host_reputation(make_page_outcomes(spark, host_counts)),
        "site",
        "bad_rate",
    )
    assert [rates[host] for host in host_counts] == pytest.approx(
        (bad_counts + 2) / (12 + 8), abs=0.03
    )


def test_derives_weak_labels_from_page_content(spark):
    pages = [
        "<p>Fine, if spammy.</p>",
        "<p>Best CASINO</p>",
        "<p>a!! b$$$ c</p>",
        "",
        None,
    ]
    pages_df = spark.createDataFrame(list(enumerate(pages)), "url string, html string")
    assert [is_bad for _, is_bad in values(derive_weak_labels(pages_df))] == [
        False,
        True,
        True,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_page_outcomes(spark, {})
    assert filter_urls(empty_df, empty_df, URL_RULES).isEmpty()

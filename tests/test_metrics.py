"""Test metrics at their thresholds, and approximate counts and quantiles against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from caretally.operators import (
    claims,
    enrichment,
    exceptions,
    funding,
    kpis,
    rollups,
    visits,
)
from caretally.schema import ALLOCATIONS, CLAIMS, CLIENTS, EXCEPTIONS, FUNDERS, VISITS
from caretally.sources.exports import Sources
from tests.support import make_export_df, collect_as_dict, values


def compute_headline_kpis(spark, claim_rows, exception_rows, budget=1000):
    claims_df = make_export_df(spark, CLAIMS, *claim_rows)
    allocations_df = make_export_df(spark, ALLOCATIONS, {"allocated_amount": budget})
    visits_df = make_export_df(
        spark, VISITS, {}, {"visit_status": "Missed", "completed_hours": "0.5"}
    )
    utilization_df = funding.compute_allocation_utilization(allocations_df, claims_df)
    exceptions_df = make_export_df(spark, EXCEPTIONS, *exception_rows)
    return kpis.compute_kpis(claims_df, exceptions_df, utilization_df, visits_df)


def test_headline_approval_rate_is_weighted_by_claim_amount(spark):
    claim_rows = [
        {"claim_amount": 900},
        {"claim_amount": 450, "claim_status": "Rejected"},
    ]
    exception_rows = [
        {"exception_status": status} for status in ("Open", None, "Resolved")
    ]
    kpis_df = compute_headline_kpis(spark, claim_rows, exception_rows)
    assert values(kpis_df, *kpis.KPI_COLUMNS) == [
        (2, 1, 2.5, 1350, 900, 66.7, 2, 20, 1)
    ]


@pytest.mark.parametrize(
    ("approved", "code"),
    [(599, "approval_low"), (600, "approval_moderate"), (800, "approval_healthy")],
)
def test_only_approval_and_funding_observations_without_exceptions(
    spark, approved, code
):
    rows = [
        {"claim_amount": approved},
        {"claim_amount": 1000 - approved, "claim_status": None},
    ]
    observations_df = kpis.build_observations(compute_headline_kpis(spark, rows, []))
    assert values(observations_df, "position", "code", "figure") == [
        (1, code, approved / 10),
        (2, "funding_ok", 0),
    ]


def test_observations_include_metrics_and_have_consecutive_positions(spark):
    high_priority = {"priority": "High", "exception_amount": "1234.50"}
    rows = sorted(
        kpis.build_observations(
            compute_headline_kpis(spark, [{}], [high_priority], budget=100)
        ).collect()
    )
    assert [row.code for row in rows[1:]] == [
        "funding_at_risk",
        "open_exceptions",
        "high_priority",
    ]
    assert [row.exposure for row in rows] == [None, None, 1234.5, None]
    assert "100.0%" in rows[0].sentence and "$1234.50" in rows[2].sentence

    resolved_df = kpis.build_observations(
        compute_headline_kpis(
            spark, [], [{**high_priority, "exception_status": "Resolved"}]
        )
    )
    assert collect_as_dict(resolved_df, "position", "code") == {
        1: "approval_low",
        2: "funding_ok",
        3: "high_priority",
    }


def test_utilization_of_89_96_percent_is_at_risk_only_when_rounded(spark):
    allocations_df = make_export_df(spark, ALLOCATIONS, {"allocated_amount": 1000})
    claims_df = make_export_df(spark, CLAIMS, {"claim_amount": 899.6})
    assert values(
        funding.compute_allocation_utilization(allocations_df, claims_df), "at_risk"
    ) == [False]
    other_dfs = make_export_df(spark, VISITS), make_export_df(spark, FUNDERS, {})
    active_df = funding.compute_active_utilization(
        allocations_df, claims_df, *other_dfs, date(2025, 12, 31)
    )
    assert values(active_df, "utilization_pct", "at_risk") == [(90.0, True)]
    assert funding.compute_active_utilization(
        allocations_df, claims_df, *other_dfs, date(2026, 1, 1)
    ).isEmpty()


def test_utilization_ranking_is_exact_beyond_double_precision(spark):
    allocations_df = make_export_df(
        spark, ALLOCATIONS, *({"allocated_amount": f"9999999999.9{n}"} for n in (8, 9))
    )
    utilization_df = allocations_df.withColumn(
        "total_approved_spend", F.expr("allocated_amount - 0.01")
    )
    assert values(
        funding.rank_by_utilization(utilization_df), "position", "row_no"
    ) == [(1, 2), (2, 1)]


def test_coverage_handles_nested_adjacent_inverted_and_open_ended_periods(spark):
    periods = [
        ("2024-02-01", "2024-02-20"),
        ("2024-02-05", "2024-02-06"),
        ("2024-02-21", "2024-02-25"),
        ("2024-04-10", "2024-04-01"),
        ("2024-06-01", None),
    ]
    covered = ["2024-02-01", "2024-02-10", "2024-02-21", "2024-02-25", "2030-01-01"]
    uncovered = ["2024-01-31", "2024-02-26", "2024-04-05", "2024-04-10"]
    days = covered + uncovered
    gaps_df = funding.find_uncovered_claims(
        make_export_df(
            spark,
            CLAIMS,
            *({"claim_id": day, "visit_id": day} for day in days),
            {"claim_id": "other funder", "visit_id": days[0], "funder_id": "F2"},
        ),
        make_export_df(
            spark, VISITS, *({"visit_id": day, "service_date": day} for day in days)
        ),
        make_export_df(
            spark,
            ALLOCATIONS,
            *(
                {"allocation_start_date": a, "allocation_end_date": b}
                for a, b in periods
            ),
        ),
    )
    expected = {
        **dict.fromkeys(uncovered, "outside_period"),
        "other funder": "no_allocation",
    }
    assert collect_as_dict(gaps_df, "claim_id", "gap") == expected


def test_legacy_summary_counts_each_visit_once_per_claim(spark):
    row_counts = {CLIENTS: 1, VISITS: 2, CLAIMS: 3}
    tables = [
        make_export_df(spark, source, *[{}] * count)
        for source, count in row_counts.items()
    ]
    columns = ["total_visits", "total_hours", "total_claims"]
    assert values(rollups.build_client_summary(*tables), *columns) == [(2, 4, 3)]
    assert values(rollups.build_legacy_client_summary(*tables), *columns) == [
        (6, 12, 3)
    ]


def test_aging_categories_change_after_30_and_60_days(spark):
    detected_dates = ["2024-03-02", "2024-03-01", "2024-02-01", "2024-01-31"]
    exceptions_df = make_export_df(
        spark, EXCEPTIONS, *({"detected_date": day} for day in detected_dates)
    )
    aging_df = exceptions.compute_unresolved_aging(exceptions_df, date(2024, 4, 1))
    assert collect_as_dict(aging_df, "days_open", "aging_category") == {
        30: "Recent",
        31: "Aging",
        60: "Aging",
        61: "Critical",
    }


def test_filter_defaults_skip_all_null_columns(spark):
    clients_df = make_export_df(
        spark, CLIENTS, *({"city": c, "service_program": None} for c in "gfedcba")
    )
    claims_df = make_export_df(
        spark, CLAIMS, *({"client_id": f"C{n}"} for n in range(1, 7))
    )
    cube = enrichment.build_claim_cube(
        claims_df, clients_df, make_export_df(spark, FUNDERS, {})
    )
    expected = enrichment.ClaimFilter(city=tuple("bcdef"), funder_name=("Funder",))
    assert enrichment.fill_filter_defaults(cube) == expected
    assert enrichment.fill_filter_defaults(cube, city=["g"]).city == ("g",)
    assert enrichment.fill_filter_defaults(cube, city=[]).city == ()


def test_transitive_duplicates_form_one_group(spark):
    # Consecutive claims alternate between sharing a visit ID and sharing an amount.
    chained_rows = [
        {"visit_id": f"V{n // 2}", "claim_amount": (n + 1) // 2} for n in range(40)
    ]
    null_client_rows = [
        {"visit_id": v, "client_id": None, "claim_amount": 500}
        for v in ("V100", "V101")
    ]
    groups_df = claims.find_duplicate_groups(
        make_export_df(spark, CLAIMS, *chained_rows, *null_client_rows)
    )
    assert values(groups_df, "group_id", "group_size") == [("K1", 40)] * 40


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    valid_df = Sources(spark, awkward_dir).valid(VISITS)
    groups = defaultdict(list)
    for visit in valid_df.collect():
        if visit.visit_status == "Completed" and visit.service_type is not None:
            for service_type in (visit.service_type, None):
                groups[f"{visit.service_date:%Y-%m}", service_type].append(visit)
    assert set(values(visits.estimate_distinct_clients_and_workers(valid_df))) == {
        (
            *key,
            len(rows),
            len({r.client_id for r in rows}),
            len({r.worker_id for r in rows}),
        )
        for key, rows in groups.items()
    }


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(150_000).selectExpr(
        "concat('C', id) AS client_id",
        "concat('W', id div 3) AS worker_id",
        "date'2024-01-01' AS service_date",
        "string(id % 2) AS service_type",
        "'Completed' AS visit_status",
    )
    columns = ["service_type", "approx_clients", "approx_workers"]
    estimates = collect_as_dict(
        visits.estimate_distinct_clients_and_workers(df.coalesce(1)), *columns
    )
    assert estimates[None] == pytest.approx((150_000, 50_000), rel=0.05)
    assert estimates["0"] == pytest.approx((75_000, 50_000), rel=0.05)
    assert (
        collect_as_dict(
            visits.estimate_distinct_clients_and_workers(df.union(df).repartition(7)),
            *columns,
        )
        == estimates
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantiles_are_input_values_within_half_percent_rank_error(
    spark, request, tables
):
    valid_df = (
        Sources(spark, request.getfixturevalue(tables)).valid(CLAIMS).repartition(4)
    )
    groups = defaultdict(list)
    for claim in valid_df.collect():
        groups[claim.funder_id, claim.claim_status].append(claim.claim_amount)

    for row in claims.estimate_amount_quantiles(valid_df).collect():
        amounts = sorted(groups.pop((row.funder_id, row.claim_status)))
        assert row.claim_count == len(amounts)
        for name, probability in claims.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (probability + 0.005) * len(
                amounts
            )
            assert bisect_right(amounts, row[name]) >= (probability - 0.005) * len(
                amounts
            )
    assert not groups

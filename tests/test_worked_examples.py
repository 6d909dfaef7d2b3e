"""Boundary-case tests for queries, using small inputs and manually calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from caretally.catalog import discover_jobs
from tests.support import FIRST_CHANGE_TIME, collect_as_dict, values, write_sources

REJECTED = {"claim_status": "Rejected"}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, files: dict | None = None, **tables: list[dict]):
        return discover_jobs()[name](
            spark, write_sources(tmp_path / name, files, **tables)
        )

    return run_query


def test_reconciliation_reports_first_matching_finding_per_visit(run):
    fractional_visit = {"completed_hours": "1.5", "hourly_rate": "45.05"}
    visits = [
        fractional_visit,
        fractional_visit,
        {"visit_status": None},
        {},
        {},
        {"hourly_rate": None},
    ]
    claims = [
        {"claim_amount": "67.58"},
        {"visit_id": "V2", "claim_amount": "67.57", "claim_status": None},
        *({"visit_id": visit_id} for visit_id in ("V3", "V3", "V5", "V5", "V6", "V9")),
        {"visit_id": "V4", **REJECTED},
    ]
    assert values(
        run("visit_claim_reconciliation", service_visits=visits, claims=claims)
    ) == [
        ("V2", "amount_differs", 1, Decimal("67.57"), Decimal("67.58")),
        ("V3", "not_completed", 2, 200, 100),
        ("V4", "unbilled", 0, 0, 100),
        ("V5", "multiple_claims", 2, 200, 100),
        ("V6", "amount_differs", 1, 100, None),
        ("V9", "no_visit", 1, 100, None),
    ]


def test_claim_on_sla_deadline_is_not_late(run):
    claims = [
        {"claim_date": "2024-03-11", "submitted_late_flag": True},
        {"claim_date": "2024-03-12", "submitted_late_flag": None, **REJECTED},
        {"claim_date": "2024-03-15", "submitted_late_flag": True, "claim_amount": 50},
        {"funder_id": "F2"},
    ]
    funders = [{}, {"documentation_sla_days": None}]
    result_df = run(
        "funder_sla_compliance", claims=claims, service_visits=[{}], funders=funders
    )
    assert values(result_df) == [("F1", "2024-03", 3, 2, 150, 2.5, 1, 2)]


def test_budget_alerts_at_90_percent_and_overruns_only_above_100_percent(run):
    amounts = ["899.99", "0.01", "100.00", "0.01"]
    claims = [
        {"claim_date": f"2024-01-0{n}", "claim_amount": a}
        for n, a in enumerate(amounts, 1)
    ]
    allocations = [
        {"allocated_amount": 400},
        {"allocated_amount": 600},
        {"client_id": "C2"},
    ]
    assert values(
        run("funding_burn_down", funding_allocations=allocations, claims=claims)
    ) == [
        ("C1", "F1", 1000, Decimal("1000.01"), date(2024, 1, 2), date(2024, 1, 4)),
        ("C2", "F1", 1000, 0, None, None),
    ]


def test_funder_limit_usage_accumulates_across_year_boundary(run):
    claims = [
        {"claim_date": "2024-12-31", "claim_amount": 1000},
        {"claim_date": "2025-01-01", "claim_amount": 10},
        {"funder_id": "F2"},
        {"funder_id": "F3"},
        REJECTED,
    ]
    funders = [{}, {"claim_limit": 0}, {"claim_limit": None}]
    usage_df = run("funder_limit_usage", claims=claims, funders=funders)
    assert values(usage_df.drop("funder_name")) == [
        ("F1", "2024-12", 1000, 1000, 1000, 100.0, False),
        ("F1", "2025-01", 1000, 10, 1010, 101.0, True),
        ("F2", "2024-03", 0, 100, 100, None, True),
        ("F3", "2024-03", None, 100, 100, None, None),
    ]


def test_backlog_excludes_exception_from_its_resolved_date(run):
    date_ranges = [
        ("2023-12-31", None),
        ("2024-02-28", "2024-03-01"),
        ("2024-02-29", "2024-02-29"),
        ("2024-02-29", "2024-02-28"),
    ]
    exceptions = [
        {"detected_date": start, "resolved_date": end} for start, end in date_ranges
    ]
    backlog_df = run("daily_exception_backlog", reconciliation_exceptions=exceptions)
    by_day = collect_as_dict(backlog_df, *backlog_df.columns)
    assert len(by_day) == 366
    assert [by_day[date(2024, 2, 27) + timedelta(n)] for n in range(4)] == [
        (0, 0, 1, 10),
        (1, 0, 2, 20),
        (1, 1, 2, 20),
        (0, 1, 1, 10),
    ]


def test_at_risk_funding_groups_equal_allocations_and_excludes_usage_below_90_percent(
    run,
):
    allocations = [
        {},
        {"allocated_amount": "1000.01"},
        *[{"allocated_amount": 1600}] * 2,
    ]
    result_df = run(
        "top_at_risk_funding",
        funding_allocations=[*allocations, {"funder_id": "F9"}],
        claims=[{"claim_amount": 900}, {"claim_amount": 900, "funder_id": "F9"}],
        funders=[{}],
    )
    assert values(result_df) == [
        (1, "C1", "F1", "Funder", 1600, 2, 1800, 112.5, -200),
        (2, "C1", "F1", "Funder", 1000, 1, 900, 90.0, 100),
    ]


def test_rejections_are_grouped_by_reason_with_rates_over_all_claims(run):
    late = {"rejection_reason": "Late"}
    claims = [
        REJECTED,
        *[{**REJECTED, **late}] * 2,
        {"claim_status": None, **late},
        *[{}] * 12,
    ]
    tables = {"claims": [*claims, {"funder_id": "F9", **REJECTED}], "funders": [{}]}
    assert values(run("rejection_rates", **tables)) == [
        ("F1", "Funder", None, 1, 100, 16, 6.3),
        ("F1", "Funder", "Late", 2, 200, 16, 12.5),
    ]
    assert values(run("rejection_breakdown", **tables)) == [
        ("F1", "Funder", None, "Late", 1, 100),
        ("F1", "Funder", "Rejected", None, 1, 100),
        ("F1", "Funder", "Rejected", "Late", 2, 200),
    ]


def test_delay_metrics_count_distinct_visits_and_all_their_claims(run):
    visits = [{"documentation_delay_days": days} for days in (1, 1, 2, 0)]
    visits.append({"documentation_delay_days": 1, "visit_status": "Missed"})
    claims = [
        REJECTED,
        {},
        {"claim_status": None},
        {"visit_id": "V4"},
        {"visit_id": "V5"},
    ]
    tables = {"service_visits": visits, "claims": claims}
    expected = [(1, 2, 4, 3, 1, 33.3), (2, 1, 1, 0, 0, None)]
    assert values(run("delay_vs_rejection", **tables)) == expected
    expected_daily = [(date(2024, 3, 4), "Wound Dressing", *row) for row in expected]
    assert values(run("doc_delay_rejection_daily", **tables)) == expected_daily


def test_null_service_type_is_distinguished_from_subtotal(run):
    visits = [{"service_type": None, "completed_hours": None}]
    visits.append({"visit_id": "V1", "service_type": "A"})
    assert values(run("service_delivery_totals", service_visits=visits)) == [
        ("month", "2024-03", None, 2, 4, 2, -2),
        ("month_service", "2024-03", None, 1, 2, 0, -2),
        ("month_service", "2024-03", "A", 1, 2, 2, 0),
        ("service", None, None, 1, 2, 0, -2),
        ("service", None, "A", 1, 2, 2, 0),
        ("total", None, None, 2, 4, 2, -2),
    ]


def test_date_filter_is_inclusive_and_filter_options_require_matching_claims(run):
    days = ["2024-03-31", "2024-04-01", "2024-09-30", "2024-10-01", "2025-01-01"]
    claims = [{"visit_id": f"V{n}"} for n in range(1, 5)]
    tables = {
        "service_visits": [{"service_date": day} for day in days],
        "claims": [*claims, {"visit_id": "V2", "client_id": "C2"}],
        "care_clients": [
            {"service_program": None},
            {"city": "a"},
            {"city": "Unclaimed"},
        ],
        "funders": [{"funder_name": "Norvane Care Fund"}],
    }
    assert values(run("filtered_claims", **tables), "claim_id") == ["K2", "K3"]
    assert values(run("claim_filter_options", **tables)) == [
        ("city", 1, "Torvalwick"),
        ("city", 2, "a"),
        ("funder_name", 1, "Norvane Care Fund"),
        ("service_date", 1, "2024-03-31"),
        ("service_date", 2, "2024-10-01"),
        ("service_program", 1, "Respite"),
    ]


def test_aging_by_priority_reports_actual_and_legacy_ages(run):
    exceptions = [
        {
            "priority": "High",
            "detected_date": "2024-11-16",
            "resolved_date": "2024-11-17",
        },
        {"priority": "High", "detected_date": "2024-12-15"},
        {"priority": None, "detected_date": "2025-01-20"},
        {"exception_status": None},
    ]
    assert values(run("aging_by_priority", reconciliation_exceptions=exceptions)) == [
        (None, 3, 1, 10, -5.0, -5, -5.0, -5),
        ("High", 1, 2, 20, 45.5, 60, 14.5, 29),
    ]


def test_file_checks_detect_invalid_dates_missing_columns_and_duplicates(run):
    # Most of these lines are intentionally malformed.
    claim_lines = [
        "K1,2024-02-29",
        '"K1",2023-02-29',
        "K2, 2024-01-01",
        "K3,",
        "K4",
        "K1,x,y",
    ]
    funder_lines = ["F1,A", "F1,A,,", "F1,B"]
    files = {
        "a/claims.csv": ["claim_id,claim_date", *claim_lines],
        "b/funders.csv": [
            "FUNDER_ID,funder_name,funding_type,claim_limit",
            *funder_lines,
        ],
        "c/claims.csv": [None, "K1,never"],
    }
    assert values(run("check_date_text", files)) == [
        ("claims", "claim_date", 3, 2, 1, "WARN")
    ]
    assert values(
        run("check_required_columns", files), "missing_count", "missing_columns"
    ) == [
        (2, "documentation_sla_days,funder_id"),
        (5, "claim_amount,claim_status,client_id,funder_id,visit_id"),
    ]
    assert values(run("check_file_duplicates", files)) == [
        ("a/claims.csv", "claims", "claim_id", 5, 1, "FAIL"),
        ("b/funders.csv", "funders", None, 3, 1, "FAIL"),
    ]


def test_duplicate_ids_report_distinct_versions_and_deduplication_keeps_first_row_intact(
    run,
):
    null_id_row = {"allocation_id": None}
    rows = [
        {"approved_hours": None},
        null_id_row,
        {"allocation_id": "A1"},
        null_id_row,
        {},
    ]
    assert values(run("check_repeated_ids", funding_allocations=rows)) == [
        ("funding_allocations", None, 1, 1, 2, 4),
        ("funding_allocations", "A1", 1, 2, 1, 3),
    ]
    deduplicated_df = run("allocations_keep_first", funding_allocations=rows)
    expected = [(1, None, 1), (2, 100, 1), (5, 100, 0)]
    assert (
        values(deduplicated_df, "row_no", "approved_hours", "dropped_rows") == expected
    )


def test_value_can_violate_multiple_constraints_but_null_violates_only_not_null(run):
    exceptions = [
        {"priority": "😀" * 10, "exception_amount": 0},
        {"priority": "High       ", "exception_amount": "-0.01"},
        {"priority": None},
    ]
    violations_df = run(
        "check_warehouse_constraints", reconciliation_exceptions=exceptions
    )
    assert values(violations_df.drop("source_table")) == [
        ("exception_amount", "non_negative", 1),
        ("priority", "allowed_values", 2),
        ("priority", "max_length", 1),
        ("priority", "not_null", 1),
    ]


def test_interrupted_load_exposes_only_dimensions_and_rerun_is_idempotent(run):
    result_df = run(
        "resume_star_load",
        care_clients=[{}, {}, {}],
        care_workers=[{}],
        service_visits=[{}, {"visit_id": "V1"}, {}, {"worker_id": "W9"}],
    ).filter("source_table IN ('care_clients', 'service_visits')")
    assert values(result_df) == [
        ("repeated", "care_clients", 3),
        ("repeated", "service_visits", 2),
        ("restarted", "care_clients", 3),
        ("restarted", "service_visits", 2),
        ("stopped", "care_clients", 3),
        ("stopped", "service_visits", 0),
    ]


def test_returning_to_an_earlier_status_starts_a_new_period(run):
    null_status = {"claim_status": None}
    changes = [{}, null_status, null_status, {}, {"change_no": 2, **null_status}]
    initial_claims = [REJECTED, {"claim_id": "K1"}]
    history_df = run(
        "claim_status_history", claims=initial_claims, claim_updates=changes
    )
    start = FIRST_CHANGE_TIME.timestamp()
    hour_exprs = [
        f"(unix_seconds({name}) - {start}) / 3600"
        for name in ("valid_from", "valid_to")
    ]
    periods_df = history_df.selectExpr(
        "period_no", "claim_status", *hour_exprs, "is_current"
    ).toDF(*"abcde")
    assert values(periods_df) == [
        (1, "Approved", None, 2, False),
        (2, None, 2, 4, False),
        (3, "Approved", 4, None, True),
    ]


def test_restatement_separates_new_moved_and_revised_visits(run):
    changes = [
        {"service_date": "2024-04-01", "completed_hours": 3},
        {"visit_id": "V2", "visit_status": "Cancelled"},
        {"visit_id": "V9", "completed_hours": 5},
    ]
    dims = {"care_clients": [{}], "care_workers": [{}]}
    result_df = run(
        "monthly_restatement", **dims, service_visits=[{}] * 3, visit_updates=changes
    )
    assert values(result_df) == [
        ("completed_hours", "2024-03", 6, 5, 0, 2, -2, 7),
        ("completed_hours", "2024-04", 0, 0, 3, 0, 0, 3),
    ]

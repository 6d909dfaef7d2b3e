"""Test the outputs that report and view jobs publish in addition to their returned DataFrame."""

from __future__ import annotations

from datetime import date

from caretally.plans import dashboard, kpis, reports, views
from caretally.sources.store import TableStore
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    collect_as_dict,
    run_sql,
    values,
    write_sources,
)


def publish_and_snapshot(spark, report_job, input_dir, tmp_path):
    report_job(spark, input_dir, str(tmp_path))
    return TableStore(spark, str(tmp_path)).snapshot()


def test_overview_trends_and_observations_match_headline_kpis(
    spark, awkward_dir, tmp_path
):
    snapshot = publish_and_snapshot(
        spark, reports.executive_overview_report, awkward_dir, tmp_path
    )
    headline = snapshot.read("executive_headline").first()
    trends_df = snapshot.read("monthly_trends")
    assert sum(values(trends_df, "claim_dollars")) == headline.total_claim_dollars > 0
    assert sum(values(trends_df, "total_visits")) == headline.total_visits
    metrics = collect_as_dict(
        snapshot.read("narrative_observations"), "position", "figure"
    )
    assert (metrics[1], metrics[3]) == (
        headline.approval_rate,
        headline.open_exceptions,
    )


def test_funding_report_publishes_expected_tables(spark, awkward_dir, tmp_path):
    snapshot = publish_and_snapshot(
        spark, reports.funding_health_report, awkward_dir, tmp_path
    )
    assert_matches_sql(
        snapshot.read("at_risk_allocations"), "at_risk_allocations", awkward_dir
    )
    ranking = run_sql(
        SQL_STATEMENTS["allocations_by_utilization"], awkward_dir
    ).to_pylist()
    top_utilized = {
        row["position"]: row["row_no"] for row in ranking if row["position"] <= 100
    }
    assert (
        collect_as_dict(snapshot.read("most_used_allocations"), "position", "row_no")
        == top_utilized
    )
    assert values(snapshot.read("funding_observations"), "position") == [1, 2, 3]


def test_operations_report_publishes_expected_tables(spark, awkward_dir, tmp_path):
    snapshot = publish_and_snapshot(
        spark, reports.operations_report, awkward_dir, tmp_path
    )
    other_tables = set(snapshot.names) - {"worker_capacity"}
    assert len(other_tables) == 4
    for name in other_tables:
        assert_matches_sql(snapshot.read(name), name, awkward_dir)


def test_exceptions_report_publishes_expected_tables(spark, awkward_dir, tmp_path):
    snapshot = publish_and_snapshot(
        spark, reports.exceptions_report, awkward_dir, tmp_path
    )
    for name in (
        "oldest_exceptions",
        "rejected_claims_by_reason",
        "duplicate_exposure",
    ):
        assert_matches_sql(snapshot.read(name), name, awkward_dir)
    assert snapshot.read("top_risk_claims").count() == 50
    assert snapshot.read("risk_band_distribution").count() == 3


def test_republishing_or_reregistering_replaces_views(spark, tmp_path):
    input_dir = write_sources(tmp_path / "in", funding_allocations=[{}], funders=[{}])
    output_dir = str(tmp_path / "out")
    for as_of, active_count in ((date(2025, 12, 31), 1), (date(2026, 1, 1), 0)):
        views.publish_reporting_views(spark, input_dir, output_dir, as_of)
        assert spark.table("vw_funding_utilization").count() == active_count
    views.register_store_views(spark, output_dir)
    assert spark.table("vw_funding_utilization").count() == 0
    views.register_store_views(spark, output_dir, date(2025, 12, 31))
    assert spark.table("vw_funding_utilization").count() == 1


def test_dashboard_uses_unfiltered_kpis_and_saved_risk_scores(
    spark, awkward_dir, tmp_path
):
    metrics = dashboard.dashboard_refresh_end_to_end(
        spark, awkward_dir, str(tmp_path)
    ).first()

    unfiltered_kpis = kpis.executive_kpis(spark, awkward_dir).first()
    for name in ("total_visits", "total_claim_dollars", "approval_rate"):
        assert metrics[name] == unfiltered_kpis[name]
    assert metrics.open_exposure == unfiltered_kpis.open_exception_exposure
    assert metrics.at_risk_allocations == unfiltered_kpis.funding_at_risk_count
    bands = values(
        TableStore(spark, str(tmp_path / "risk")).read("risk_scores"), "risk_band"
    )
    assert metrics.kept_claims == metrics.scored_claims == len(bands)
    assert metrics.high_risk_claims == bands.count("High")


def test_dashboard_is_written_without_model(spark, tmp_path):
    input_dir = write_sources(
        tmp_path / "in",
        care_workers=[{"weekly_capacity_hours": 1}],
        service_visits=[{}],
        claims=[{"claim_amount": 900}, {"client_id": None, "claim_status": "Rejected"}],
        funding_allocations=[{}, {"allocated_amount": -1}],
    )
    metrics_df = dashboard.dashboard_refresh_end_to_end(spark, input_dir, str(tmp_path))
    assert values(metrics_df) == [(5, 2, 1, 1000, 90.0, 1000, 1, 1, 0, 0, 0)]
    snapshot = TableStore(spark, str(tmp_path / "processed")).snapshot()
    status = collect_as_dict(
        snapshot.read("source_status"), "source_table", "data_rows", "path"
    )
    assert status["claims"] == (2, *snapshot.paths("claims"))

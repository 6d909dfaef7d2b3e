from __future__ import annotations

import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caretally.operators import cleaning, quality
from caretally.plans import quality as plans
from caretally.schema import CLAIMS, CLIENTS, SOURCES, VISITS
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore
from tests.support import make_export_df, collect_as_dict, values


def collect_findings(report_df) -> list:
    findings_df = report_df.filter("status != 'PASS'")
    return values(findings_df, "check_name", "column_name", "status", "violations")


def test_clean_and_empty_sources_pass_all_checks(spark, empty_dir):
    clean_tables = {source: make_export_df(spark, source, {}) for source in SOURCES}
    assert values(quality.quality_summary(quality.quality_report(clean_tables))) == [
        (50, 50, 0, 0)
    ]
    assert values(plans.quality_summary(spark, empty_dir)) == [(50, 50, 0, 0)]
    fk_report_df = plans.check_foreign_keys(spark, empty_dir)
    assert (
        values(fk_report_df, "status", "orphan_rows", "examples")
        == [("PASS", 0, None)] * 8
    )


def test_missing_columns_are_reported_and_their_checks_skipped(spark):
    report_df = quality.quality_report(
        {CLIENTS: make_export_df(spark, CLIENTS, {}).drop("city", "client_id")}
    )
    assert collect_findings(report_df) == [("required_columns", None, "FAIL", 2)]
    assert (
        "(client_id, city)"
        in collect_as_dict(report_df, "check_name", "detail")["required_columns"]
    )


def test_string_columns_are_validated_as_parsed_values(spark):
    rows = [{"completed_hours": 10}, {"hourly_rate": -1}, {"service_date": None}]
    visits_df = make_export_df(spark, VISITS, *rows)
    string_df = visits_df.select(
        *(F.col(name).cast("string") for name in visits_df.columns)
    )
    # The date is intentionally invalid.
    report_df = quality.quality_report(
        {VISITS: string_df.replace("2024-03-04", "2024-02-30")}
    )
    assert collect_findings(report_df) == [
        ("completed_hours_tolerance", "completed_hours", "WARN", 1),
        ("date_parsable", "service_date", "WARN", 2),
        ("non_negative", "hourly_rate", "WARN", 1),
        ("null_check", "service_date", "WARN", 1),
    ]


def test_report_runs_only_selected_checks(spark):
    visits_df = make_export_df(
        spark, VISITS, *({"client_id": c} for c in ("C1", "C9", "C9", "c1", None))
    )
    tables = {CLIENTS: make_export_df(spark, CLIENTS, {}), VISITS: visits_df}
    assert values(
        quality.quality_report(tables, ["foreign_key"]), "status", "detail"
    ) == [("FAIL", "2 unknown id(s) in service_visits.client_id (such as C9)")]
    with pytest.raises(ValueError, match="Unknown checks"):
        quality.quality_report(tables, ["spelling"])


def test_claims_for_same_visit_are_flagged_as_duplicates_despite_unique_ids(spark):
    report_df = quality.quality_report({CLAIMS: make_export_df(spark, CLAIMS, {}, {})})
    assert collect_findings(report_df) == [("duplicates", "visit_id", "FAIL", 1)]


def test_duplicate_check_falls_back_to_next_id_column_then_full_rows(spark):
    rows = [{}, {}, {"completed_hours": 1}, {"client_id": "C2", "hourly_rate": 1}]
    visits_df = make_export_df(spark, VISITS, *rows)
    for missing_cols, expected in (
        (["visit_id"], ("duplicates", "client_id", "FAIL", 2)),
        (["visit_id", "client_id", "worker_id"], ("duplicates", None, "FAIL", 1)),
    ):
        report_df = quality.quality_report(
            {VISITS: visits_df.drop(*missing_cols)}, ["duplicates"]
        )
        assert collect_findings(report_df) == [expected]


def test_report_writes_single_csv_and_logs_totals(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "caretally"):
        statuses = values(
            plans.quality_report(spark, awkward_dir, str(tmp_path)), "status"
        )

    (report_dir,) = TableStore(spark, str(tmp_path)).snapshot().paths("quality_report")
    (csv_path,) = Path(report_dir).glob("*.csv")
    csv_rows = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert sorted(row["status"] for row in csv_rows) == statuses
    assert all(row["source_table"] in row["detail"] for row in csv_rows)
    totals = len(statuses), *map(statuses.count, ("PASS", "WARN", "FAIL"))
    assert caplog.messages == ["{} checks: {} PASS, {} WARN, {} FAIL".format(*totals)]


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_union_of_valid_and_rejected_rows_equals_input(spark, awkward_dir, source):
    raw_df = Sources(spark, awkward_dir).raw(source)
    valid_df = cleaning.valid_rows(raw_df, source)
    rejected_df = cleaning.rejected_rows(raw_df, source)
    assert values(valid_df.union(rejected_df.drop("reasons"))) == values(raw_df)

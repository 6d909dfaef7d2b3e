"""Tests for reading CSV exports and delivered files, and for exporting processed rows."""

from __future__ import annotations

import csv
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from caretally.plans import batch, deliveries, processing, quality
from caretally.schema import CLAIMS, CLIENTS, SOURCES, VISITS
from caretally.sources.exports import MissingSourcesError, Sources
from caretally.sources.store import TableStore
from tests.support import (
    make_export_df,
    collect_as_dict,
    settings,
    values,
    write_sources,
)

CLAIM_HEADER = ",".join(CLAIMS.required_columns)


def test_error_lists_all_missing_sources(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(CLAIM_HEADER)
    with pytest.raises(MissingSourcesError) as exc_info:
        Sources(spark, str(tmp_path)).require()
    assert exc_info.value.names == [
        source.name for source in SOURCES if source is not CLAIMS
    ]


def test_source_status_reports_loaded_and_missing_tables(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("claim_id\nK1\nK1\n")
    status = quality.source_table_status(spark, str(tmp_path))
    expected = {source.name: ("missing", 0, False, None) for source in SOURCES}
    expected["claims"] = ("loaded", 2, False, "claims.csv")
    assert collect_as_dict(status, *status.columns) == expected


def test_parquet_without_row_no_raises_when_ordering_is_required(spark, tmp_path):
    make_export_df(spark, CLIENTS, {}).drop("row_no").write.parquet(
        str(tmp_path / "care_clients.parquet")
    )
    with pytest.raises(PySparkException, match="has no row_no"):
        Sources(spark, str(tmp_path)).current(CLIENTS).collect()


def test_csv_export_is_read_by_column_name_in_file_order(spark, tmp_path):
    (tmp_path / "clients.csv").write_bytes(
        b"active_flag,client_id,client_name,intake_date,note\r\n"
        b"True,C1,First,2023-01-05,x\r\n"
        b'False,C2,"Two, ""B""\nlines",not a date,x\r\n'
        b",C1,Corrected,2023-01-06,x\r\n"
    )
    clients = Sources(spark, str(tmp_path)).current(CLIENTS)
    assert values(clients) == [
        (2, "C2", 'Two, "B"\nlines', None, None, None, False),
        (3, "C1", "Corrected", None, None, date(2023, 1, 6), None),
    ]


def test_multiline_csv_is_parsed_across_input_splits(spark, tmp_path):
    rng = random.Random(0)
    csv_dir = tmp_path / "claims.csv"
    tokens = ["a", ",", '"', "\n", "\r\n", '",', "é" * 150]
    reasons = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(300)]
    csv_dir.mkdir()
    with open(csv_dir / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [("claim_id", "rejection_reason"), *enumerate(reasons)]
        )
    (csv_dir / "b.csv").write_text('rejection_reason,claim_id\n5" wide,300\n\nlast,301')

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        claims = Sources(spark, str(tmp_path)).raw(CLAIMS)

    rows = values(claims, "row_no", "claim_id", "rejection_reason")
    expected = enumerate([*reasons, '5" wide', "last"])
    assert [row[1:] for row in rows] == [
        (str(claim_id), reason) for claim_id, reason in expected
    ]


def test_malformed_csv_records_are_reported_with_raw_text(spark, tmp_path):
    for source in SOURCES:
        (tmp_path / f"{source.name}.csv").write_text(",".join(source.columns))
    # All lines except the first are intentionally malformed.
    claims = [
        "K1,V1,C1,F1,2024-01-01,1.00,Approved,,false,false",
        "K2,V2,C1,F1,2024-01-01,2.00,Approved",
        "K3,V3,C1,F1,2024-01-01,3.00,Approved,,Y,false",
        "K4,V4,C1,F1,2024-01-01,$88.00,Approved,,false,false",
        "K5,V5,C1,F1,2024-01-01,2,5,Approved,,false,false",
    ]
    (tmp_path / "claims.csv").write_text("\n".join([",".join(CLAIMS.columns), *claims]))

    batch.batch_load_end_to_end(spark, str(tmp_path), str(tmp_path / "out"))

    store = TableStore(spark, str(tmp_path / "out" / "processed"))
    assert values(store.read("claims"), "claim_amount", "line_text") == [
        (1, None),
        (2, claims[1]),
        (3, claims[2]),
    ]
    assert values(store.read("claims_rejected"), "line_text") == claims[3:]
    warnings = store.read("quality_report").filter(
        "status = 'WARN' AND check_name != 'null_check'"
    )
    assert values(warnings, "check_name", "column_name", "violations") == [
        ("field_count", None, 2),
        ("value_parsable", "claim_amount", 1),
        ("value_parsable", "submitted_late_flag", 1),
    ]


def test_office_file_load_accounts_for_every_line(spark, tmp_path):
    # Most of these lines are intentionally invalid.
    lines = [
        CLAIM_HEADER + ",submitted_late_flag",
        "K1,V1,C1,F1,2024-05-01,7.00,Approved",
        "K2,V2,C1,F1,2024-05-01,1.00,Approved,Y",
        "K3,V9,C1,F1,2024-05-01,1.00,Approved,true",
        "K4,V1,C1,F1,2024-05-01,$88.00",
        "K5,V1,C1,F1,2024-05-01,-1,Approved,true",
        "K6,V1,C1,F1,2024-05-01,2,5,Approved,true",
    ]
    visits = [
        ",".join(VISITS.required_columns),
        "V2,C1,W1,2026-01-01,New,1,1.5,9,Missed",
    ]
    files = {
        "a/claims.csv": lines,
        "b/claims.csv": [None, "K7"],
        "a/service_visits.csv": visits,
    }
    source_dir = write_sources(
        tmp_path / "in", files, **{source.name: [{}] for source in SOURCES}
    )
    store = TableStore(spark, str(tmp_path / "out"))

    summary = deliveries.load_office_files(spark, source_dir, store.folder.root)

    metrics = collect_as_dict(summary, *summary.columns)
    assert metrics["claims"] == (2, 2, 3, 2, 2, 1, 2, 8)
    assert metrics["service_visits"] == (0, 0, 1, 0, 0, 0, 2, 3.5)
    assert metrics["funders"] == (0, 0, 0, 0, 0, 0, 1, None)
    assert values(
        store.read("claims_office_unreadable"), "line_no", "column_name", "text"
    ) == [
        (3, "submitted_late_flag", "Y"),
        (5, "claim_amount", "$88.00"),
    ]
    assert values(store.read("claims_office_rejected"), "line_text") == lines[4:6]
    assert values(store.read("claims_office_refused"), "line_text") == [lines[6], "K7"]

    before = store.snapshot()
    deliveries.load_office_files(spark, source_dir, store.folder.root)
    assert store.snapshot().paths("fact_claim") == before.paths("fact_claim")


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    for office, line_count in (("north", 400), ("south", 3)):
        (tmp_path / office).mkdir()
        text = "".join(f"{office},line {n}\n" for n in range(1, line_count + 1))
        (tmp_path / office / "claims.csv").write_text(text)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = Sources(spark, str(tmp_path)).delivered_lines().collect()

    assert len({line.line_id for line in lines}) == 403
    assert {line.source_table for line in lines} == {"claims"}
    for line in lines:
        assert (
            line.line_text == f"{Path(line.file_name).parent.name},line {line.line_no}"
        )


def test_malformed_lines_are_stored_with_location_and_raw_text(spark, tmp_path):
    # The lines after the first record are intentionally malformed.
    lines = [
        CLAIM_HEADER,
        "K1,V1,,F1,2024-01-01,1.005,Approved",
        "",
        "K2,V1",
        "K3,V1,,,soon,2,",
    ]
    files = {"a/claims.csv": lines, "b/claims.csv": ["claim_id", "K4"]}
    output_dir = str(tmp_path / "out")

    deliveries.read_claim_files(
        spark, write_sources(tmp_path / "in", files), output_dir
    )

    store = TableStore(spark, output_dir)
    assert values(
        store.read("claims_delivered"), "claim_id", "outcome", "claim_amount"
    ) == [
        ("K1", "ok", Decimal("1.01")),
        ("K3", "bad_value", 2),
    ]
    bad_records = store.read("claims_faulty_lines")
    assert values(bad_records, "file_name", "line_no", "outcome", "line_text") == [
        ("a/claims.csv", 4, "malformed", lines[3]),
        ("a/claims.csv", 5, "bad_value", lines[4]),
        ("b/claims.csv", 2, "missing_columns", "K4"),
    ]


def test_sources_without_files_are_logged_in_single_warning(spark, tmp_path, caplog):
    files = {f"a/{source.name}.csv": ["only a header"] for source in SOURCES[2:]}
    deliveries.source_file_status(spark, write_sources(tmp_path, files))
    assert caplog.messages == ["No files have arrived for: care_clients, care_workers"]


def test_processed_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        *"a ,\"\\\r\n\t#'\0é\ufeff\u2028😀",
        "e\u0301",
        "\r\n",
        '""',
        "NA",
        "null",
    ]
    texts = [*tokens, "x" * 100_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)]
    claims = [{"claim_id": text, "rejection_reason": text} for text in texts]
    claims += [
        {"rejection_reason": ""},
        {"claim_date": "0001-01-01"},
        {"claim_date": "9999-12-31"},
    ]
    source_dir = write_sources(tmp_path, claims=claims)

    result = processing.processed_claims_round_trip(spark, source_dir)

    input_rows = values(Sources(spark, source_dir).raw(CLAIMS))
    assert values(result) == [
        tuple(None if v == "" else v for v in row) for row in input_rows
    ]


def test_visit_export_is_partitioned_by_service_type(spark, tmp_path):
    types = [
        "Foot Care",
        "foot care",
        "Foot Care ",
        "",
        None,
        "a/b=c",
        "É" * 400,
        "Foot Care",
    ]
    source_dir = write_sources(
        tmp_path / "in", service_visits=[{"service_type": t} for t in types]
    )
    output_dir = str(tmp_path / "out")

    for service_type, expected in (("Foot Care", [1, 8]), ("", [4]), (None, [5])):
        assert (
            values(
                processing.visit_detail_export(
                    spark, source_dir, output_dir, service_type
                ),
                "row_no",
            )
            == expected
        )

    snapshot = TableStore(spark, output_dir).snapshot()
    exported = collect_as_dict(snapshot.read("visit_detail"), "row_no", "service_type")
    assert exported == collect_as_dict(
        Sources(spark, source_dir).raw(VISITS), "row_no", "service_type"
    )
    assert len(list(Path(*snapshot.paths("visit_detail")).glob("service_key=*"))) == 7

"""Tests for incremental warehouse loads and the end-to-end batch pipeline."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caretally.plans import batch, kpis, processing, views, warehouse
from caretally.schema import CLAIMS, FACTS, PARENT_TABLE, SOURCES, STAR_TABLES
from caretally.sources.exports import MissingSourcesError, Sources
from caretally.sources.store import TableStore
from caretally.streaming.facts import stream_fact_upsert
from tests.support import (
    assert_matches_sql,
    collect_as_dict,
    get_physical_plan,
    values,
    write_sources,
)

SINGLE_ROW_SOURCES = {source.name: [{}] for source in SOURCES}


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    """Run the batch load once and return its output directory and result."""
    output_dir = str(tmp_path_factory.mktemp("batch"))
    return output_dir, batch.batch_load_end_to_end(spark, awkward_dir, output_dir)


def test_warehouse_has_unique_keys_and_referential_integrity(spark, loaded):
    snapshot = TableStore(spark, f"{loaded[0]}/warehouse").snapshot()
    tables = {
        name: snapshot.read(name).toArrow().to_pydict() for name in snapshot.names
    }
    for table in STAR_TABLES:
        ids = tables[table.name][table.source.key]
        assert ids and len(ids) == len(set(ids))
    for fact in FACTS:
        assert set(tables[fact.name]["date_key"]) <= set(tables["dim_date"]["date_key"])
        for key in fact.source.foreign_keys:
            assert set(tables[fact.name][key]) <= set(
                tables[PARENT_TABLE[key].name][key]
            )
    service_types = set(tables["fact_service_visit"]["service_type"])
    assert service_types <= set(tables["dim_service"]["service_code"])


def test_batch_rerun_does_not_rewrite_warehouse_tables(spark, awkward_dir, loaded):
    output_dir, expected = loaded
    store = TableStore(spark, f"{output_dir}/warehouse")
    before = store.snapshot()

    assert values(
        batch.batch_load_end_to_end(spark, awkward_dir, output_dir)
    ) == values(expected)

    after = store.snapshot()
    tables = [name for name in before.names if name.startswith(("dim_", "fact_"))]
    assert len(tables) == 9 and all(
        after.paths(name) == before.paths(name) for name in tables
    )


def test_queries_run_on_processed_files_and_warehouse(spark, awkward_dir, loaded):
    trends = kpis.monthly_trends(spark, f"{loaded[0]}/processed")
    assert_matches_sql(trends, "monthly_trends", awkward_dir)

    loaded_rows = collect_as_dict(loaded[1], "source_table", "loaded_rows")
    totals = kpis.overall_kpis(spark, f"{loaded[0]}/warehouse").first()
    assert totals.total_visits == loaded_rows["service_visits"]
    assert totals.total_exceptions == loaded_rows["reconciliation_exceptions"]

    assert "vw_at_risk_funding" in views.register_store_views(
        spark, f"{loaded[0]}/warehouse"
    )
    flagged = spark.sql(
        "SELECT claim_id FROM fact_claim WHERE duplicate_candidate_flag"
    )
    assert values(spark.table("vw_duplicate_claim_risk"), "claim_id") == values(flagged)


def test_batch_with_missing_sources_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingSourcesError):
        batch.batch_load_end_to_end(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_failed_warehouse_load_preserves_processed_files(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", **SINGLE_ROW_SOURCES)
    (tmp_path / "warehouse").write_text("a file where the folder should be")

    with pytest.raises(batch.WarehouseLoadError, match="processed files are kept"):
        batch.batch_load_end_to_end(spark, source_dir, str(tmp_path), file_format="csv")

    processed = Sources(spark, str(tmp_path / "processed"))
    assert values(processed.raw(CLAIMS)) == values(
        Sources(spark, source_dir).raw(CLAIMS)
    )


def test_rerun_drops_rejected_table_when_empty(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for amount, expected in ((-1, ["claims_rejected"]), (1, [])):
        source_dir = write_sources(
            tmp_path / str(amount), claims=[{"claim_amount": amount}]
        )
        processing.clean_and_split_sources(spark, source_dir, output_dir)
        names = TableStore(spark, output_dir).snapshot().names
        assert [name for name in names if name.endswith("_rejected")] == expected


def test_later_export_is_upserted_into_existing_warehouse(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial = {
        **SINGLE_ROW_SOURCES,
        "claims": [{"row_no": 50, "rejection_reason": "Unsigned"}, {}],
    }
    warehouse.load_star_schema(
        spark, write_sources(tmp_path / "first", **initial), output_dir
    )
    later_claims = [
        {"claim_date": "2026-05-01", "submitted_late_flag": None},
        {"claim_id": "K3"},
        {"claim_id": "K4", "visit_id": "V9", "claim_status": "Paid"},
    ]
    later_export_dir = write_sources(tmp_path / "later", claims=later_claims)

    warehouse.load_star_schema(spark, later_export_dir, output_dir)

    store = TableStore(spark, output_dir)
    columns = ["claim_date", "date_key", "rejection_reason", "submitted_late_flag"]
    assert collect_as_dict(store.read("fact_claim"), "claim_id", *columns) == {
        "K1": (date(2024, 3, 6), 20260501, None, False),
        "K2": (date(2024, 3, 6), 20240306, None, False),
        "K3": (date(2024, 3, 6), 20240306, None, False),
    }
    assert values(store.read("claims_quarantine"), "claim_id", "reasons") == [
        ("K4", "claim_status:allowed_values,visit_id:foreign_key")
    ]
    assert Counter(values(store.read("dim_date"), "year")) == {2024: 366, 2026: 365}


@pytest.fixture(scope="module")
def fed(spark, tmp_path_factory):
    """Load the export and all three feeds; return the source directory, store and audit results."""
    base_dir = tmp_path_factory.mktemp("fed")
    source_dir = write_sources(
        base_dir / "in",
        **{
            **SINGLE_ROW_SOURCES,
            "service_visits": [{}, {"service_date": "2024-07-01"}],
        },
        visit_updates=[{"service_date": "2024-05-06", "service_type": "New"}],
        claim_updates=[
            {"visit_id": "V9", "claim_status": None, "claim_date": "2030-01-01"}
        ],
        exception_updates=[{"priority": "Urgent"}],
    )
    store = TableStore(spark, str(base_dir / "out"))
    return (
        source_dir,
        store,
        warehouse.audit_warehouse(spark, source_dir, store.folder.root),
    )


def failures(audit_df) -> list:
    return values(audit_df.filter("status = 'FAIL'").drop("status"))


def test_audit_reports_all_rules_and_detects_violations_from_unvalidated_changes(fed):
    audit_df = fed[2].cache()
    assert failures(audit_df) == [
        ("fact_claim", "claim_status", "not_null", 1),
        ("fact_claim", "visit_id", "foreign_key", 1),
        ("fact_reconciliation_exception", "priority", "allowed_values", 1),
    ]
    assert Counter(values(audit_df, "rule")) == {
        "unique": 10,
        "not_null": 54,
        "non_negative": 7,
        "allowed_values": 4,
        "range": 2,
        "foreign_key": 13,
    }


def test_audit_of_full_load_reports_only_injected_violations(spark, loaded):
    store = TableStore(spark, f"{loaded[0]}/warehouse")
    # Abort the transaction so other tests never see the injected row.
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append(
            "dim_date", txn.read("dim_date").limit(1).withColumn("quarter", F.lit(5))
        )
        violations = failures(warehouse.audit(txn))
        raise InterruptedError
    assert violations == [
        ("dim_date", "date_key", "unique", 1),
        ("dim_date", "date_string", "unique", 1),
        ("dim_date", "quarter", "range", 1),
    ]


def test_reloading_export_does_not_overwrite_feed_changes(spark, fed):
    source_dir, store, _ = fed
    before = store.snapshot()
    warehouse.load_star_schema(spark, source_dir, store.folder.root)
    warehouse.upsert_claims(spark, source_dir, store.folder.root)
    assert all(
        store.snapshot().paths(fact.name) == before.paths(fact.name) for fact in FACTS
    )


def test_export_overwrites_streamed_change_only_if_newer(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", **SINGLE_ROW_SOURCES, claim_updates=[{"claim_amount": 5}]
    )
    store = TableStore(spark, str(tmp_path / "out"))
    stream_fact_upsert(spark, source_dir, store.folder.root)

    for exported_on, amount in ((date(2025, 1, 15), 5), (date(2025, 1, 16), 100)):
        warehouse.load_star_schema(
            spark, source_dir, store.folder.root, exported_on=exported_on
        )
        assert values(store.read("fact_claim"), "claim_amount") == [amount]
    after_replay = warehouse.upsert_claims(spark, source_dir, store.folder.root)
    assert values(after_replay, "claim_amount") == [100]


def test_change_rewrites_only_affected_months_and_reads_use_partition_pruning(fed):
    snapshot = fed[1].snapshot()
    july_path, may_path = map(Path, snapshot.paths("fact_service_visit"))
    assert (july_path.name, may_path.name) == ("month_key=202407", "month_key=202405")
    assert july_path.parent.name < may_path.parent.name

    plan = get_physical_plan(
        snapshot.read("fact_service_visit").filter("month_key = 202405")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*month_key#\d+ = 202405", plan)
    assert not re.search("Join|Exchange|Union", plan)


def test_monthly_operations_use_latest_service_date(spark, fed):
    months = kpis.monthly_operations(spark, fed[1].folder.root).filter(
        "total_visits > 0"
    )
    views.register_store_views(spark, fed[1].folder.root)
    view_months = spark.table("vw_monthly_operations").filter("total_visits > 0")
    assert values(months, "month") == values(view_months, "month") == [5, 7]


def test_dimension_retains_members_missing_from_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    warehouse.load_dim_client(
        spark, write_sources(tmp_path / "a", care_clients=[{}, {}]), output_dir
    )
    later_export_dir = write_sources(
        tmp_path / "b", care_clients=[{"city": None}, {"client_name": None}]
    )
    clients = warehouse.load_dim_client(spark, later_export_dir, output_dir)
    assert collect_as_dict(clients, "client_id", "city") == {
        "C1": None,
        "C2": "Torvalwick",
    }


@pytest.mark.parametrize("job", [warehouse.upsert_visits, warehouse.load_dim_service])
def test_load_is_idempotent(spark, awkward_dir, tmp_path, job):
    store = TableStore(spark, str(tmp_path))
    contents = []
    for _ in range(2):
        job(spark, awkward_dir, str(tmp_path))
        contents.append(
            {name: values(store.read(name)) for name in store.snapshot().names}
        )
    assert contents[0] == contents[1]

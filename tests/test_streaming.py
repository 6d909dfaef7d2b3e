"""Tests that streaming results are unaffected by batching, duplicate delivery or restarts."""

from __future__ import annotations

import os
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caretally.operators.cleaning import valid_rows
from caretally.plans.warehouse import audit
from caretally.risk.features import TARGET, with_target
from caretally.schema import CLAIMS, EXCEPTIONS, SOURCES, VISITS
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction
from caretally.streaming import alerts, facts, scoring, totals, validation
from tests.support import (
    area_under_roc,
    write_feed_file,
    values,
    write_sources,
)

FEEDS = [f"{source.feed}.parquet" for source in SOURCES if source.feed]


def test_stream_scores_changes_with_saved_model_without_refitting(
    spark, sample_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    scoring.stream_claim_scoring(spark, sample_dir, str(tmp_path))
    model_paths = store.snapshot().paths("risk_model")

    scores = scoring.stream_claim_scoring(spark, sample_dir, str(tmp_path)).toPandas()

    assert (
        store.snapshot().paths("risk_model") == model_paths
        and scores.change_no.is_unique
    )
    changes = with_target(Sources(spark, sample_dir).changes(CLAIMS))
    labels = changes.where("claim_status IN ('Approved', 'Rejected')").select(
        "change_no", TARGET
    )
    labeled_scores = scores.merge(labels.distinct().toPandas())
    assert area_under_roc(labeled_scores.risk_score, labeled_scores[TARGET]) >= 0.65


def test_capacity_alert_moves_on_reassignment_and_clears_on_cancellation(
    spark, tmp_path
):
    long_visit = {"completed_hours": 41}
    source_dir = write_sources(
        tmp_path / "in", care_workers=[{}, {}], service_visits=[long_visit]
    )

    def apply_change_and_get_alerts(change: dict) -> list:
        write_feed_file(source_dir, VISITS, [{**long_visit, **change}])
        alerts_df = alerts.stream_capacity_alerts(
            spark, source_dir, str(tmp_path / "out")
        )
        return values(alerts_df, "worker_id")

    assert apply_change_and_get_alerts({"change_no": 2, "worker_id": "W2"}) == ["W2"]
    assert (
        apply_change_and_get_alerts({"change_no": 3, "visit_status": "Cancelled"}) == []
    )
    assert apply_change_and_get_alerts({"change_no": 1}) == []


def test_late_arriving_first_version_updates_only_claim_date(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", claim_updates=[{"change_no": 2, "claim_amount": 2}]
    )
    facts.stream_fact_upsert(spark, source_dir, str(tmp_path / "out"))
    write_feed_file(
        source_dir,
        CLAIMS,
        [{"change_no": 1, "claim_amount": 1, "claim_date": "2024-01-01"}],
    )
    result = facts.stream_fact_upsert(spark, source_dir, str(tmp_path / "out"))
    actual = values(result, "claim_date", "claim_amount", "date_key")
    assert actual == [(date(2024, 1, 1), 2, 20240306)]


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_failed_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch, committed):
    source_dir = write_sources(tmp_path / "in", reconciliation_exceptions=[{}])
    output_dir = str(tmp_path / "out")
    alerts.stream_open_exceptions(spark, source_dir, output_dir)
    write_feed_file(
        source_dir, EXCEPTIONS, [{"exception_amount": 7}, {"exception_id": "X2"}]
    )
    original_commit = Transaction._commit

    def simulate_crash(transaction: Transaction) -> None:
        is_target_batch = values(transaction.read("open_exceptions"), "open_count") == [
            2
        ]
        if committed or not is_target_batch:
            original_commit(transaction)
        if is_target_batch:
            raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "_commit", simulate_crash)
        alerts.stream_open_exceptions(spark, source_dir, output_dir)

    totals = alerts.stream_open_exceptions(spark, source_dir, output_dir)
    assert values(totals, "open_count", "open_exposure") == [(2, 17)]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", visit_updates=[{}])
    validation.stream_visit_validation(spark, source_dir, str(tmp_path / "out"))
    os.utime(write_feed_file(source_dir, VISITS, [{"change_no": 2}]), (1e9, 1e9))

    counts = validation.stream_visit_validation(
        spark, source_dir, str(tmp_path / "out")
    )

    assert values(counts, "accepted_changes") == [2]


def test_rejected_changes_are_stored_with_rule_violations(spark, tmp_path):
    invalid_change = {"change_no": 1, "worker_id": None, "scheduled_hours": -1}
    source_dir = write_sources(
        tmp_path / "in", visit_updates=[invalid_change, invalid_change]
    )
    validation.stream_visit_validation(spark, source_dir, str(tmp_path / "out"))
    rejected = TableStore(spark, str(tmp_path / "out")).read(validation.REJECTED_TABLE)
    assert values(rejected, "reasons") == ["scheduled_hours:negative,worker_id:null"]


def test_batch_rewrites_only_affected_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "GROUPS_PER_BUCKET", 10)
    exceptions = [{"exception_type": f"type {n}"} for n in range(40)]
    source_dir = write_sources(
        tmp_path / "in",
        reconciliation_exceptions=exceptions,
        exception_updates=[{**exceptions[0], "exception_status": "Resolved"}],
    )
    result = alerts.stream_open_exceptions(spark, source_dir, str(tmp_path / "out"))

    buckets = (
        TableStore(spark, str(tmp_path / "out")).snapshot().paths("open_exceptions")
    )
    commit_dirs = [Path(bucket).parent for bucket in buckets]
    assert result.count() == 39 and sorted(
        map(commit_dirs.count, set(commit_dirs))
    ) == [1, 4]


def test_feed_replay_does_not_redeliver_files(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", claim_updates=[{}, {"change_no": 600}])
    inbox_listings = []
    for _ in range(2):
        facts.stream_claim_upsert(spark, source_dir, str(tmp_path / "out"))
        inbox_listings.append(set((tmp_path / "out" / "_inbox").rglob("*")))
    assert inbox_listings[0] == inbox_listings[1]

"""Loads of tables that are too large to broadcast shuffle keys rather than full rows."""

from __future__ import annotations

from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretally.operators import joins
from caretally.operators.cleaning import validity_rules
from caretally.operators.ids import find_duplicate_ids
from caretally.plans.deliveries import load_office_files
from caretally.schema import CLAIMS, FACT_CLAIM, SOURCES
from caretally.sources import warehouse
from caretally.sources.store import TableStore
from caretally.streaming.facts import stream_claim_upsert
from tests.support import (
    make_export_df,
    collect_as_dict,
    settings,
    values,
    write_sources,
)

SIZE = 120_000
NOTE_BYTES = 256


@pytest.fixture(scope="module")
def claims(spark, tmp_path_factory):
    """Claims K1, K2, ... of 100 dollars each."""
    path = str(tmp_path_factory.mktemp("large") / "claims")
    # Synthetic notes give each row a payload that does not compress in a shuffle.
    note = F.expr("sha2(string(row_no), 512) || sha2(string(-row_no), 512)")
    row_numbers_df = spark.range(1, SIZE + 1, numPartitions=2).toDF("row_no")
    df = row_numbers_df.crossJoin(make_export_df(spark, CLAIMS, {}).drop("row_no"))
    df = df.withColumns({"claim_id": F.expr("'K' || row_no"), "rejection_reason": note})
    df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


@contextmanager
def notes_stay_unshuffled(spark):
    """Disable auto-broadcast and assert the block shuffles less than half the notes' total size."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for d in local_dirs
            for file in Path(d.getPath()).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < SIZE * NOTE_BYTES / 2


def load(store: TableStore, claims) -> None:
    with store.transaction() as txn:
        warehouse.load_export(txn, FACT_CLAIM, claims, validity_rules(CLAIMS))


def make_correction_feed(claims):
    """Build a change feed that sets every 50th claim to 7 dollars during January and February."""
    changed_at = (
        "timestamp(date_add(DATE '2025-01-16', int(row_no / 4000))) AS changed_at"
    )
    changes_df = claims.filter("row_no % 50 = 0")
    changes_df = changes_df.withColumn("claim_amount", F.lit(7).cast("decimal(10,2)"))
    return changes_df.selectExpr("row_no AS change_no", changed_at, *CLAIMS.columns)


def count_claims_by_amount(store: TableStore) -> dict:
    counts_df = store.read(FACT_CLAIM.name).groupBy("claim_amount").count()
    return collect_as_dict(counts_df, "claim_amount", "count")


@pytest.mark.parametrize("blocks", [1, 1024])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    df = spark.range(SIZE).selectExpr("nullif(id, 0) AS k")
    batch_df = spark.range(4000).selectExpr("int(nullif(id DIV 2 * 3, 0)) AS k")
    keys = list(range(3, 6000, 3))
    assert values(joins.filter_by_batch_keys(df, batch_df, ["k"])) == keys
    assert values(joins.filter_by_batch_keys(df, batch_df, ["k"], nullable=True)) == [
        None,
        *keys,
    ]
    assert (
        sum(part.count() for part in joins.split_by_bloom_filter(df, batch_df, ["k"]))
        == SIZE
    )


def test_merge_does_not_shuffle_stored_fact_table(spark, store, claims):
    load(store, claims)
    with notes_stay_unshuffled(spark), store.transaction() as txn:
        warehouse.merge_versions(txn, FACT_CLAIM, make_correction_feed(claims))
    assert count_claims_by_amount(store) == {7: 2400, 100: SIZE - 2400}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_export_reload_shuffles_only_new_or_changed_rows(spark, store, claims):
    load(store, claims.filter("row_no > 1"))
    amount = F.expr("CAST(if(row_no = 2, 5, claim_amount) AS decimal(10,2))")
    with notes_stay_unshuffled(spark):
        load(store, claims.withColumn("claim_amount", amount))
    assert count_claims_by_amount(store) == {5: 1, 100: SIZE - 1}


def test_initial_load_shuffles_only_ids_with_multiple_versions(spark, store, claims):
    correction = {"row_no": SIZE + 1, "claim_amount": 5, "claim_date": "2024-09-01"}
    with notes_stay_unshuffled(spark):
        load(store, claims.unionByName(make_export_df(spark, CLAIMS, correction)))
    assert count_claims_by_amount(store) == {5: 1, 100: SIZE - 1}
    corrected_df = store.read(FACT_CLAIM.name).filter("claim_id = 'K1'")
    assert values(corrected_df, "claim_date", "date_key") == [
        (date(2024, 3, 6), 20240901)
    ]


def test_foreign_key_checks_do_not_shuffle_valid_rows(spark, store, claims):
    exports = {source: make_export_df(spark, source, {}) for source in SOURCES}
    exports[CLAIMS] = claims.withColumns(
        {
            "visit_id": F.expr(
                "CASE row_no WHEN 2 THEN 'V9' WHEN 3 THEN null ELSE visit_id END"
            ),
            "funder_id": F.expr("if(row_no IN (2, 4), 'F9', funder_id)"),
        }
    )
    with notes_stay_unshuffled(spark):
        warehouse.load_star(store, exports)
    assert count_claims_by_amount(store) == {100: SIZE - 3}
    assert collect_as_dict(store.read("claims_quarantine"), "claim_id", "reasons") == {
        "K2": "funder_id:foreign_key,visit_id:foreign_key",
        "K3": "visit_id:not_null",
        "K4": "funder_id:foreign_key",
    }


def test_office_file_load_does_not_shuffle_warehouse(spark, tmp_path, store, claims):
    lines = [",".join(CLAIMS.required_columns), "K2,V1,C1,F1,2024-03-06,5,Approved"]
    parent_rows = {source.name: [{}] for source in SOURCES}
    input_dir = write_sources(
        tmp_path / "in", {"north/claims.csv": lines}, **parent_rows
    )
    pq.write_table(claims.toArrow(), f"{input_dir}/claims.parquet")
    with notes_stay_unshuffled(spark):
        load_office_files(spark, input_dir, store.folder.root)
    assert count_claims_by_amount(store) == {5: 1, 100: SIZE - 1}


def test_stream_copies_unchanged_claims_compactly_without_shuffle(
    spark, tmp_path, store, claims
):
    claims.write.parquet(str(tmp_path / "claims.parquet"))
    make_correction_feed(claims).write.parquet(str(tmp_path / "claim_updates.parquet"))
    with notes_stay_unshuffled(spark):
        stream_claim_upsert(spark, str(tmp_path), store.folder.root)
    assert count_claims_by_amount(store) == {7: 2400, 100: SIZE - 2400}
    (partition_dir,) = map(Path, store.snapshot().paths(FACT_CLAIM.name))
    assert (
        sum(f.stat().st_size for f in partition_dir.glob("*.parquet"))
        < 0.7 * SIZE * NOTE_BYTES
    )


def test_find_duplicate_ids_does_not_shuffle_unique_rows(spark, claims):
    duplicate_df = claims.filter("row_no = 2").withColumn("row_no", F.lit(SIZE + 1))
    extra_rows = [
        {"row_no": SIZE + n, "claim_id": key}
        for n, key in enumerate(["K1", None, None], 2)
    ]
    df = claims.unionByName(duplicate_df).unionByName(
        make_export_df(spark, CLAIMS, *extra_rows)
    )
    with notes_stay_unshuffled(spark):
        duplicates = collect_as_dict(
            find_duplicate_ids({CLAIMS: df}), "record_id", "extra_rows", "versions"
        )
    assert duplicates == {"K1": (1, 2), "K2": (1, 1), None: (1, 1)}

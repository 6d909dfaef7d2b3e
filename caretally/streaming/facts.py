"""Streaming upserts from a CDC feed into a warehouse fact table, without foreign key checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caretally.operators.cleaning import validity_rules
from caretally.operators.star import with_origin
from caretally.schema import AS_OF, CLAIMS, FACT_CLAIM, CDC_FACTS, StarTable
from caretally.sources import warehouse
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction
from caretally.streaming.feeds import Pace, follow, read_feed, replay


def stream_fact_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str = FACT_CLAIM.name,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert changes into the visit, claim or exception fact table from its CDC feed."""
    facts_by_name = {fact.name: fact for fact in CDC_FACTS}
    if table not in facts_by_name:
        raise ValueError(f"{table} has no feed; choose from {list(facts_by_name)}")
    store = TableStore(spark, output_dir)
    _load_export_if_needed(store, facts_by_name[table], Sources(spark, source_dir))
    _merge_feed(store, facts_by_name[table], source_dir, table, pace)
    return with_origin(store.read(table), facts_by_name[table])


def stream_claim_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    stop_on: date = AS_OF + timedelta(weeks=2),
) -> DataFrame:
    """Replay the recorded claim feed into the claim fact table, with a restart partway through.

    The stream processes the changes made before ``stop_on`` and stops, then resumes from its
    checkpoint to process the rest. Returns the stored claims that the feed has changed. To
    consume a live feed, use :func:`stream_fact_upsert`.
    """
    sources = Sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    _load_export_if_needed(store, FACT_CLAIM, sources)
    for feed_dir in replay(sources, store, [CLAIMS], [stop_on]):
        _merge_feed(store, FACT_CLAIM, feed_dir, "claim_replay", Pace())
    changed_df = store.read(FACT_CLAIM.name).filter("last_change_no IS NOT NULL")
    return changed_df.select(*CLAIMS.columns, "date_key", "last_change_no")


def _load_export_if_needed(
    store: TableStore, fact: StarTable, sources: Sources
) -> None:
    """Load the export into the fact table, unless one has already been loaded."""
    if not warehouse.has_export(store.snapshot(), fact):
        export_df = sources.raw(fact.source)
        rules = validity_rules(fact.source)
        with store.transaction() as transaction:
            warehouse.load_export(transaction, fact, export_df, rules)


def _merge_feed(
    store: TableStore, fact: StarTable, feed_dir: str, job_name: str, pace: Pace
) -> None:
    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        warehouse.apply_changes(transaction, {fact: batch_df})

    follow(
        read_feed(store.spark, feed_dir, fact.source, pace),
        store,
        job_name,
        merge_batch,
        pace,
    )

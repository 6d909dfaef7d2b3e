"""Jobs that load the full warehouse or individual tables.

``output_dir`` is the warehouse directory. Loads are idempotent and retain existing rows that are
missing from the input. An export overwrites a change from a CDC feed only if it is known to be
newer: set ``exported_on`` to the last date whose changes the export includes.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.numbers import MONEY_TYPE, total
from caretally.functions.rules import ValidationRule
from caretally.operators import history, star
from caretally.operators.cleaning import valid_rows, validity_rules
from caretally.operators.constraints import load_rules, count_warehouse_violations
from caretally.operators.frames import count_rows_by_frame, union_all
from caretally.schema import (
    ALLOCATIONS,
    CLAIMS,
    CLIENTS,
    DIM_CLIENT,
    DIM_DATE,
    DIM_FUNDER,
    DIM_SERVICE,
    DIM_WORKER,
    FACT_ALLOCATION,
    FACT_CLAIM,
    FACT_EXCEPTION,
    FACT_VISIT,
    FACTS,
    CDC_FACTS,
    FUNDERS,
    MONTH_KEY,
    REPORT_YEAR,
    STAR_TABLES,
    VISITS,
    WORKERS,
    StarTable,
)
from caretally.sources import warehouse
from caretally.sources.exports import Sources
from caretally.sources.store import Snapshot, TableStore

# The column of each fact table that is summed as a control total.
CONTROL_COLUMNS = {
    FACT_VISIT: "completed_hours",
    FACT_CLAIM: "claim_amount",
    FACT_EXCEPTION: "exception_amount",
    FACT_ALLOCATION: "allocated_amount",
}


class LoadInterrupted(RuntimeError):
    """Raised to simulate a load failure when testing recovery."""


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    exported_on: date | None = None,
) -> DataFrame:
    """Load the five dimension and four fact tables, and return their control totals."""
    store = TableStore(spark, output_dir)
    load_context = warehouse.LoadContext(exported_on)
    warehouse.load_star(store, Sources(spark, source_dir).all_raw(), year, load_context)
    return compute_control_totals(store.snapshot(), load_context)


def compute_control_totals(
    snapshot: Snapshot, load_context: warehouse.LoadContext
) -> DataFrame:
    """Return this load's quarantined row count and the stored row count and total, per source."""
    quarantined = {
        t.source.name: snapshot.read(load_context.quarantine_name(t))
        for t in STAR_TABLES
    }
    fact_totals = (
        snapshot.read(fact.name).agg(
            F.lit(fact.source.name).alias("source_table"),
            total(column, MONEY_TYPE).alias("loaded_total"),
        )
        for fact, column in CONTROL_COLUMNS.items()
    )
    metrics = union_all(
        [
            count_rows_by_frame(quarantined, "source_table", "quarantined_rows"),
            count_stored_rows(snapshot, "loaded_rows"),
            *fact_totals,
        ]
    )
    return metrics.groupBy("source_table").agg(
        *(F.max(c).alias(c) for c in metrics.columns[1:])
    )


def resume_star_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by interrupting a load between fact tables, restarting it and rerunning it.

    Returns the row count visible to readers of each table after each of the three attempts.
    """
    store = TableStore(spark, output_dir)
    exports = Sources(spark, source_dir).all_raw()

    def fail_after_claims(fact: StarTable) -> None:
        if fact is FACT_CLAIM:
            raise LoadInterrupted(f"Stopped after {fact.name}")

    def count_visible_rows(phase: str) -> DataFrame:
        return count_stored_rows(store.snapshot(), "visible_rows").selectExpr(
            f"'{phase}' AS phase", "*"
        )

    with suppress(LoadInterrupted):
        warehouse.load_star(store, exports, after_fact=fail_after_claims)
    phase_counts = [count_visible_rows("stopped")]
    for phase in ("restarted", "repeated"):
        warehouse.load_star(store, exports)
        phase_counts.append(count_visible_rows(phase))
    return union_all(phase_counts)


def audit_warehouse(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export and the three CDC feeds, and count the stored rows that violate each rule.

    A full load produces no violations. CDC changes are merged without validating foreign keys or
    statuses, and the audit reports the resulting violations.
    """
    return audit(
        _snapshot_before_and_after_feeds(Sources(spark, source_dir), output_dir)[1]
    )


def audit(snapshot: Snapshot) -> DataFrame:
    """Run read-only key, referential integrity and value checks on an existing warehouse."""
    table_names = [table.name for table in STAR_TABLES] + [DIM_DATE, DIM_SERVICE]
    return count_warehouse_violations(
        {name: snapshot.read(name) for name in table_names}
    )


def monthly_restatement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export and the three CDC feeds, and report how the feeds changed monthly totals.

    Changes already applied in ``output_dir`` are included in the baseline totals.
    """
    before, after = _snapshot_before_and_after_feeds(
        Sources(spark, source_dir), output_dir
    )
    return union_all(
        history.compute_restatement(before.read(fact.name), after.read(fact.name), fact)
        for fact in CDC_FACTS
    )


def claim_status_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each claim's status and amount, which upserts overwrite."""
    sources = Sources(spark, source_dir)
    changes = valid_rows(sources.changes(CLAIMS), CLAIMS)
    periods = history.build_claim_periods(sources.current(CLAIMS, by_key=True), changes)
    with TableStore(spark, output_dir).transaction() as txn:
        return txn.replace("claim_status_history", periods)


def count_stored_rows(snapshot: Snapshot, count_column: str) -> DataFrame:
    """Return the row count of each source's warehouse table."""
    tables = {table.source.name: snapshot.read(table.name) for table in STAR_TABLES}
    return count_rows_by_frame(tables, "source_table", count_column)


def load_dim_client(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the client dimension with each client's latest details."""
    return _load_table(spark, source_dir, output_dir, DIM_CLIENT, load_rules(CLIENTS))


def load_dim_worker(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the worker dimension with each worker's latest type and capacity."""
    return _load_table(spark, source_dir, output_dir, DIM_WORKER, load_rules(WORKERS))


def load_dim_funder(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the funder dimension with each funder's latest name, limit and deadline."""
    return _load_table(spark, source_dir, output_dir, DIM_FUNDER, load_rules(FUNDERS))


def load_dim_service(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert service types from the visits export, then any found only in the CDC feed."""
    sources = Sources(spark, source_dir)
    with TableStore(spark, output_dir).transaction() as txn:
        warehouse.add_services(txn, sources.valid(VISITS), "export")
        warehouse.add_services(
            txn, valid_rows(sources.changes(VISITS), VISITS), "updates"
        )
    return txn.read(DIM_SERVICE)


def load_dim_date(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Populate the date dimension for the report year and every year referenced by a fact."""
    sources = Sources(spark, source_dir)
    facts = {fact: sources.valid(fact.source) for fact in FACTS}
    with TableStore(spark, output_dir).transaction() as txn:
        warehouse.add_calendar(txn, star.get_calendar_years(spark, [year], {}))
        warehouse.add_calendar(txn, star.get_calendar_years(spark, [year], facts))
    return txn.read(DIM_DATE)


def upsert_allocations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid allocations. An amended allocation overwrites the entire existing row."""
    return _load_table(
        spark, source_dir, output_dir, FACT_ALLOCATION, validity_rules(ALLOCATIONS)
    )


def upsert_visits(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid visits and merge their CDC feed. The service date is insert-only."""
    return _load_with_changes(spark, source_dir, output_dir, FACT_VISIT)


def upsert_claims(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid claims and merge their CDC feed. The claim date is insert-only."""
    return _load_with_changes(spark, source_dir, output_dir, FACT_CLAIM)


def upsert_exceptions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid exceptions and merge their CDC feed. The detection date is insert-only."""
    return _load_with_changes(spark, source_dir, output_dir, FACT_EXCEPTION)


def _load_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    table: StarTable,
    rules: list[ValidationRule],
) -> DataFrame:
    with TableStore(spark, output_dir).transaction() as txn:
        warehouse.load_export(
            txn, table, Sources(spark, source_dir).raw(table.source), rules
        )
    return txn.read(table.name).drop(MONTH_KEY)


def _load_with_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None, fact: StarTable
) -> DataFrame:
    sources = Sources(spark, source_dir)
    with TableStore(spark, output_dir).transaction() as txn:
        warehouse.load_export(
            txn, fact, sources.raw(fact.source), validity_rules(fact.source)
        )
        warehouse.apply_changes(txn, {fact: sources.changes(fact.source)})
    return star.with_origin(txn.read(fact.name), fact)


def _snapshot_before_and_after_feeds(
    sources: Sources, output_dir: str | None
) -> tuple[Snapshot, Snapshot]:
    store = TableStore(sources.spark, output_dir)
    warehouse.load_star(store, sources.all_raw())
    before = store.snapshot()
    with store.transaction() as txn:
        warehouse.apply_changes(
            txn, {fact: sources.changes(fact.source) for fact in CDC_FACTS}
        )
    return before, store.snapshot()

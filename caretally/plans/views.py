"""The nine reporting views that analysts query in SQL.

They replace the legacy warehouse views of the same names, so the monthly, funding and client views
reproduce its inflated totals. Queries without ``legacy`` in their name return the correct totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import claims, exceptions, funding, rollups, visits
from caretally.operators.frames import create_literal_df, count_rows_by_frame
from caretally.operators.joins import lookup_join
from caretally.schema import (
    ALLOCATIONS,
    AS_OF,
    CLAIMS,
    CLIENTS,
    EXCEPTIONS,
    FUNDERS,
    REPORT_YEAR,
    SOURCES,
    VISITS,
    WORKERS,
    Source,
)
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore

SETTINGS_TABLE = "view_settings"


def publish_reporting_views(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Create or replace the nine views over the sources, and return their row counts.

    The latest version of each record is first written to ``current_<source>``, so queries need not
    deduplicate again. Other sessions can register the same views with :func:`register_store_views`.
    """
    sources = Sources(spark, source_dir)
    sources.require()
    tables = {source.current_table: sources.current(source) for source in SOURCES}
    settings = create_literal_df(
        spark, [{"as_of": as_of, "year": year}], "as_of date, year int"
    )
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace_all({**tables, SETTINGS_TABLE: settings})
    views = build_reporting_views(
        {s: txn.read(s.current_table) for s in SOURCES}, as_of, year
    )
    _register_temp_views(views)
    return count_rows_by_frame(
        {name: spark.table(name) for name in views}, "view_name", "row_count"
    )


def register_store_views(
    spark: SparkSession,
    store_dir: str,
    as_of: date | None = None,
    year: int | None = None,
) -> list[str]:
    """Register the tables in ``store_dir`` as temp views, and return the view names.

    For a warehouse or the output of :func:`publish_reporting_views`, also register the nine
    reporting views. ``as_of`` and ``year`` default to the values the views were published with.
    """
    snapshot = TableStore(spark, store_dir).snapshot()
    tables = {name: snapshot.read(name) for name in snapshot.names}
    sources = Sources(spark, store_dir)
    if all(map(sources.stored_current, SOURCES)):
        settings = tables.get(SETTINGS_TABLE)
        default_as_of, default_year = (
            (AS_OF, REPORT_YEAR) if settings is None else settings.first()
        )
        current_tables = {source: sources.current(source) for source in SOURCES}
        tables |= build_reporting_views(
            current_tables, as_of or default_as_of, year or default_year
        )
    _register_temp_views(tables)
    return list(tables)


def build_reporting_views(
    tables: Mapping[Source, DataFrame], as_of: date, year: int
) -> dict[str, DataFrame]:
    """Build the reporting views, keyed by name. Input tables must have one row per id."""

    def get_tables(*sources: Source) -> list[DataFrame]:
        return [tables[source] for source in sources]

    monthly_operations = rollups.summarize_legacy_monthly_operations(
        *get_tables(VISITS, CLAIMS, EXCEPTIONS), year
    ).selectExpr(
        "*",
        "completed_hours AS total_completed_hours",
        "billed_amount AS total_billed_amount",
    )
    utilization = funding.compute_legacy_utilization(
        *get_tables(ALLOCATIONS, CLAIMS, VISITS, FUNDERS), as_of
    )
    enriched_utilization = lookup_join(
        utilization, tables[FUNDERS], "funder_id", ["funder_name", "funding_type"]
    )
    active_utilization = enriched_utilization.filter("scope = 'active'")
    weekly_hours = visits.aggregate_weekly_hours(tables[VISITS])
    return {
        "vw_monthly_operations": monthly_operations.filter("scope = 'all_days'"),
        "vw_funding_utilization": active_utilization,
        "vw_at_risk_funding": active_utilization.filter("at_risk"),
        "vw_claims_rejection_by_funder": claims.rejection_breakdown(
            *get_tables(CLAIMS, FUNDERS)
        ),
        "vw_aging_exceptions": exceptions.compute_unresolved_aging(
            tables[EXCEPTIONS], as_of
        ),
        "vw_worker_capacity_violations": visits.filter_over_capacity(
            weekly_hours, tables[WORKERS]
        ),
        "vw_doc_delay_analysis": visits.aggregate_delayed_visit_rejections(
            *get_tables(VISITS, CLAIMS)
        ),
        "vw_duplicate_claim_risk": claims.rank_by_amount(
            claims.filter_flagged_duplicates(tables[CLAIMS])
        ),
        "vw_client_service_summary": rollups.build_legacy_client_summary(
            *get_tables(CLIENTS, VISITS, CLAIMS)
        ),
    }


def _register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

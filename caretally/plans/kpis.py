"""Business KPIs: overall, by month and by client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import funding, kpis, rollups
from caretally.schema import (
    ALLOCATIONS,
    CLAIMS,
    CLIENTS,
    EXCEPTIONS,
    REPORT_YEAR,
    VISITS,
)
from caretally.sources.exports import Sources


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute executive KPIs for visits, claims, open exceptions and at-risk funding."""
    sources = Sources(spark, source_dir)
    claims, exceptions, visits = map(sources.valid, (CLAIMS, EXCEPTIONS, VISITS))
    utilization = funding.compute_allocation_utilization(
        sources.valid(ALLOCATIONS), claims
    )
    return kpis.compute_kpis(claims, exceptions, utilization, visits).select(
        kpis.KPI_COLUMNS
    )


def narrative_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate up to four ordered narrative observations from the executive KPIs."""
    sources = Sources(spark, source_dir)
    claims, exceptions = map(sources.valid, (CLAIMS, EXCEPTIONS))
    utilization = funding.compute_allocation_utilization(
        sources.valid(ALLOCATIONS), claims
    )
    return kpis.build_observations(kpis.compute_kpis(claims, exceptions, utilization))


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly visits, hours, claim dollars, approvals, exceptions and late documentation."""
    return kpis.monthly_trends(
        *map(Sources(spark, source_dir).valid, (VISITS, CLAIMS, EXCEPTIONS))
    )


def monthly_operations(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Roll up a year by month, counting each visit, claim and exception once."""
    tables = map(Sources(spark, source_dir).current, (VISITS, CLAIMS, EXCEPTIONS))
    return rollups.summarize_monthly_operations(*tables, year)


def monthly_operations_legacy(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reproduce the legacy warehouse's two inflated monthly summaries for reconciliation."""
    tables = map(Sources(spark, source_dir).current, (VISITS, CLAIMS, EXCEPTIONS))
    return rollups.summarize_legacy_monthly_operations(*tables, year).drop(
        "year", "month"
    )


def overall_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute both correct and legacy totals for visits and their claims and exceptions."""
    sources = Sources(spark, source_dir)
    visits = sources.current(VISITS, by_key=True)
    claims = sources.current(CLAIMS, by_key=True)
    return rollups.compute_overall_totals(visits, claims, sources.current(EXCEPTIONS))


def client_service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each active client's visits, hours, billing, claims and documentation delay."""
    tables = map(Sources(spark, source_dir).current, (CLIENTS, VISITS, CLAIMS))
    return rollups.build_client_summary(*tables)


def client_summary_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproduce the legacy warehouse's inflated client summary for reconciliation."""
    tables = map(Sources(spark, source_dir).current, (CLIENTS, VISITS, CLAIMS))
    return rollups.build_legacy_client_summary(*tables)

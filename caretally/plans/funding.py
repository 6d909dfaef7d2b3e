"""Funding queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import funding
from caretally.schema import ALLOCATIONS, AS_OF, CLAIMS, FUNDERS, VISITS
from caretally.sources.exports import Sources


def allocation_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approved spend, remaining balance and at-risk status for each valid allocation."""
    sources = Sources(spark, source_dir)
    return funding.compute_allocation_utilization(
        sources.valid(ALLOCATIONS), sources.valid(CLAIMS)
    )


def allocations_by_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all valid allocations by utilization."""
    return funding.rank_by_utilization(allocation_utilization(spark, source_dir))


def at_risk_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the allocations that have used 90% or more of their funding."""
    return funding.at_risk_allocations(allocation_utilization(spark, source_dir))


def top_at_risk_funding(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """Return the client-funder budgets furthest above the 90% utilization threshold."""
    sources = Sources(spark, source_dir)
    return funding.get_top_at_risk_budgets(
        *map(sources.current, (ALLOCATIONS, CLAIMS, FUNDERS)), count
    )


def active_funding_utilization(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute spend and hours utilization for each unexpired allocation."""
    tables = map(
        Sources(spark, source_dir).current, (ALLOCATIONS, CLAIMS, VISITS, FUNDERS)
    )
    return funding.compute_active_utilization(*tables, as_of)


def funding_utilization_legacy(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reproduce the legacy warehouse's inflated utilization metrics for reconciliation."""
    tables = map(
        Sources(spark, source_dir).current, (ALLOCATIONS, CLAIMS, VISITS, FUNDERS)
    )
    return funding.compute_legacy_utilization(*tables, as_of)


def funding_burn_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the dates when each client-funder budget reached 90% utilization and was overspent."""
    sources = Sources(spark, source_dir)
    return funding.compute_burn_down(
        sources.current(ALLOCATIONS), sources.current(CLAIMS)
    )


def claims_without_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claims whose service date is not covered by an allocation for the client and funder."""
    sources = Sources(spark, source_dir)
    return funding.find_uncovered_claims(
        *map(sources.current, (CLAIMS, VISITS, ALLOCATIONS))
    )


def funder_limit_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track utilization of each funder's claim limit by month."""
    sources = Sources(spark, source_dir)
    return funding.compute_limit_usage(
        sources.current(CLAIMS), sources.current(FUNDERS)
    )

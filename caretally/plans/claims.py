"""Claim queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import claims, enrichment
from caretally.schema import CLAIMS, CLIENTS, FUNDERS, VISITS
from caretally.sources.exports import Sources


def claims_with_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich valid claims with visit, client and funder details and the hours variance."""
    sources = Sources(spark, source_dir)
    return enrichment.claims_with_details(
        sources.valid(CLAIMS), *map(sources.current, (VISITS, CLIENTS, FUNDERS))
    )


def claims_with_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each valid claim to its full visit record and flag client mismatches."""
    sources = Sources(spark, source_dir)
    return enrichment.claims_with_visits(sources.valid(CLAIMS), sources.current(VISITS))


def filtered_claims(
    spark: SparkSession,
    source_dir: str,
    first_day: date | None = date(2024, 4, 1),
    last_day: date | None = date(2024, 9, 30),
    cities: Sequence[str] = ("Torvalwick", "Brennawick", "Ostrel Landing"),
    programs: Sequence[str] = (),
    funder_names: Sequence[str] = (
        "Norvane Care Fund",
        "Hesperra Care Fund",
        "Brightvarn Mutual",
    ),
) -> DataFrame:
    """Filter claims by service date, city, program and funder. Empty filters match all rows."""
    sources = Sources(spark, source_dir)
    enriched = enrichment.with_client_and_funder(
        sources.valid(CLAIMS), sources.current(CLIENTS), sources.current(FUNDERS)
    )
    with_dates = enrichment.with_visit_columns(
        enriched, sources.current(VISITS), ["service_date"]
    )
    claim_filter = enrichment.ClaimFilter(
        cities, programs, funder_names, first_day, last_day
    )
    return claim_filter.apply(with_dates).select(
        "row_no",
        "claim_id",
        "claim_date",
        "claim_amount",
        "claim_status",
        "service_date",
        "city",
        "service_program",
        "funder_name",
    )


def claim_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the cities, programs, funders and service dates that claims can be filtered by."""
    sources = Sources(spark, source_dir)
    lookup_tables = (
        sources.current(source, by_key=True) for source in (VISITS, CLIENTS, FUNDERS)
    )
    return enrichment.get_filter_options(sources.valid(CLAIMS), *lookup_tables)


def visit_claim_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unbilled visits, claims without a completed visit, double billing and wrong amounts."""
    sources = Sources(spark, source_dir)
    visits = sources.current(VISITS, by_key=True)
    return claims.reconcile_with_visits(visits, sources.current(CLAIMS))


def funder_sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure per funder and month how often claims are filed past the funder's deadline."""
    sources = Sources(spark, source_dir)
    return claims.summarize_deadline_compliance(
        *map(sources.current, (CLAIMS, VISITS, FUNDERS))
    )


def rejected_claims_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate valid claim rows with status Rejected by funder and reason."""
    return claims.summarize_rejections_by_reason(
        Sources(spark, source_dir).valid(CLAIMS)
    )


def rejection_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate claims that are rejected or have a rejection reason by funder, status and reason."""
    sources = Sources(spark, source_dir)
    return claims.rejection_breakdown(sources.current(CLAIMS), sources.current(FUNDERS))


def rejection_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rejection rates by funder and reason, relative to the funder's total claims."""
    sources = Sources(spark, source_dir)
    return claims.rejection_rates(sources.current(CLAIMS), sources.current(FUNDERS))


def duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the claims flagged as possible duplicates by descending amount."""
    flagged = claims.filter_flagged_duplicates(
        Sources(spark, source_dir).current(CLAIMS)
    )
    return claims.rank_by_amount(flagged)


def duplicate_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate possible duplicate claims per funder and overall."""
    return claims.duplicate_exposure(Sources(spark, source_dir).valid(CLAIMS))


def duplicate_claim_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group claims that bill for the same service, so that each group is reviewed once."""
    return claims.find_duplicate_groups(Sources(spark, source_dir).current(CLAIMS))


def approx_claim_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate claim amount quantiles per funder and status."""
    return claims.estimate_amount_quantiles(Sources(spark, source_dir).valid(CLAIMS))

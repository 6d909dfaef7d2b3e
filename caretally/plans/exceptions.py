"""Reconciliation exception queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import enrichment, exceptions
from caretally.schema import AS_OF, CLAIMS, EXCEPTIONS, REPORT_YEAR
from caretally.sources.exports import Sources


def exceptions_with_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each valid exception with the amount, status, client and funder of its claim."""
    sources = Sources(spark, source_dir)
    claims = sources.current(CLAIMS, by_key=True)
    return enrichment.exceptions_with_claims(sources.valid(EXCEPTIONS), claims)


def claims_having_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per claim id that has at least one exception."""
    return enrichment.count_exceptions_by_claim(
        Sources(spark, source_dir).valid(EXCEPTIONS)
    )


def exception_days_open(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute days open for each valid exception, including resolved ones."""
    return exceptions.days_open(Sources(spark, source_dir).valid(EXCEPTIONS), as_of)


def oldest_exceptions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, count: int = 100
) -> DataFrame:
    """Return the top exceptions by days open, including resolved ones."""
    return exceptions.get_longest_open(
        Sources(spark, source_dir).valid(EXCEPTIONS), as_of, count
    )


def unresolved_exception_aging(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each unresolved exception's age and classify it as recent, aging or critical."""
    return exceptions.compute_unresolved_aging(
        Sources(spark, source_dir).current(EXCEPTIONS), as_of
    )


def aging_by_priority(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the count, exposure and age of unresolved exceptions by priority."""
    return exceptions.aging_by_priority(
        Sources(spark, source_dir).current(EXCEPTIONS), as_of
    )


def exception_triage_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all unresolved exceptions in a single triage queue, with cumulative exposure."""
    sources = Sources(spark, source_dir)
    claims = sources.current(CLAIMS, by_key=True)
    return exceptions.build_triage_queue(sources.current(EXCEPTIONS), claims)


def daily_exception_backlog(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the open exception backlog and its exposure for each day of ``year``."""
    return exceptions.compute_daily_backlog(
        Sources(spark, source_dir).current(EXCEPTIONS), year
    )

"""Analytical queries on visits and workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretally.operators import visits
from caretally.schema import CLAIMS, CLIENTS, VISITS, WORKERS
from caretally.sources.exports import Sources


def service_delivery_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate visits and scheduled vs. completed hours by month and service type, with totals."""
    return visits.aggregate_visit_totals(Sources(spark, source_dir).valid(VISITS))


def visit_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count visits by status, with each status's share of the total."""
    return visits.count_visits_by_status(Sources(spark, source_dir).valid(VISITS))


def approx_people_served(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct clients served and active workers per month and service type."""
    return visits.estimate_distinct_clients_and_workers(
        Sources(spark, source_dir).valid(VISITS)
    )


def worker_weeks_over_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the weeks in which a worker completed more hours than their capacity."""
    sources = Sources(spark, source_dir)
    weekly_hours = visits.aggregate_weekly_hours(sources.current(VISITS))
    return visits.filter_over_capacity(weekly_hours, sources.current(WORKERS))


def worker_capacity_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the utilization percentage of each over-capacity week, using all valid visit rows."""
    sources = Sources(spark, source_dir)
    return visits.compute_capacity_utilization(
        sources.valid(VISITS), sources.current(WORKERS)
    )


def doc_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the count and duration of documentation delays by month."""
    return visits.aggregate_delays_by_month(Sources(spark, source_dir).valid(VISITS))


def doc_delay_by_service_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the count and duration of documentation delays by service type."""
    return visits.aggregate_delays_by_service_type(
        Sources(spark, source_dir).valid(VISITS)
    )


def top_delay_cities(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the top cities by number of visits with late documentation."""
    sources = Sources(spark, source_dir)
    return visits.top_delay_cities(
        sources.valid(VISITS), sources.current(CLIENTS), count
    )


def doc_delay_rejection_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate claim rejections for late-documented visits by day, service type and delay."""
    sources = Sources(spark, source_dir)
    visits_df = sources.current(VISITS, by_key=True)
    claims_df = sources.current(CLAIMS)
    return visits.aggregate_delayed_visit_rejections(visits_df, claims_df)


def delay_vs_rejection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the claim rejection rate by days of documentation delay."""
    sources = Sources(spark, source_dir)
    visits_df = sources.current(VISITS, by_key=True)
    claims_df = sources.current(CLAIMS)
    return visits.aggregate_delayed_visit_rejections(
        visits_df, claims_df, by=["documentation_delay_days"]
    )

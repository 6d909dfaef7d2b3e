"""The four management reports.

Each job publishes all of its report's tables in a single commit, so a dashboard never mixes data
from two refreshes, and returns the report's main table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caretally.functions.numbers import total
from caretally.operators import claims, enrichment, exceptions, funding, kpis, visits
from caretally.operators.frames import combine_metrics
from caretally.plans.risk import REVIEW_LIST_SIZE, claim_scores
from caretally.risk import scoring
from caretally.schema import (
    ALLOCATIONS,
    AS_OF,
    CLAIMS,
    CLIENTS,
    EXCEPTIONS,
    FUNDERS,
    VISITS,
    WORKERS,
)
from caretally.scratch import checkpointed
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore

# Row limits for the top-N report tables.
TABLE_ROWS = 100
CITY_ROWS = 10


def executive_overview_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] | None = None,
    programs: Sequence[str] | None = None,
    funder_names: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the executive overview: headline KPIs, monthly trends and observations.

    The filters apply only to claim amounts and approval rates, and default to the first five
    cities, three programs and three funders. An empty selection disables that filter, so claims
    with a null in that column are included too. All other metrics are unfiltered.
    """
    sources = Sources(spark, source_dir)
    claims_df, visits_df, exceptions_df = map(
        sources.valid, (CLAIMS, VISITS, EXCEPTIONS)
    )
    cube = checkpointed(
        enrichment.build_claim_cube(
            claims_df, sources.current(CLIENTS), sources.current(FUNDERS)
        )
    )
    filters = {"city": cities, "service_program": programs, "funder_name": funder_names}
    filtered_cube = enrichment.fill_filter_defaults(cube, **filters).apply(cube)
    utilization = funding.compute_allocation_utilization(
        sources.valid(ALLOCATIONS), claims_df
    )
    metrics = checkpointed(
        combine_metrics(
            filtered_cube.agg(total("claim_count", "bigint").alias("kept_claims")),
            kpis.compute_kpis(filtered_cube, exceptions_df, utilization, visits_df),
        )
    )
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace_all(
            {
                "executive_headline": metrics.select("kept_claims", *kpis.KPI_COLUMNS),
                "monthly_trends": kpis.monthly_trends(
                    visits_df, filtered_cube, exceptions_df
                ),
                "narrative_observations": kpis.build_observations(metrics),
            }
        )
    return txn.read("executive_headline")


def funding_health_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the funding report: spend per funder, and most utilized and at-risk allocations."""
    sources = Sources(spark, source_dir)
    allocations_df = sources.valid(ALLOCATIONS)
    claims_df = sources.valid(CLAIMS)
    utilization = checkpointed(
        funding.compute_allocation_utilization(allocations_df, claims_df)
    )
    metrics = kpis.compute_kpis(claims_df, sources.valid(EXCEPTIONS), utilization)
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace_all(
            {
                "funder_summary": funding.funder_summary(utilization),
                "most_used_allocations": funding.get_top_utilized(
                    utilization, TABLE_ROWS
                ),
                "at_risk_allocations": funding.at_risk_allocations(utilization),
                "funding_observations": kpis.build_observations(metrics).filter(
                    "position <= 3"
                ),
            }
        )
    return txn.read("funder_summary")


def operations_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the operations report: overloaded workers, late documentation and visit statuses."""
    sources = Sources(spark, source_dir)
    visits_df = sources.valid(VISITS)
    utilization = checkpointed(
        visits.compute_capacity_utilization(visits_df, sources.current(WORKERS))
    )
    top_cities = visits.top_delay_cities(visits_df, sources.current(CLIENTS), CITY_ROWS)
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace_all(
            {
                "worker_capacity": visits.get_top_utilization(utilization, TABLE_ROWS),
                "doc_delay_by_month": visits.aggregate_delays_by_month(visits_df),
                "doc_delay_by_service_type": visits.aggregate_delays_by_service_type(
                    visits_df
                ),
                "top_delay_cities": top_cities,
                "visit_status_breakdown": visits.count_visits_by_status(visits_df),
            }
        )
    return txn.read("worker_capacity")


def exceptions_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the exceptions and risk report: exposure, aging, rejections, duplicates and risk.

    The two risk tables use the model saved in ``model_dir``. If it is omitted, a model is trained,
    and both tables are empty if training is not possible.
    """
    get_scores = partial(claim_scores, spark, source_dir, model_dir)
    return write_exceptions_report(
        Sources(spark, source_dir), output_dir, as_of, get_scores
    )


def write_exceptions_report(
    sources: Sources,
    output_dir: str | None,
    as_of: date,
    get_scores: Callable[[], DataFrame],
) -> DataFrame:
    """Publish the exceptions report, writing the non-risk tables in parallel with scoring."""
    spark = sources.spark
    exceptions_df, claims_df = map(sources.valid, (EXCEPTIONS, CLAIMS))
    tables = {
        "exception_exposure": exceptions.summarize_exposure_by_type(exceptions_df),
        "oldest_exceptions": exceptions.get_longest_open(
            exceptions_df, as_of, TABLE_ROWS
        ),
        "rejected_claims_by_reason": claims.summarize_rejections_by_reason(claims_df),
        "duplicate_exposure": claims.duplicate_exposure(claims_df),
    }
    with TableStore(spark, output_dir).transaction() as txn:
        scores, _ = run_in_parallel(
            spark, [get_scores, partial(txn.replace_all, tables)]
        )
        txn.replace_all(
            {
                "top_risk_claims": scoring.get_top_claims_for_review(
                    scores, REVIEW_LIST_SIZE
                ),
                "risk_band_distribution": scoring.compute_band_distribution(scores),
            }
        )
    return txn.read("exception_exposure")

"""End-to-end refresh of the management dashboard datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.numbers import MONEY_TYPE, zero_if_null, total
from caretally.operators.frames import combine_metrics
from caretally.plans import reports
from caretally.plans.processing import write_processed
from caretally.plans.quality import get_table_status
from caretally.plans.risk import risk_model_run
from caretally.schema import AS_OF
from caretally.scratch import new_scratch_path
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore


def dashboard_refresh_end_to_end(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cities: Sequence[str] = (),
    programs: Sequence[str] = (),
    funder_names: Sequence[str] = (),
    as_of: date = AS_OF,
) -> DataFrame:
    """Clean the sources, fit the risk model once, refresh all four reports, and return the KPIs.

    Output is written to ``processed``, ``risk``, ``overview``, ``funding``, ``operations`` and
    ``exceptions`` under ``output_dir``. A missing source fails the run before any write. The
    overview is unfiltered by default. If the model cannot be fitted, the reports are still
    written, but no claims are scored.
    """
    sources = Sources(spark, source_dir)
    sources.require()
    root = output_dir or new_scratch_path(spark)
    processed_dir = f"{root}/processed"
    exceptions_dir = f"{root}/exceptions"
    store = TableStore(spark, processed_dir)
    with store.transaction() as outputs:
        write_processed(outputs, sources, "parquet")
    processed = Sources(spark, processed_dir)
    with store.transaction() as outputs:
        status = outputs.replace("source_status", get_table_status(processed))
    processed.require()

    def make_job(job_fn, subdir: str, *args: object):
        return partial(job_fn, spark, processed_dir, f"{root}/{subdir}", *args)

    get_scores = make_job(risk_model_run, "risk")
    overview, funders, utilization, exposure = run_in_parallel(
        spark,
        [
            make_job(
                reports.executive_overview_report,
                "overview",
                cities,
                programs,
                funder_names,
            ),
            make_job(reports.funding_health_report, "funding"),
            make_job(reports.operations_report, "operations"),
            partial(
                reports.write_exceptions_report,
                processed,
                exceptions_dir,
                as_of,
                get_scores,
            ),
        ],
    )
    risk_bands = TableStore(spark, exceptions_dir).read("risk_band_distribution")
    return combine_metrics(
        status.agg(total("data_rows", "bigint").alias("processed_rows")),
        overview.select(
            "kept_claims", "total_visits", "total_claim_dollars", "approval_rate"
        ),
        funders.agg(
            total("allocated", MONEY_TYPE).alias("allocated"),
            total("at_risk_allocations", "bigint").alias("at_risk_allocations"),
        ),
        utilization.agg(
            zero_if_null(F.max("over_capacity_weeks")).alias("over_capacity_weeks")
        ),
        exposure.filter("exception_type IS NULL").select("open_exposure"),
        risk_bands.agg(
            total("claim_count", "bigint").alias("scored_claims"),
            total("claim_count", "bigint", F.col("risk_band") == "High").alias(
                "high_risk_claims"
            ),
        ),
    )

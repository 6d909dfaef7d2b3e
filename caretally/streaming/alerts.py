"""Streaming alert tables, bootstrapped from the export. Alerts are removed once they no longer apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.dates import week_start
from caretally.functions.numbers import HOURS_TYPE, MONEY_TYPE, zero_if_null, percent
from caretally.functions.terms import is_approved, is_at_risk, is_completed, is_open
from caretally.operators.funding import CLIENT_FUNDER_KEY
from caretally.operators.joins import lookup_join
from caretally.operators.visits import filter_over_capacity
from caretally.schema import ALLOCATIONS, CLAIMS, EXCEPTIONS, VISITS, WORKERS
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore
from caretally.streaming.feeds import Pace
from caretally.streaming.totals import IncrementalAggregate


def stream_capacity_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of worker-weeks over capacity as visits are added, moved or cancelled."""
    sources = Sources(spark, source_dir)

    def build_alerts(totals_df: DataFrame, workers_df: DataFrame) -> DataFrame:
        weekly_hours_df = totals_df.filter("records > 0").withColumnRenamed(
            "amount", "weekly_completed_hours"
        )
        return filter_over_capacity(weekly_hours_df, workers_df).select(
            "worker_id",
            "week_start",
            "weekly_capacity_hours",
            "weekly_completed_hours",
            "overtime_hours",
        )

    return IncrementalAggregate(
        name="capacity_alerts",
        source=VISITS,
        groups={
            "worker_id": F.col("worker_id"),
            "week_start": week_start("service_date"),
        },
        amount=F.when(is_completed(), zero_if_null("completed_hours")),
        amount_type=HOURS_TYPE,
        listed=build_alerts,
        limits=sources.current(WORKERS),
    ).run(sources, TableStore(spark, output_dir), pace)


def stream_funding_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of allocations at least 90% utilized as claims are approved or reversed."""
    sources = Sources(spark, source_dir)

    def build_alerts(totals_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
        spend_df = lookup_join(
            allocations_df,
            totals_df,
            CLIENT_FUNDER_KEY,
            ["amount", "opening_amount"],
            how="inner",
        )
        return spend_df.filter(is_at_risk("amount")).select(
            "allocation_id",
            *CLIENT_FUNDER_KEY,
            "allocated_amount",
            F.col("amount").alias("approved_spend"),
            percent("amount", "allocated_amount").alias("utilization_pct"),
            (~is_at_risk("opening_amount")).alias("newly_at_risk"),
        )

    return IncrementalAggregate(
        name="funding_alerts",
        source=CLAIMS,
        groups={name: F.col(name) for name in CLIENT_FUNDER_KEY},
        amount=F.when(is_approved(), F.col("claim_amount")),
        amount_type=MONEY_TYPE,
        listed=build_alerts,
        limits=sources.current(ALLOCATIONS).select(
            "allocation_id", *CLIENT_FUNDER_KEY, "allocated_amount"
        ),
    ).run(sources, TableStore(spark, output_dir), pace)


def stream_open_exceptions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the count and exposure of open exceptions by type and priority as they change."""

    def build_open_summary(totals_df: DataFrame, _limits: None) -> DataFrame:
        return totals_df.filter("records > 0").selectExpr(
            "exception_type",
            "priority",
            "records AS open_count",
            "amount AS open_exposure",
        )

    return IncrementalAggregate(
        name="open_exceptions",
        source=EXCEPTIONS,
        groups={name: F.col(name) for name in ("exception_type", "priority")},
        amount=F.when(is_open(), F.col("exception_amount")),
        amount_type=MONEY_TYPE,
        listed=build_open_summary,
    ).run(Sources(spark, source_dir), TableStore(spark, output_dir), pace)

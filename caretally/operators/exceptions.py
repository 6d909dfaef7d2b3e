"""Exposure, aging and triage of reconciliation exceptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.dates import days_beyond_whole_months
from caretally.functions.numbers import MONEY_TYPE, rounded_ratio, total
from caretally.functions.terms import (
    is_high_priority,
    is_open,
    is_unresolved,
    priority_order,
)
from caretally.operators.enrichment import exceptions_with_claims
from caretally.operators.frames import calendar_days, union_all
from caretally.operators.ranking import with_global_rank, get_top_n
from caretally.schema import EXCEPTIONS

# Age thresholds in days (exclusive) for classifying an open exception as aging or critical.
AGING_DAYS = 30
CRITICAL_DAYS = 60


def summarize_exposure_by_type(exceptions: DataFrame) -> DataFrame:
    """Return overall and open counts and exposure per type; a null type holds the grand total."""
    totals_by_type = exceptions.groupBy("exception_type").agg(
        F.count("*").alias("exception_count"),
        total("exception_amount", MONEY_TYPE).alias("exposure"),
        F.count_if(is_open()).alias("open_count"),
        total("exception_amount", MONEY_TYPE, where=is_open()).alias("open_exposure"),
        F.count_if(is_open() & is_high_priority()).alias("open_high_count"),
    )
    grand_total = totals_by_type.agg(
        *(total(name, dtype).alias(name) for name, dtype in totals_by_type.dtypes[1:])
    )
    return union_all([totals_by_type, grand_total])


def days_open(exceptions: DataFrame, as_of: date) -> DataFrame:
    """Add the days from detection to resolution, or to ``as_of`` if there is no resolution date."""
    return exceptions.withColumn(
        "days_open", F.datediff(_aging_end_date(as_of), "detected_date")
    )


def get_longest_open(exceptions: DataFrame, as_of: date, limit: int) -> DataFrame:
    """Return the top ``limit`` exceptions by days open, including resolved ones."""
    with_age = days_open(exceptions, as_of).select(
        "row_no",
        "exception_id",
        "claim_id",
        "exception_type",
        "priority",
        "exception_amount",
        "exception_status",
        "days_open",
    )
    return get_top_n(with_age, limit, [F.desc("days_open"), "exception_id", "row_no"])


def compute_unresolved_aging(exceptions: DataFrame, as_of: date) -> DataFrame:
    """Return unresolved exceptions with their age, aging category and legacy warehouse age.

    Aging stops at the resolution date even if the status is still unresolved.
    """
    age = F.col("days_open")
    category = (
        F.when(F.isnotnull("resolved_date"), "Resolved")
        .when(age > CRITICAL_DAYS, "Critical")
        .when(age > AGING_DAYS, "Aging")
        .otherwise("Recent")
    )
    return days_open(exceptions.filter(is_unresolved()), as_of).select(
        *EXCEPTIONS.columns,
        age,
        category.alias("aging_category"),
        days_beyond_whole_months(F.col("detected_date"), _aging_end_date(as_of)).alias(
            "legacy_days"
        ),
    )


def aging_by_priority(exceptions: DataFrame, as_of: date) -> DataFrame:
    """Summarize unresolved exceptions by priority: count, exposure and age on ``as_of``."""
    age = F.datediff(F.lit(as_of), "detected_date")
    legacy_age = days_beyond_whole_months(F.col("detected_date"), F.lit(as_of))
    return (
        exceptions.filter(is_unresolved())
        .groupBy("priority")
        .agg(
            priority_order().alias("priority_order"),
            F.count("*").alias("open_exceptions"),
            total("exception_amount", MONEY_TYPE).alias("total_exposure"),
            rounded_ratio(F.sum(age), F.count("*")).alias("avg_days_open"),
            F.max(age).alias("max_days_open"),
            rounded_ratio(F.sum(legacy_age), F.count("*")).alias("legacy_avg_days"),
            F.max(legacy_age).alias("legacy_max_days"),
        )
    )


def build_triage_queue(exceptions: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank unresolved exceptions by priority and amount, and add their cumulative exposure."""
    unresolved = exceptions_with_claims(
        exceptions.filter(is_unresolved()), claims
    ).select(
        "exception_id",
        "claim_id",
        "client_id",
        "funder_id",
        "priority",
        "detected_date",
        "exception_amount",
        priority_order().alias("urgency"),
    )
    order = ["urgency", F.desc("exception_amount"), "exception_id"]
    queue = with_global_rank(unresolved, order, running_amount="exception_amount").drop(
        "urgency", "row_count"
    )
    return queue.withColumnRenamed("running_total", "cumulative_exposure")


def compute_daily_backlog(exceptions: DataFrame, year: int) -> DataFrame:
    """Return detected and resolved counts and the end-of-day backlog for each day of ``year``.

    Only dates are used, not status. An exception enters and leaves the backlog once, so the running
    sum is over days rather than exceptions. The prior years' backlog is carried into January 1.
    """
    year_start = F.lit(date(year, 1, 1))
    is_in_year = F.col("day") >= year_start
    delta = F.col("step")
    events = (
        exceptions.filter("resolved_date IS NULL OR resolved_date >= detected_date")
        .selectExpr("*", "stack(2, detected_date, 1, resolved_date, -1) AS (day, step)")
        .filter(F.year("day") <= year)
    )
    running_window = Window.partitionBy(F.year("backlog_date")).orderBy("backlog_date")
    return (
        union_all([events, calendar_days(exceptions.sparkSession, year)])
        .groupBy(F.greatest("day", year_start).alias("backlog_date"))
        .agg(
            F.count_if(is_in_year & (delta > 0)).alias("detected_count"),
            F.count_if(is_in_year & (delta < 0)).alias("resolved_count"),
            total(delta, "bigint").alias("count_change"),
            total(delta * F.col("exception_amount"), MONEY_TYPE).alias(
                "exposure_change"
            ),
        )
        .select(
            "backlog_date",
            "detected_count",
            "resolved_count",
            F.sum("count_change").over(running_window).alias("open_count"),
            F.sum("exposure_change")
            .over(running_window)
            .cast(MONEY_TYPE)
            .alias("open_exposure"),
        )
    )


def _aging_end_date(as_of: date) -> Column:
    return F.coalesce("resolved_date", F.lit(as_of))

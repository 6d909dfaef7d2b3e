"""Monthly, per-client and overall rollups of tables that have one row per id.

The legacy warehouse joined facts of different grain before aggregating, so join fan-out counted a
record once per matching row. The legacy metrics here reproduce that for reconciliation. Each fact
is aggregated at its own grain and multiplied by its fan-out, so the joined rows are never
materialized. As in SQL, an empty sum is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caretally.functions.dates import date_from_key
from caretally.functions.numbers import (
    BILLED_TYPE,
    HOURS_TYPE,
    MONEY_TYPE,
    left_join_fanout,
    zero_if_null,
    rounded_percent,
    rounded_ratio,
    total,
)
from caretally.functions.terms import billed_amount, is_approved, is_completed
from caretally.operators.frames import calendar_days, union_all
from caretally.schema import MONTH_KEY


def summarize_monthly_operations(
    visits: DataFrame, claims: DataFrame, exceptions: DataFrame, year: int
) -> DataFrame:
    """Aggregate completed visits, claims and exceptions for all twelve months of ``year``."""
    return (
        _aggregate_daily_activity(visits, claims, exceptions, year)
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(
            total("visits", "bigint").alias("total_visits"),
            F.sum("hours").cast(HOURS_TYPE).alias("total_completed_hours"),
            F.sum("billed").cast(BILLED_TYPE).alias("total_billed_amount"),
            total("claims", "bigint").alias("total_claims"),
            total("approved", "bigint").alias("approved_claims"),
            F.sum("claimed").cast(MONEY_TYPE).alias("total_claim_dollars"),
            _approval_rate().alias("approval_rate_pct"),
            total("exceptions", "bigint").alias("exception_count"),
        )
    )


def summarize_legacy_monthly_operations(
    visits: DataFrame, claims: DataFrame, exceptions: DataFrame, year: int
) -> DataFrame:
    """Reproduce the two legacy monthly summaries, which joined the three facts by day.

    The ``all_days`` scope covers the whole year. ``visit_days`` excludes days without a completed
    visit and reports null monetary amounts as 0.
    """
    activity_df = _aggregate_daily_activity(visits, claims, exceptions, year)
    daily_df = activity_df.groupBy("day").agg(
        *(F.sum(n).alias(n) for n in activity_df.columns[1:])
    )
    scopes = F.when(F.col("visits") > 0, F.lit(["all_days", "visit_days"])).otherwise(
        F.lit(["all_days"])
    )

    def sum_with_fanout(value_col: str, count_col: str) -> Column:
        return F.sum(
            F.col(value_col)
            * left_join_fanout(count_col)
            * left_join_fanout("exceptions")
        )

    def fill_null_by_scope(amount: Column) -> Column:
        return F.when(F.col("scope") == "visit_days", zero_if_null(amount)).otherwise(
            amount
        )

    return (
        daily_df.withColumn("scope", F.explode(scopes))
        .groupBy(
            "scope",
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            F.date_format("day", "M/yyyy").alias("month_label"),
        )
        .agg(
            total("visits", "bigint").alias("total_visits"),
            sum_with_fanout("hours", "claims")
            .cast("decimal(38,1)")
            .alias("completed_hours"),
            fill_null_by_scope(sum_with_fanout("billed", "claims"))
            .cast("decimal(38,3)")
            .alias("billed_amount"),
            total("claims", "bigint").alias("total_claims"),
            total("approved", "bigint").alias("approved_claims"),
            fill_null_by_scope(sum_with_fanout("claimed", "visits"))
            .cast("decimal(38,2)")
            .alias("claim_dollars"),
            _approval_rate().alias("approval_rate_pct"),
            total("exceptions", "bigint").alias("exception_count"),
        )
    )


def compute_overall_totals(
    visits: DataFrame, claims: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Return one row of correct and legacy totals for visits and linked claims and exceptions."""
    per_claim_df = exceptions.groupBy("claim_id").agg(
        F.count("*").alias("exceptions"), F.sum("exception_amount").alias("disputed")
    )
    per_visit_df = (
        claims.join(per_claim_df, "claim_id", "left")
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(is_approved()).alias("approved"),
            F.sum("exceptions").alias("exceptions"),
            F.sum("disputed").alias("disputed"),
            F.sum(left_join_fanout("exceptions")).alias("partners"),
        )
    )
    fanout = left_join_fanout("partners")
    return visits.join(per_visit_df, "visit_id", "left").agg(
        F.count("*").alias("total_visits"),
        F.count_if(is_completed()).alias("completed_visits"),
        rounded_percent(F.count_if(is_completed()), F.count("*")).alias(
            "completion_rate_pct"
        ),
        F.sum("completed_hours").cast(HOURS_TYPE).alias("total_hours"),
        F.sum(billed_amount()).cast(BILLED_TYPE).alias("total_billed"),
        total("claims", "bigint").alias("total_claims"),
        _approval_rate().alias("approval_rate_pct"),
        total("exceptions", "bigint").alias("total_exceptions"),
        F.sum("disputed").cast(MONEY_TYPE).alias("total_exception_value"),
        F.sum(F.col("completed_hours") * fanout).cast(HOURS_TYPE).alias("legacy_hours"),
        F.sum(billed_amount() * fanout).cast(BILLED_TYPE).alias("legacy_billed"),
    )


def build_client_summary(
    clients: DataFrame, visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Summarize visits, hours, billing, claims and mean documentation delay per active client."""
    delay_col = "documentation_delay_days"
    visit_metrics_df = visits.groupBy("client_id").agg(
        F.count("*").alias("visits"),
        F.sum("completed_hours").cast(HOURS_TYPE).alias("total_hours"),
        F.sum(billed_amount()).cast(BILLED_TYPE).alias("total_billed"),
        rounded_ratio(F.sum(delay_col), F.count(delay_col)).alias("avg_doc_delay_days"),
    )
    claim_counts_df = claims.groupBy("client_id").agg(F.count("*").alias("claims"))
    return (
        clients.filter("active_flag IS NOT FALSE")
        .join(visit_metrics_df, "client_id", "left")
        .join(claim_counts_df, "client_id", "left")
        .select(
            "client_id",
            "client_name",
            "city",
            "service_program",
            zero_if_null("visits").alias("total_visits"),
            "total_hours",
            "total_billed",
            zero_if_null("claims").alias("total_claims"),
            "avg_doc_delay_days",
        )
    )


def build_legacy_client_summary(
    clients: DataFrame, visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Reproduce the legacy client summary, which counted each visit once per client claim."""
    fanout_col_types = {
        "total_visits": "bigint",
        "total_hours": "decimal(38,1)",
        "total_billed": "decimal(38,3)",
    }
    fanout = left_join_fanout("total_claims")
    return build_client_summary(clients, visits, claims).withColumns(
        {
            name: (F.col(name) * fanout).cast(dtype)
            for name, dtype in fanout_col_types.items()
        }
    )


def _aggregate_daily_activity(
    visits: DataFrame, claims: DataFrame, exceptions: DataFrame, year: int
) -> DataFrame:
    """Return up to four rows per day of ``year``: a date spine row and one aggregate per fact."""
    calendar_df = calendar_days(visits.sparkSession, year)
    daily_dfs = [
        _group_by_day(visits.filter(is_completed()), "service_date", year).agg(
            F.count("*").alias("visits"),
            F.sum("completed_hours").alias("hours"),
            F.sum(billed_amount()).alias("billed"),
        ),
        _group_by_day(claims, "claim_date", year).agg(
            F.count("*").alias("claims"),
            F.count_if(is_approved()).alias("approved"),
            F.sum("claim_amount").alias("claimed"),
        ),
        _group_by_day(exceptions, "detected_date", year).agg(
            F.count("*").alias("exceptions")
        ),
    ]
    return union_all([calendar_df, *daily_dfs])


def _group_by_day(df: DataFrame, date_col: str, year: int) -> GroupedData:
    """Filter to ``year`` and group by ``day``, the event date of each row's latest version.

    Stored fact tables use ``date_key``, since the date column retains its first inserted value.
    """
    if MONTH_KEY in df.columns:
        year_df = df.filter(F.col(MONTH_KEY).between(year * 100 + 1, year * 100 + 12))
        return year_df.groupBy(date_from_key("date_key").alias("day"))
    year_df = df.filter(F.col(date_col).between(date(year, 1, 1), date(year, 12, 31)))
    return year_df.groupBy(F.col(date_col).alias("day"))


def _approval_rate() -> Column:
    return rounded_percent(F.sum("approved"), F.sum("claims"))

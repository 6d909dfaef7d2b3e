"""KPIs, their monthly trends and the observations derived from them.

These aggregations count every input row and return 0 for empty sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.dates import month_label, month_start
from caretally.functions.numbers import (
    HOURS_TYPE,
    MONEY_TYPE,
    zero_if_null,
    ratio,
    rounded_percent,
    total,
)
from caretally.functions.terms import (
    AT_RISK_PCT,
    is_approved,
    is_completed,
    is_delayed,
    is_high_priority,
    is_open,
)
from caretally.operators.frames import combine_metrics, union_all

KPI_COLUMNS = [
    "total_visits",
    "completed_visits",
    "completed_hours",
    "total_claim_dollars",
    "approved_claim_dollars",
    "approval_rate",
    "open_exceptions",
    "open_exception_exposure",
    "funding_at_risk_count",
]

# The dollar approval rate is low below the first threshold and healthy at or above the second.
LOW_APPROVAL_PCT = 60
HEALTHY_APPROVAL_PCT = 80


def compute_kpis(
    claims: DataFrame,
    exceptions: DataFrame,
    utilization: DataFrame,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with ``KPI_COLUMNS`` and ``high_priority_exceptions``.

    Visit metrics are omitted when ``visits`` is None; the observations don't need them.
    """
    claimed_amount = total("claim_amount", MONEY_TYPE)
    approved_amount = total("claim_amount", MONEY_TYPE, where=is_approved())
    metric_dfs = [
        claims.agg(
            claimed_amount.alias("total_claim_dollars"),
            approved_amount.alias("approved_claim_dollars"),
            _dollar_approval_rate(approved_amount, claimed_amount).alias(
                "approval_rate"
            ),
        ),
        exceptions.agg(
            F.count_if(is_open()).alias("open_exceptions"),
            total("exception_amount", MONEY_TYPE, where=is_open()).alias(
                "open_exception_exposure"
            ),
            F.count_if(is_high_priority()).alias("high_priority_exceptions"),
        ),
        utilization.agg(F.count_if("at_risk").alias("funding_at_risk_count")),
    ]
    if visits is None:
        return combine_metrics(*metric_dfs)
    visit_metrics_df = visits.agg(
        F.count("*").alias("total_visits"),
        F.count_if(is_completed()).alias("completed_visits"),
        total("completed_hours", HOURS_TYPE).alias("completed_hours"),
    )
    return combine_metrics(visit_metrics_df, *metric_dfs)


def monthly_trends(
    visits: DataFrame, claims: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Aggregate visits, claims and exceptions by their own event month, omitting empty months."""
    monthly_dfs = [
        visits.groupBy(month_start("service_date").alias("month")).agg(
            F.count("*").alias("visits"),
            F.sum("completed_hours").alias("hours"),
            F.count_if(is_delayed()).alias("delayed"),
        ),
        claims.groupBy(month_start("claim_date").alias("month")).agg(
            F.sum("claim_amount").alias("claimed"),
            total("claim_amount", MONEY_TYPE, where=is_approved()).alias("approved"),
        ),
        exceptions.groupBy(month_start("detected_date").alias("month")).agg(
            F.count("*").alias("exceptions"),
            F.sum("exception_amount").alias("disputed"),
        ),
    ]
    claimed_amount = total("claimed", MONEY_TYPE)
    return (
        union_all(monthly_dfs)
        .groupBy(month_label("month").alias("month_label"))
        .agg(
            total("visits", "bigint").alias("total_visits"),
            total("hours", HOURS_TYPE).alias("completed_hours"),
            claimed_amount.alias("claim_dollars"),
            _dollar_approval_rate(total("approved", MONEY_TYPE), claimed_amount).alias(
                "approval_rate"
            ),
            total("exceptions", "bigint").alias("exception_count"),
            total("disputed", MONEY_TYPE).alias("exception_amount"),
            zero_if_null(ratio(F.sum("delayed"), F.sum("visits"))).alias(
                "doc_delay_rate"
            ),
        )
    )


def build_observations(kpis_df: DataFrame) -> DataFrame:
    """Build two to four numbered observations from the output of :func:`compute_kpis`."""
    rate = F.col("approval_rate")
    at_risk_count = F.col("funding_at_risk_count")
    open_count = F.col("open_exceptions")
    high_priority_count = F.col("high_priority_exceptions")

    def approval_observation(code: str, assessment: str) -> Column:
        return _observation_struct(
            code, rate, f"Funders approved %s%% of claimed dollars, {assessment}."
        )

    def funding_observation(code: str, advice: str) -> Column:
        template = f"%s allocation(s) have used {AT_RISK_PCT}%% or more of their funding{advice}."
        return _observation_struct(code, at_risk_count, template)

    candidates = F.array(
        F.when(
            rate < LOW_APPROVAL_PCT,
            approval_observation("approval_low", "which needs attention"),
        )
        .when(
            rate >= HEALTHY_APPROVAL_PCT,
            approval_observation("approval_healthy", "a healthy level"),
        )
        .otherwise(approval_observation("approval_moderate", "a moderate level")),
        F.when(
            at_risk_count > 0,
            funding_observation("funding_at_risk", " and should be reviewed"),
        ).otherwise(funding_observation("funding_ok", "")),
        F.when(
            open_count > 0,
            _observation_struct(
                "open_exceptions",
                open_count,
                "%s exception(s) are open, with $%s at stake.",
                exposure=F.col("open_exception_exposure"),
            ),
        ),
        F.when(
            high_priority_count > 0,
            _observation_struct(
                "high_priority",
                high_priority_count,
                "%s exception(s), open or resolved, have high priority.",
            ),
        ),
    )
    return kpis_df.select(F.posexplode(F.array_compact(candidates))).selectExpr(
        "pos + 1 AS position", "col.*"
    )


def _observation_struct(
    code: str, metric: Column, template: str, exposure: Column | None = None
) -> Column:
    exposure = F.lit(None).cast(MONEY_TYPE) if exposure is None else exposure
    return F.struct(
        F.lit(code).alias("code"),
        metric.cast("double").alias("figure"),
        exposure.alias("exposure"),
        F.format_string(template, metric.cast("string"), exposure.cast("string")).alias(
            "sentence"
        ),
    )


def _dollar_approval_rate(approved_amount: Column, claimed_amount: Column) -> Column:
    return zero_if_null(
        rounded_percent(approved_amount, claimed_amount, half_even=True)
    )

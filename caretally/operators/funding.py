"""Client funding utilization.

Claims have no allocation id, so spend is known only per client-funder pair, and every allocation
of a pair is charged the pair's total spend. Claims and visits are always aggregated before they
are joined to allocations, so a large account never causes join fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.dates import month_label, month_start
from caretally.functions.numbers import (
    HOURS_TYPE,
    MONEY_TYPE,
    left_join_fanout,
    zero_if_null,
    percent,
    rounded_percent,
    total,
)
from caretally.functions.terms import AT_RISK_PCT, is_approved, is_at_risk, is_completed
from caretally.operators.enrichment import with_visit_columns
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join
from caretally.operators.ranking import with_global_rank, get_top_n

CLIENT_FUNDER_KEY = ["client_id", "funder_id"]


def approved_spend(claims: DataFrame) -> DataFrame:
    """Return the count and total amount of Approved claims per client and funder."""
    return (
        claims.filter(is_approved())
        .groupBy(*CLIENT_FUNDER_KEY)
        .agg(
            F.count("*").alias("approved_claims"), F.sum("claim_amount").alias("spend")
        )
    )


def compute_allocation_utilization(
    allocations: DataFrame, claims: DataFrame
) -> DataFrame:
    """Add spend, remaining funding, unrounded utilization and ``at_risk`` to each allocation."""
    spend = zero_if_null("spend").cast(MONEY_TYPE)
    return lookup_join(
        allocations, approved_spend(claims), CLIENT_FUNDER_KEY, ["spend"]
    ).select(
        *allocations.columns,
        spend.alias("total_approved_spend"),
        _remaining_amount(spend).alias("remaining_funding"),
        zero_if_null(percent(spend, "allocated_amount")).alias("utilization_pct"),
        F.coalesce(is_at_risk("spend"), F.lit(False)).alias("at_risk"),
    )


def rank_by_utilization(utilization: DataFrame) -> DataFrame:
    """Rank all rows of :func:`compute_allocation_utilization`, highest utilization first."""
    return _rank_by_spend_ratio(utilization).drop("row_count")


def get_top_utilized(utilization: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of :func:`compute_allocation_utilization` by utilization."""
    return _rank_by_spend_ratio(utilization, limit)


def at_risk_allocations(utilization: DataFrame) -> DataFrame:
    """Rank the at-risk rows of :func:`compute_allocation_utilization`, highest utilization first."""
    at_risk = utilization.filter("at_risk").select(
        "row_no",
        "allocation_id",
        *CLIENT_FUNDER_KEY,
        "allocated_amount",
        "total_approved_spend",
        "remaining_funding",
        "utilization_pct",
    )
    return _rank_by_spend_ratio(at_risk).withColumnRenamed("row_count", "at_risk_count")


def funder_summary(utilization: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_allocation_utilization` by funder."""
    allocated = total("allocated_amount", MONEY_TYPE)
    spend = total("total_approved_spend", MONEY_TYPE)
    return utilization.groupBy("funder_id").agg(
        F.count("*").alias("allocations"),
        allocated.alias("allocated"),
        spend.alias("approved_spend"),
        (allocated - spend).cast(MONEY_TYPE).alias("remaining"),
        zero_if_null(rounded_percent(spend, allocated, half_even=True)).alias(
            "utilization_pct"
        ),
        F.count_if("at_risk").alias("at_risk_allocations"),
    )


def get_top_at_risk_budgets(
    allocations: DataFrame, claims: DataFrame, funders: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` at-risk budgets by utilization.

    A client-funder pair's allocations of equal amount form one budget, which is charged the pair's
    spend once per allocation.
    """
    budgets = allocations.groupBy(*CLIENT_FUNDER_KEY, "allocated_amount").agg(
        F.count("*").alias("allocations")
    )
    at_risk = (
        lookup_join(
            budgets, approved_spend(claims), CLIENT_FUNDER_KEY, ["spend"], how="inner"
        )
        .withColumn("total_claim_spend", F.expr("spend * allocations").cast(MONEY_TYPE))
        .filter(is_at_risk("total_claim_spend"))
    )
    alerts = lookup_join(
        at_risk, funders, "funder_id", ["funder_name"], how="inner"
    ).select(
        *CLIENT_FUNDER_KEY,
        "funder_name",
        "allocated_amount",
        "allocations",
        "total_claim_spend",
        rounded_percent("total_claim_spend", "allocated_amount").alias(
            "utilization_pct"
        ),
        _remaining_amount(F.col("total_claim_spend")).alias("remaining_funding"),
    )
    return get_top_n(
        alerts,
        limit,
        [F.desc("utilization_pct"), *CLIENT_FUNDER_KEY, "allocated_amount"],
    )


def compute_active_utilization(
    allocations: DataFrame,
    claims: DataFrame,
    visits: DataFrame,
    funders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute spend and hours used for each unexpired allocation with a known funder."""
    active = allocations.filter(F.col("allocation_end_date") >= as_of)
    with_funder = lookup_join(
        active, funders, "funder_id", ["funder_name", "funding_type"], how="inner"
    )
    spend = zero_if_null("spend").cast(MONEY_TYPE)
    return (
        _with_usage(with_funder, claims, visits)
        .select(
            "allocation_id",
            *CLIENT_FUNDER_KEY,
            "funder_name",
            "funding_type",
            "allocated_amount",
            spend.alias("total_claim_spend"),
            rounded_percent(spend, "allocated_amount").alias("utilization_pct"),
            _remaining_amount(spend).alias("remaining_funding"),
            "approved_hours",
            zero_if_null("hours").cast(HOURS_TYPE).alias("actual_hours"),
        )
        .withColumn("at_risk", _rounded_pct_is_at_risk())
    )


def compute_legacy_utilization(
    allocations: DataFrame,
    claims: DataFrame,
    visits: DataFrame,
    funders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Reproduce the legacy warehouse's utilization for the ``all`` and ``active`` scopes.

    The warehouse joined each allocation to every claim and visit of the client before aggregating,
    and grouped identical allocations together. Multiplying the true sums by those fan-out factors
    gives the same inflated figures without materializing the joined rows.
    """
    with_funder_flag = lookup_join(
        allocations, funders.withColumn("known", F.lit(True)), "funder_id", ["known"]
    )
    is_active = F.col("known") & (F.col("allocation_end_date") >= as_of)
    budgets = with_funder_flag.groupBy(
        *CLIENT_FUNDER_KEY, "allocated_amount", "approved_hours"
    ).agg(F.count("*").alias("all"), F.count_if(is_active).alias("active"))
    usage = _with_usage(budgets, claims, visits)
    id_columns = [name for name in usage.columns if name not in ("all", "active")]
    allocation_count = F.col("copies")
    spend = (
        zero_if_null("spend") * allocation_count * left_join_fanout("completed_visits")
    ).cast("decimal(38,2)")
    hours = (
        zero_if_null("hours") * allocation_count * left_join_fanout("approved_claims")
    ).cast("decimal(38,1)")
    return (
        usage.unpivot(id_columns, ["all", "active"], "scope", "copies")
        .filter(allocation_count > 0)
        .select(
            "scope",
            *CLIENT_FUNDER_KEY,
            "allocated_amount",
            "approved_hours",
            spend.alias("total_claim_spend"),
            hours.alias("actual_hours"),
            _remaining_amount(spend, "decimal(38,2)").alias("remaining_funding"),
        )
        .withColumn(
            "utilization_pct", rounded_percent("total_claim_spend", "allocated_amount")
        )
        .withColumn("at_risk", _rounded_pct_is_at_risk())
    )


def compute_burn_down(allocations: DataFrame, claims: DataFrame) -> DataFrame:
    """Find when each funded client-funder pair first hit the alert threshold and went over budget.

    The running sum is over daily totals, so each window partition has at most one row per day.
    """
    daily_totals = (
        union_all(
            [
                claims.filter(is_approved()).select(
                    *CLIENT_FUNDER_KEY, "claim_date", "claim_amount"
                ),
                allocations.select(*CLIENT_FUNDER_KEY, "allocated_amount"),
            ]
        )
        .groupBy(*CLIENT_FUNDER_KEY, "claim_date")
        .agg(
            F.sum("claim_amount").alias("spend"),
            F.sum("allocated_amount").alias("granted"),
        )
    )
    # The budget row has a null claim date, so it sorts first and is in every day's running sum.
    running_window = Window.partitionBy(*CLIENT_FUNDER_KEY).orderBy(
        F.asc_nulls_first("claim_date")
    )

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("claim_date")))

    return (
        daily_totals.withColumns(
            {
                "spent": F.sum("spend").over(running_window),
                "budget": F.sum("granted").over(running_window),
            }
        )
        .filter("budget > 0")
        .groupBy(*CLIENT_FUNDER_KEY)
        .agg(
            total("granted", MONEY_TYPE).alias("total_allocated"),
            total("spend", MONEY_TYPE).alias("approved_spend"),
            first_date_where(is_at_risk("spent", "budget")).alias("alert_date"),
            first_date_where(F.expr("spent > budget")).alias("overrun_date"),
        )
    )


def find_uncovered_claims(
    claims: DataFrame, visits: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return claims whose service date no client-funder allocation covers, with the gap type."""
    dated_claims = with_visit_columns(
        claims.dropna(subset=CLIENT_FUNDER_KEY), visits, ["service_date"], how="inner"
    )
    service_day = F.unix_date("service_date")
    with_period = lookup_join(
        dated_claims,
        _merge_funded_periods(allocations),
        CLIENT_FUNDER_KEY,
        ["stretch_start", "stretch_end", "first_day", "last_day"],
        condition=service_day.between(F.col("stretch_start"), F.col("stretch_end")),
    )
    gap_type = F.when(F.isnull("first_day"), "no_allocation").when(
        ~service_day.between(F.col("first_day"), F.col("last_day")), "outside_period"
    )
    return with_period.select(
        "claim_id",
        *CLIENT_FUNDER_KEY,
        "service_date",
        "claim_amount",
        "claim_status",
        gap_type.alias("gap"),
    ).dropna(subset="gap")


def compute_limit_usage(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Compute each funder's monthly and cumulative approved amounts against its claim limit."""
    monthly_totals = (
        claims.filter(is_approved())
        .groupBy("funder_id", month_start("claim_date").alias("month"))
        .agg(total("claim_amount", MONEY_TYPE).alias("approved_amount"))
    )
    running_window = Window.partitionBy("funder_id").orderBy("month")
    running_total = F.sum("approved_amount").over(running_window).cast(MONEY_TYPE)
    limit = F.col("claim_limit")
    return monthly_totals.join(funders, "funder_id").select(
        "funder_id",
        month_label("month").alias("month_label"),
        "funder_name",
        "claim_limit",
        "approved_amount",
        running_total.alias("cumulative_amount"),
        F.when(limit > 0, percent(running_total, limit)).alias("limit_used_pct"),
        (running_total > limit).alias("over_limit"),
    )


def _merge_funded_periods(allocations: DataFrame) -> DataFrame:
    """Merge each pair's allocations into disjoint periods from ``first_day`` to ``last_day``.

    Each period also gets a join range, ``stretch_start`` to ``stretch_end``. A pair's ranges cover
    every day exactly once, so a claim matches one row of its pair however many allocations overlap.
    Dates are expressed as days since the Unix epoch.
    """
    min_day = F.lit(-(2**31))
    max_day = F.lit(2**31 - 1)
    window = Window.partitionBy(*CLIENT_FUNDER_KEY).orderBy("first_day")
    max_prior_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        allocations.groupBy(
            *CLIENT_FUNDER_KEY,
            F.coalesce(F.unix_date("allocation_start_date"), min_day).alias(
                "first_day"
            ),
        )
        .agg(
            F.max(F.coalesce(F.unix_date("allocation_end_date"), max_day)).alias(
                "last_day"
            )
        )
        .withColumn("follows_gap", F.col("first_day") > max_prior_end)
        .withColumn("period", F.count_if("follows_gap").over(window))
        .groupBy(*CLIENT_FUNDER_KEY, "period")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .withColumns(
            {
                "stretch_start": F.when(
                    F.col("period") > 0, F.col("first_day")
                ).otherwise(min_day),
                "stretch_end": F.coalesce(
                    F.lead("first_day").over(window) - 1, max_day
                ),
            }
        )
    )


def _with_usage(budgets: DataFrame, claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Add counts and totals of the pair's Approved claims and the client's Completed visits."""
    visit_totals = (
        visits.filter(is_completed())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("completed_visits"),
            F.sum("completed_hours").alias("hours"),
        )
    )
    with_spend = lookup_join(
        budgets, approved_spend(claims), CLIENT_FUNDER_KEY, ["approved_claims", "spend"]
    )
    return lookup_join(
        with_spend, visit_totals, "client_id", ["completed_visits", "hours"]
    )


def _remaining_amount(spend: Column, dtype: str = MONEY_TYPE) -> Column:
    return (F.col("allocated_amount") - spend).cast(dtype)


def _rounded_pct_is_at_risk() -> Column:
    return F.expr(f"(utilization_pct >= {AT_RISK_PCT}) IS TRUE")


def _rank_by_spend_ratio(utilization: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank all rows, or the top ``limit``, by exact spend ratio descending and then by ``row_no``.

    A double resolves most comparisons quickly, but lacks the precision to distinguish all ratios.
    Amounts have twelve digits, so any two distinct ratios differ within 25 decimal places.
    """
    spend = F.col("total_approved_spend")
    amount = F.col("allocated_amount")
    remainder = F.try_mod(spend, amount)
    quotient = zero_if_null(F.try_divide(spend - remainder, amount))
    fraction = zero_if_null(F.try_divide(remainder.cast("decimal(22,12)"), amount))
    sort_keys = {
        "_about": quotient.cast("double") + fraction,
        "_whole": quotient,
        "_fraction": fraction,
    }
    df = utilization.withColumns(sort_keys)
    order = [*map(F.desc, sort_keys), "row_no"]
    return (
        with_global_rank(df, order) if limit is None else get_top_n(df, limit, order)
    ).drop(*sort_keys)

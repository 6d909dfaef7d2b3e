"""Service delivery: volumes, worker capacity and late documentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.dates import month_label, month_start, week_start
from caretally.functions.numbers import (
    HOURS_TYPE,
    left_join_fanout,
    zero_if_null,
    percent,
    rounded_percent,
    total,
)
from caretally.functions.terms import (
    HOURS_TOLERANCE,
    hours_variance,
    is_completed,
    is_delayed,
    is_rejected,
    over_tolerance_sql,
)
from caretally.operators.ranking import get_top_n

# Theta sketches retain the 2^14 smallest hashes: exact up to that many ids, ~0.8% error beyond.
_SKETCH_BITS = 14

# A frequent service type yields one sketch per input partition. Salting spreads the merge across
# this many tasks.
_SKETCH_SALTS = 256


def over_tolerance(visits: DataFrame) -> DataFrame:
    """Return Completed visits that exceed the hours tolerance, with the excess hours."""
    excess_hours = F.expr(f"completed_hours - scheduled_hours * {HOURS_TOLERANCE}")
    return visits.filter(over_tolerance_sql()).select(
        "row_no",
        "visit_id",
        "worker_id",
        "service_date",
        "scheduled_hours",
        "completed_hours",
        excess_hours.cast("decimal(8,2)").alias("excess_hours"),
    )


def visit_detail(visits: DataFrame) -> DataFrame:
    """Select the visit-level columns used by reporting tools."""
    return visits.select(
        "row_no",
        "visit_id",
        "client_id",
        "worker_id",
        "service_date",
        "service_type",
        "visit_status",
        "scheduled_hours",
        "completed_hours",
        hours_variance().alias("hours_difference"),
    )


def aggregate_visit_totals(visits: DataFrame) -> DataFrame:
    """Aggregate visits and hours by month and service type, with subtotals and a grand total."""
    base_totals = visits.groupBy(
        month_start("service_date").alias("month"), "service_type"
    ).agg(
        F.count("*").alias("visits"),
        F.sum("scheduled_hours").alias("scheduled"),
        F.sum("completed_hours").alias("completed"),
    )
    scheduled = total("scheduled", HOURS_TYPE)
    completed = total("completed", HOURS_TYPE)
    metrics = [
        total("visits", "bigint").alias("visit_count"),
        scheduled.alias("scheduled_hours"),
        completed.alias("completed_hours"),
        (completed - scheduled).cast(HOURS_TYPE).alias("hours_difference"),
    ]
    level = F.get(
        F.lit(["month_service", "month", "service"]), F.grouping_id().cast("int")
    )
    subtotals = base_totals.groupingSets(
        [["month", "service_type"], ["month"], ["service_type"]],
        "month",
        "service_type",
    ).agg(level.alias("level"), *metrics)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = base_totals.agg(F.lit("total").alias("level"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        month_label("month").alias("month_label"),
        "service_type",
        *grand_total.columns[1:],
    )


def count_visits_by_status(visits: DataFrame) -> DataFrame:
    """Return the count and percentage of visits per status, excluding null statuses."""
    counts = (
        visits.filter("visit_status IS NOT NULL")
        .groupBy("visit_status")
        .agg(F.count("*").alias("visit_count"))
    )
    total_visits = counts.agg(F.sum("visit_count")).scalar()
    return counts.withColumn("share_pct", percent("visit_count", total_visits))


def estimate_distinct_clients_and_workers(visits: DataFrame) -> DataFrame:
    """Estimate distinct clients and workers for Completed visits, per month and service type.

    Rows with a null service type are monthly subtotals, computed by merging sketches to avoid a
    second scan. A merged sketch depends only on the set of ids, so duplicates and row order do
    not affect the estimates.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))

    return (
        visits.filter(is_completed() & F.isnotnull("service_type"))
        .withColumn("salt", F.spark_partition_id() % _SKETCH_SALTS)
        .groupBy(month_start("service_date").alias("month"), "service_type", "salt")
        .agg(
            F.count("*").alias("visits"),
            F.theta_sketch_agg(F.xxhash64("client_id"), _SKETCH_BITS).alias("clients"),
            F.theta_sketch_agg(F.xxhash64("worker_id"), _SKETCH_BITS).alias("workers"),
        )
        .withColumn("month_label", month_label("month"))
        .groupingSets(
            [["month_label", "service_type"], ["month_label"]],
            "month_label",
            "service_type",
        )
        .agg(
            F.sum("visits").alias("visit_count"),
            estimate_distinct("clients").alias("approx_clients"),
            estimate_distinct("workers").alias("approx_workers"),
        )
    )


def aggregate_weekly_hours(visits: DataFrame) -> DataFrame:
    """Sum Completed visit hours per worker and week. The sum is null if all hours are null."""
    return (
        visits.filter(is_completed())
        .groupBy("worker_id", week_start("service_date").alias("week_start"))
        .agg(F.sum("completed_hours").cast(HOURS_TYPE).alias("weekly_completed_hours"))
    )


def filter_over_capacity(weekly_hours: DataFrame, workers: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_weekly_hours` output to over-capacity weeks and add overtime."""
    overtime = F.expr("weekly_completed_hours - weekly_capacity_hours").cast(HOURS_TYPE)
    return (
        weekly_hours.join(workers, "worker_id")
        .filter(overtime > 0)
        .select(
            "worker_id",
            "week_start",
            "worker_name",
            "worker_type",
            "weekly_capacity_hours",
            "weekly_completed_hours",
            overtime.alias("overtime_hours"),
            (-overtime).alias("hours_remaining"),
            F.lit("OVER CAPACITY").alias("capacity_status"),
        )
    )


def compute_capacity_utilization(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Compute the utilization percentage for over-capacity weeks, treating null hours as 0."""
    hours_col = "weekly_completed_hours"
    weekly_hours = aggregate_weekly_hours(visits).withColumn(
        hours_col, zero_if_null(hours_col).cast(HOURS_TYPE)
    )
    utilization_pct = rounded_percent(
        hours_col, "weekly_capacity_hours", half_even=True
    )
    return filter_over_capacity(weekly_hours, workers).select(
        "worker_id",
        "worker_name",
        "worker_type",
        "weekly_capacity_hours",
        "week_start",
        hours_col,
        zero_if_null(utilization_pct).alias("capacity_utilization_pct"),
    )


def get_top_utilization(utilization: DataFrame, count: int) -> DataFrame:
    """Return the top rows of :func:`compute_capacity_utilization`, with its total row count."""
    order_by = [F.desc("capacity_utilization_pct"), "worker_id", "week_start"]
    week_count = utilization.agg(F.count("*")).scalar()
    return get_top_n(utilization, count, order_by).withColumn(
        "over_capacity_weeks", week_count
    )


def aggregate_delays_by_month(visits: DataFrame) -> DataFrame:
    """Count and average documentation delays per month, and add the mean of the monthly means."""
    global_window = Window.partitionBy()
    return _aggregate_delays(visits, month_start("service_date").alias("month")).select(
        month_label("month").alias("month_label"),
        "delay_count",
        "avg_delay_days",
        F.avg("avg_delay_days").over(global_window).alias("mean_of_monthly_means"),
    )


def aggregate_delays_by_service_type(visits: DataFrame) -> DataFrame:
    """Count and average documentation delays per service type."""
    return _aggregate_delays(visits.filter("service_type IS NOT NULL"), "service_type")


def top_delay_cities(visits: DataFrame, clients: DataFrame, count: int) -> DataFrame:
    """Return the top client cities by number of visits with late documentation."""
    delays_by_city = (
        _aggregate_delays(visits, "client_id")
        .join(clients.filter("city IS NOT NULL"), "client_id")
        .groupBy("city")
        .agg(F.sum("delay_count").alias("delay_count"))
    )
    return get_top_n(delays_by_city, count, [F.desc("delay_count"), "city"])


def aggregate_delayed_visit_rejections(
    visits: DataFrame,
    claims: DataFrame,
    by: Sequence[str] = ("service_date", "service_type", "documentation_delay_days"),
) -> DataFrame:
    """Aggregate claim rejections for Completed visits with late documentation, per ``by`` group."""
    claims_by_visit = claims.groupBy("visit_id").agg(
        F.count("*").alias("claims"), F.count_if(is_rejected()).alias("rejected")
    )
    return (
        visits.filter(is_completed() & is_delayed())
        .join(claims_by_visit, "visit_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("visit_count"),
            F.sum(left_join_fanout("claims")).alias("visit_claim_rows"),
            total("claims", "bigint").alias("claim_count"),
            total("rejected", "bigint").alias("rejected_claims"),
            rounded_percent(F.sum("rejected"), F.sum("claims")).alias(
                "rejection_rate_pct"
            ),
        )
    )


def _aggregate_delays(visits: DataFrame, group_key: Column | str) -> DataFrame:
    return (
        visits.filter(is_delayed())
        .groupBy(group_key)
        .agg(
            F.count("*").alias("delay_count"),
            F.avg("documentation_delay_days").alias("avg_delay_days"),
        )
    )

"""Claim integrity: rejections, duplicates, filing deadlines and reconciliation with visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.dates import month_label, month_start
from caretally.functions.numbers import MONEY_TYPE, zero_if_null, rounded_percent, total
from caretally.functions.terms import billed_amount, is_completed, is_rejected
from caretally.operators.components import connected_components
from caretally.operators.enrichment import with_visit_columns
from caretally.operators.joins import lookup_join
from caretally.operators.ranking import with_global_rank
from caretally.schema import CLAIMS
from caretally.scratch import checkpointed

QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# Accuracy for percentile_approx: the relative rank error in each group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Claims that match on these columns are treated as the same bill.
_BILL_KEY = ("client_id", "claim_date", "claim_amount")


def summarize_rejections_by_reason(claims: DataFrame) -> DataFrame:
    """Count and sum Rejected claims by funder and reason, excluding nulls in either."""
    return (
        claims.filter(is_rejected())
        .filter("funder_id IS NOT NULL AND rejection_reason IS NOT NULL")
        .groupBy("funder_id", "rejection_reason")
        .agg(
            F.count("*").alias("rejection_count"),
            total("claim_amount", MONEY_TYPE).alias("rejected_amount"),
        )
    )


def rejection_breakdown(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Aggregate claims that are Rejected or have a reason by known funder, status and reason."""
    totals = (
        claims.filter(is_rejected() | F.isnotnull("rejection_reason"))
        .groupBy("funder_id", "claim_status", "rejection_reason")
        .agg(
            F.count("*").alias("claim_count"),
            total("claim_amount", MONEY_TYPE).alias("total_claim_amount"),
        )
    )
    enriched = lookup_join(totals, funders, "funder_id", ["funder_name"], how="inner")
    return enriched.select("funder_id", "funder_name", *totals.columns[1:])


def rejection_rates(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Compute each known funder's Rejected claims by reason, as a percentage of all its claims."""
    totals = checkpointed(
        claims.groupBy(
            "funder_id",
            is_rejected().alias("rejected"),
            F.when(is_rejected(), F.col("rejection_reason")).alias("rejection_reason"),
        ).agg(
            F.count("*").alias("claims"),
            total("claim_amount", MONEY_TYPE).alias("amount"),
        )
    )
    # Reasons are free text, so their cardinality can be too high for a window partitioned by funder.
    per_funder = totals.groupBy("funder_id").agg(F.sum("claims").alias("funder_claims"))
    return lookup_join(
        totals.filter("rejected"),
        per_funder.join(funders, "funder_id"),
        "funder_id",
        ["funder_name", "funder_claims"],
        how="inner",
    ).select(
        "funder_id",
        "funder_name",
        "rejection_reason",
        F.col("claims").alias("rejected_claims"),
        F.col("amount").alias("rejected_amount"),
        "funder_claims",
        rounded_percent("claims", "funder_claims").alias("rejection_rate_pct"),
    )


def filter_flagged_duplicates(claims: DataFrame) -> DataFrame:
    """Return the claims that the billing office flagged as possible duplicates."""
    return claims.filter("duplicate_candidate_flag").select(*CLAIMS.columns)


def rank_by_amount(claims: DataFrame) -> DataFrame:
    """Rank claims by descending amount. Claim ids must be unique."""
    # A sort reads its input twice. Shuffling first avoids recomputing the upstream selection.
    rebalanced = claims.hint("rebalance")
    return with_global_rank(rebalanced, [F.desc("claim_amount"), "claim_id"]).drop(
        "row_count"
    )


def duplicate_exposure(claims: DataFrame) -> DataFrame:
    """Count and sum flagged duplicate claims per funder, and add the grand totals."""
    per_funder = (
        claims.filter("duplicate_candidate_flag AND funder_id IS NOT NULL")
        .groupBy("funder_id")
        .agg(
            F.count("*").alias("duplicate_count"),
            total("claim_amount", MONEY_TYPE).alias("duplicate_exposure"),
        )
    )
    grand_totals = F.struct(
        F.sum("duplicate_count").alias("total_count"),
        total("duplicate_exposure", MONEY_TYPE).alias("total_exposure"),
    )
    return per_funder.withColumn(
        "overall", per_funder.agg(grand_totals).scalar()
    ).select(*per_funder.columns, "overall.*")


def find_duplicate_groups(claims: DataFrame) -> DataFrame:
    """Group claims that bill for the same care, excluding claims with no duplicates.

    Claims are grouped transitively if they share a visit, or a client, date and amount. A visit's
    claims always belong to one group, so grouping runs at the visit level, and only on visits with
    multiple claims or a rebill.
    """
    claims = checkpointed(
        claims.select("claim_id", "visit_id", *_BILL_KEY, "duplicate_candidate_flag")
    )
    components = connected_components(_build_rebill_links(claims))
    roots = components.select("root").distinct().withColumn("node", F.col("root"))
    rebilled_visits = components.unionByName(roots).withColumnRenamed(
        "node", "visit_id"
    )
    visit_totals = checkpointed(
        claims.groupBy("visit_id")
        .agg(
            F.min("claim_id").alias("first_claim"),
            F.count("*").alias("claims"),
            F.sum("claim_amount").alias("amount"),
            F.count_if("duplicate_candidate_flag").alias("flagged"),
        )
        .join(rebilled_visits, "visit_id", "left")
        .filter("claims > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "visit_id"))
    )
    groups = visit_totals.groupBy("root").agg(
        F.min("first_claim").alias("group_id"),
        F.sum("claims").alias("group_size"),
        total("amount", MONEY_TYPE).alias("group_amount"),
        F.sum("flagged").alias("flagged_claims"),
    )
    group_columns = groups.columns[1:]
    grouped_visits = lookup_join(visit_totals, groups, "root", group_columns)
    grouped_claims = lookup_join(
        claims, grouped_visits, "visit_id", group_columns, how="inner"
    )
    return grouped_claims.select("claim_id", *group_columns)


def _build_rebill_links(claims: DataFrame) -> DataFrame:
    """Link each visit of a duplicate bill to the bill's minimum visit id, avoiding all-pairs edges.

    Rebill chains rarely span clients, so partitioning the edges by client lets one task resolve a
    chain locally. The rebalance hint does this while still splitting skewed partitions.
    """
    duplicate_bills = (
        claims.groupBy(*_BILL_KEY)
        .agg(F.min("visit_id").alias("root"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    return (
        lookup_join(claims, duplicate_bills, _BILL_KEY, ["root"], how="inner")
        .filter("visit_id != root")
        .hint("rebalance", "client_id")
        .selectExpr("visit_id AS node", "root")
    )


def reconcile_with_visits(visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Reconcile visits with non-Rejected claims; return mismatched visit ids with a ``finding``."""
    claim_totals = (
        claims.filter(~is_rejected().eqNullSafe(True))
        .groupBy("visit_id")
        .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("claimed"))
    )
    expected_billing = visits.select(
        "visit_id",
        is_completed().eqNullSafe(True).alias("completed"),
        F.round(billed_amount(), 2).cast(MONEY_TYPE).alias("expected_amount"),
    )
    finding = F.expr("""CASE
            WHEN completed IS NULL THEN 'no_visit'
            WHEN claims IS NULL THEN if(completed, 'unbilled', NULL)
            WHEN NOT completed THEN 'not_completed'
            WHEN claims > 1 THEN 'multiple_claims'
            WHEN claimed IS DISTINCT FROM expected_amount THEN 'amount_differs'
        END""")
    return (
        expected_billing.join(claim_totals, "visit_id", "full")
        .select(
            "visit_id",
            finding.alias("finding"),
            zero_if_null("claims").alias("claim_count"),
            zero_if_null("claimed").cast(MONEY_TYPE).alias("claimed_amount"),
            "expected_amount",
        )
        .filter("finding IS NOT NULL")
    )


def summarize_deadline_compliance(
    claims: DataFrame, visits: DataFrame, funders: DataFrame
) -> DataFrame:
    """Summarize claims filed after the deadline, and incorrect late flags, by funder and month."""
    deadlines = funders.filter("documentation_sla_days IS NOT NULL")
    claims_with_sla = lookup_join(
        claims, deadlines, "funder_id", ["documentation_sla_days"], how="inner"
    )
    days_late = F.datediff("claim_date", "service_date").cast("bigint") - F.col(
        "documentation_sla_days"
    )
    is_late = days_late > 0
    return (
        with_visit_columns(claims_with_sla, visits, ["service_date"], how="inner")
        .groupBy("funder_id", month_start("claim_date").alias("month_label"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_late).alias("late_claims"),
            total("claim_amount", MONEY_TYPE, where=is_late).alias("late_amount"),
            F.avg(F.when(is_late, days_late)).alias("avg_days_over"),
            F.count_if(is_late & is_rejected()).alias("late_rejected"),
            F.count_if(is_late != F.expr("submitted_late_flag IS TRUE")).alias(
                "flag_mismatches"
            ),
        )
        .withColumn("month_label", month_label("month_label"))
    )


def estimate_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile claim amounts by funder and status."""
    estimates = F.percentile_approx(
        "claim_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return claims.groupBy("funder_id", "claim_status").agg(
        F.count("*").alias("claim_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )

"""Record change history and restatements of monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import MONEY_TYPE, zero_if_null, total
from caretally.functions.terms import is_approved, is_completed, is_open
from caretally.operators.frames import union_all
from caretally.schema import (
    FACT_CLAIM,
    FACT_EXCEPTION,
    FACT_VISIT,
    MONTH_KEY,
    StarTable,
)


def build_claim_periods(initial_claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 claim periods, merging consecutive versions with equal status and amount.

    ``initial_claims`` has one row per claim: its first version, whose ``valid_from`` is null.
    """
    tracked_columns = ["claim_status", "claim_amount"]
    version_window = Window.partitionBy("claim_id").orderBy(
        F.asc_nulls_first("change_no")
    )
    state = F.struct(*tracked_columns)
    return (
        union_all([initial_claims, changes])
        .withColumn("begins", ~state.eqNullSafe(F.lag(state).over(version_window)))
        .filter("begins")
        .select(
            "claim_id",
            F.row_number().over(version_window).alias("period_no"),
            *tracked_columns,
            F.col("changed_at").alias("valid_from"),
            F.lead("changed_at").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def compute_restatement(
    before: DataFrame, after: DataFrame, fact: StarTable
) -> DataFrame:
    """Reconcile monthly totals between two fact table snapshots by new, moved and revised records.

    The measure is completed hours, approved dollars or open exposure, depending on the fact table.
    """
    measure, condition, amount_col = {
        FACT_VISIT: ("completed_hours", is_completed(), "completed_hours"),
        FACT_CLAIM: ("approved_dollars", is_approved(), "claim_amount"),
        FACT_EXCEPTION: ("open_exposure", is_open(), "exception_amount"),
    }[fact]
    key = fact.source.key
    value = zero_if_null(F.when(condition, F.col(amount_col)))
    old_values = before.select(key, MONTH_KEY, value).toDF(key, "old_month", "old")
    new_values = after.select(key, MONTH_KEY, value).toDF(key, "new_month", "new")
    was_in_month = F.expr("old_month <=> month")
    is_in_month = F.expr("new_month = month")
    is_new = F.isnull("old_month")
    return (
        new_values.join(old_values, key, "left")
        .selectExpr(
            "*", "explode(array_distinct(array(old_month, new_month))) AS month"
        )
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(
            total("old", MONEY_TYPE, was_in_month).alias("before_total"),
            total("new", MONEY_TYPE, is_new).alias("added"),
            total("new", MONEY_TYPE, ~was_in_month & ~is_new).alias("moved_in"),
            total("old", MONEY_TYPE, ~is_in_month).alias("moved_out"),
            total(F.expr("new - old"), MONEY_TYPE, was_in_month & is_in_month).alias(
                "revised"
            ),
            total("new", MONEY_TYPE, is_in_month).alias("after_total"),
        )
        .selectExpr(
            f"'{measure}' AS measure",
            "format_string('%04d-%02d', month DIV 100, month % 100) AS month_label",
            "* EXCEPT (month)",
        )
    )

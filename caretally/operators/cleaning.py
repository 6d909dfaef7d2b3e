"""Split raw rows into valid and rejected sets without dropping, modifying or merging any."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.rules import (
    ValidationRule,
    violates_any_rule,
    violated_rule_labels,
)
from caretally.operators.frames import union_all
from caretally.schema import Source


def validity_rules(source: Source) -> list[ValidationRule]:
    """Return the rules a row must pass for reporting. Foreign keys and statuses are not checked."""
    rules = [
        ValidationRule(name, "null", f"{name} IS NULL") for name in source.essential
    ]
    if source.quantity:
        rules.append(
            ValidationRule(source.quantity, "negative", f"{source.quantity} < 0")
        )
    return rules


def valid_rows(df: DataFrame, source: Source) -> DataFrame:
    """Return export or feed rows that pass every rule. The filter is pushed down to the scan."""
    return df.filter(
        " AND ".join(f"NOT ({rule.broken_when})" for rule in validity_rules(source))
    )


def rejected_rows(df: DataFrame, source: Source) -> DataFrame:
    """Return invalid rows with all their columns, plus the violated rules as ``reasons``."""
    return split_valid_and_rejected(df, validity_rules(source))[1]


def split_valid_and_rejected(
    df: DataFrame, rules: list[ValidationRule]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows with their ``reasons``."""
    is_invalid = violates_any_rule(rules)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reasons", violated_rule_labels(rules)
    )


def build_rejection_log(rejected: Mapping[Source, DataFrame]) -> DataFrame:
    """Union rejected rows into one log of source table, row number, record id and reasons."""
    return union_all(
        df.select(
            F.lit(source.name).alias("source_table"),
            "row_no",
            F.col(source.key).alias("record_id"),
            "reasons",
        )
        for source, df in rejected.items()
    )

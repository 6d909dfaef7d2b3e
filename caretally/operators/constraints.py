"""Warehouse column and foreign key constraints, enforced on load since Parquet enforces none."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.rules import ValidationRule
from caretally.operators.frames import union_all
from caretally.operators.ids import Tables
from caretally.operators.joins import lookup_join
from caretally.operators.measures import Measure, evaluate
from caretally.schema import (
    DIM_DATE,
    DIM_DATE_COLUMNS,
    DIM_SERVICE,
    FACT_VISIT,
    FACTS,
    STAR_TABLES,
    Source,
)

# Columns that may be stored as null.
NULLABLE_COLUMNS = (
    "city",
    "service_program",
    "intake_date",
    "home_city",
    "hire_date",
    "documentation_submitted_date",
    "documentation_delay_days",
    "rejection_reason",
    "resolved_date",
)

# Default values for null flags.
FLAG_DEFAULTS = {
    "active_flag": True,
    "submitted_late_flag": False,
    "duplicate_candidate_flag": False,
}

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "visit_status": ("Completed", "Cancelled", "Missed"),
    "claim_status": ("Approved", "Rejected", "Pending Review"),
    "exception_status": ("Open", "In Progress", "Resolved"),
    "priority": ("High", "Medium", "Low"),
}

# String columns grouped by declared maximum length in characters.
TEXT_WIDTHS = {
    10: ("client_id", "worker_id", "funder_id", "exception_id", "priority"),
    12: ("visit_id", "claim_id", "allocation_id"),
    20: ("visit_status", "claim_status", "exception_status"),
    50: ("worker_type", "funding_type", "exception_type"),
    100: ("city", "home_city", "service_program", "service_type", "rejection_reason"),
    255: ("client_name", "worker_name", "funder_name"),
}


def calendar_rules() -> list[ValidationRule]:
    """Return the validation rules for the date dimension."""
    ranges = {"day_of_week": "0 AND 6", "quarter": "1 AND 4"}
    return [_not_null_rule(name) for name in DIM_DATE_COLUMNS] + [
        ValidationRule(name, "range", f"{name} NOT BETWEEN {bounds}")
        for name, bounds in ranges.items()
    ]


def load_rules(source: Source) -> list[ValidationRule]:
    """Return the rules a row must pass to be loaded into the warehouse."""
    columns = source.columns
    rules = [
        _not_null_rule(c)
        for c in columns
        if c not in NULLABLE_COLUMNS and c not in FLAG_DEFAULTS
    ]
    if any(fact.source is source for fact in FACTS):
        rules += [
            ValidationRule(c, "non_negative", f"{c} < 0")
            for c in source.columns_of_type("decimal")
        ]
    return rules + [
        ValidationRule(
            name, "allowed_values", f"{name} NOT IN ({', '.join(map(repr, allowed))})"
        )
        for name, allowed in ALLOWED_VALUES.items()
        if name in columns
    ]


def column_rules(source: Source) -> list[ValidationRule]:
    """Return all column rules, including null-flag and max-length checks that don't block a load."""
    length_rules = [
        ValidationRule(name, "max_length", f"char_length({name}) > {max_length}")
        for max_length, names in TEXT_WIDTHS.items()
        for name in names
        if name in source.columns
    ]
    return load_rules(source) + _flag_rules(source) + length_rules


def mark_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[ValidationRule]]:
    """Look up each foreign key in its parent table, which must have one row per key.

    Returns the DataFrame with a marker column per foreign key, and the rules that check them.
    """
    rules = []
    for name, parent_df in parents.items():
        marker = f"_known_{name}"
        df = lookup_join(df, parent_df.withColumn(marker, F.lit(True)), name, [marker])
        rules.append(
            ValidationRule(
                name, "foreign_key", f"{name} IS NOT NULL AND {marker} IS NULL"
            )
        )
    return df, rules


def find_missing_parent_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct ``key`` values missing from the parent table, as column ``id``.

    Uses a single aggregation, so skewed keys add no extra cost.
    """
    all_keys = child_df.selectExpr(f"{key} AS id", "false AS is_stored")
    all_keys = all_keys.unionByName(
        parent_df.selectExpr(f"{key} AS id", "true AS is_stored")
    )
    per_id = all_keys.groupBy("id").agg(F.bool_or("is_stored").alias("is_stored"))
    return per_id.filter("NOT is_stored").select("id")


def count_source_violations(tables: Tables) -> DataFrame:
    """Count the raw rows that violate each column rule, omitting rules with no violations."""
    counts = (
        _count_rule_violations(tables[s], s.name, column_rules(s)) for s in tables
    )
    violations = union_all(counts).filter("violations > 0")
    return violations.selectExpr(
        "source_table", "column_name", "check_name AS rule", "violations"
    )


def count_warehouse_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count uniqueness, foreign key and column rule violations in the nine warehouse tables."""
    rules = {t.name: load_rules(t.source) + _flag_rules(t.source) for t in STAR_TABLES}
    rules[DIM_DATE] = calendar_rules()
    rules[DIM_SERVICE] = [
        _not_null_rule("service_code"),
        _not_null_rule("service_name"),
    ]
    counts = [_count_rule_violations(tables[name], name, rules[name]) for name in rules]

    for table in STAR_TABLES:
        key = table.source.key
        references = [
            (fact.name, key) for fact in FACTS if key in fact.source.foreign_keys
        ]
        counts.append(_count_key_violations(tables, (table.name, key), references))
    derived_keys = {
        (DIM_SERVICE, "service_code"): [(FACT_VISIT.name, "service_type")],
        (DIM_DATE, "date_key"): [(fact.name, "date_key") for fact in FACTS],
        (DIM_DATE, "date_string"): [],
    }
    counts += [
        _count_key_violations(tables, *key_and_refs)
        for key_and_refs in derived_keys.items()
    ]
    return union_all(counts).selectExpr(
        "source_table AS star_table",
        "column_name",
        "check_name AS rule",
        "violations",
        "if(violations > 0, 'FAIL', 'PASS') AS status",
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame],
    key: tuple[str, str],
    references: list[tuple[str, str]],
) -> DataFrame:
    """Count duplicate keys and orphaned references with one aggregation over all key columns."""
    key_columns = list(enumerate([key, *references]))
    all_keys = union_all(
        tables[table].selectExpr(f"{column} AS id", f"{i} AS place")
        for i, (table, column) in key_columns
    )
    per_id = all_keys.filter("id IS NOT NULL").groupBy("id")
    per_id = per_id.agg(
        *(F.expr(f"count_if(place = {i}) AS rows_{i}") for i, _ in key_columns)
    )
    measures = [
        Measure(key[0], "unique", key[1], "coalesce(sum(greatest(rows_0 - 1, 0)), 0)")
    ]
    measures += [
        Measure(
            table,
            "foreign_key",
            column,
            f"coalesce(sum(if(rows_0 = 0, rows_{i}, 0)), 0)",
        )
        for i, (table, column) in key_columns[1:]
    ]
    return evaluate(per_id, measures)


def _count_rule_violations(
    df: DataFrame, table: str, rules: list[ValidationRule]
) -> DataFrame:
    measures = [
        Measure(table, r.name, r.column, f"count_if({r.broken_when})") for r in rules
    ]
    return evaluate(df, measures)


def _flag_rules(source: Source) -> list[ValidationRule]:
    return [_not_null_rule(name) for name in FLAG_DEFAULTS if name in source.columns]


def _not_null_rule(name: str) -> ValidationRule:
    return ValidationRule(name, "not_null", f"{name} IS NULL")

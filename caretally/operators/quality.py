"""Data quality report for raw source tables. Checks report violations and never modify the data.

Value checks share a single pass over each table, and checks on the same id column share a single
aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.terms import over_tolerance_sql
from caretally.functions.text import cast_to_declared_type
from caretally.operators.frames import union_all
from caretally.operators.ids import (
    Tables,
    choose_dedup_key,
    count_rows_by_id,
    build_id_measures,
)
from caretally.operators.measures import Measure, evaluate
from caretally.schema import CLAIMS, EXCEPTIONS, FUNDERS, SOURCES, VISITS, Source


class Check(NamedTuple):
    """A check's status when it finds violations, and a description of what it counts."""

    severity: str
    counts: str


CHECKS = {
    "required_columns": Check("FAIL", "absent required column(s)"),
    "null_check": Check("WARN", "null value(s)"),
    "unique_id": Check("FAIL", "row(s) repeating an id"),
    "date_parsable": Check("WARN", "unreadable date(s)"),
    "value_parsable": Check("WARN", "unreadable value(s)"),
    "field_count": Check("WARN", "line(s) with more or fewer fields than the header"),
    "non_negative": Check("WARN", "negative value(s)"),
    "completed_hours_tolerance": Check(
        "WARN", "completed visit(s) more than 20% over schedule"
    ),
    "foreign_key": Check("FAIL", "unknown id(s)"),
    "duplicates": Check("FAIL", "possible duplicate(s)"),
}

# Columns in which a null triggers a warning. All columns are checked for sources not listed here.
NULL_CHECK_COLUMNS = {
    VISITS: ("visit_id", "client_id", "worker_id", "service_date", "scheduled_hours"),
    CLAIMS: ("claim_id", "visit_id", "client_id", "funder_id", "claim_date"),
    EXCEPTIONS: ("exception_id", "claim_id", "exception_type", "detected_date"),
}


def date_columns_to_check(source: Source) -> list[str]:
    """Return the date columns that must be parsable."""
    return [
        name for name in source.columns_of_type("date") if name not in source.omissible
    ]


def quality_report(
    tables: Tables, checks: Collection[str] = tuple(CHECKS)
) -> DataFrame:
    """Run the named checks (all by default) and return a status and ``detail`` message for each.

    Tables may be typed or hold raw strings. Checks on missing columns are skipped. The null and
    non-negative checks list only columns with violations, or a single PASS for the whole table.
    Only tables read from text are checked for unparsable numbers and flags and for field counts.
    """
    if unknown := set(checks) - set(CHECKS):
        raise ValueError(
            f"Unknown checks {sorted(unknown)}; choose from {list(CHECKS)}"
        )
    result_dfs = []
    for source, df in tables.items():
        if measures := [
            m
            for m in _build_value_measures(source, dict(df.dtypes))
            if m.check in checks
        ]:
            result_dfs.append(evaluate(_with_typed_struct(df, source), measures))
        if "duplicates" in checks and not choose_dedup_key(source, df.columns):
            result_dfs.append(_count_duplicate_rows(df, source))
    for parent in SOURCES:
        if measures := [
            m for m in build_id_measures(tables, parent) if m.check in checks
        ]:
            result_dfs.append(evaluate(count_rows_by_id(tables, parent.key), measures))
    if not result_dfs:
        raise ValueError(f"None of the checks {sorted(checks)} applies to these tables")
    return _with_check_status(union_all(result_dfs))


def quality_summary(report_df: DataFrame) -> DataFrame:
    """Summarize a report as a single row with counts of checks, passes, warnings and failures."""
    return report_df.selectExpr(
        "count(*) AS checks",
        "count_if(status = 'PASS') AS passes",
        "count_if(status = 'WARN') AS warnings",
        "count_if(status = 'FAIL') AS failures",
    )


def _with_typed_struct(df: DataFrame, source: Source) -> DataFrame:
    """Add a ``typed`` struct containing the source columns cast to their declared types."""
    dtypes = dict(df.dtypes)
    typed_cols = (
        cast_to_declared_type(name, dtypes.get(name), dtype)
        for name, dtype in source.columns.items()
    )
    return df.withColumn("typed", F.struct(*typed_cols))


def _count_duplicate_rows(df: DataFrame, source: Source) -> DataFrame:
    row_counts_df = (
        df.drop("row_no").select(F.struct("*").alias("row")).groupBy("row").count()
    )
    duplicates_measure = Measure(
        source.name, "duplicates", None, "coalesce(sum(count - 1), 0)"
    )
    return evaluate(row_counts_df, [duplicates_measure])


def _build_value_measures(source: Source, dtypes: Mapping[str, str]) -> list[Measure]:
    table = source.name
    missing_cols = [name for name in source.required_columns if name not in dtypes]

    def per_column(
        check: str, columns: Collection[str], count_template: str
    ) -> list[Measure]:
        return [
            Measure(table, check, n, count_template.format(n))
            for n in columns
            if n in dtypes
        ]

    def with_table_total(
        check: str, columns: Collection[str], count_template: str
    ) -> list[Measure]:
        column_measures = per_column(check, columns, count_template)
        total_sql = " + ".join(measure.violations for measure in column_measures) or "0"
        return [*column_measures, Measure(table, check, None, total_sql)]

    non_null_cols = NULL_CHECK_COLUMNS.get(source, source.columns)
    date_cols = date_columns_to_check(source)
    unparsable_sql = "count({0}) - count(typed.{0})"
    cols_to_parse = [
        n for n, dtype in source.columns.items() if dtypes.get(n) == "string" != dtype
    ]
    measures = [
        Measure(
            table,
            "required_columns",
            None,
            str(len(missing_cols)),
            repr(", ".join(missing_cols)),
        ),
        *with_table_total("null_check", non_null_cols, "count_if({0} IS NULL)"),
        *per_column("date_parsable", date_cols, unparsable_sql),
        *per_column(
            "value_parsable",
            [n for n in cols_to_parse if n not in date_cols],
            unparsable_sql,
        ),
    ]
    if "surplus_fields" in dtypes:
        measures.append(
            Measure(table, "field_count", None, "count_if(surplus_fields != 0)")
        )
    if source is not FUNDERS:
        decimal_cols = source.columns_of_type("decimal")
        measures += with_table_total(
            "non_negative", decimal_cols, "count_if(typed.{0} < 0)"
        )
    if source is VISITS:
        over_tolerance_count = f"count_if({over_tolerance_sql('typed.')})"
        measures += per_column(
            "completed_hours_tolerance", ["completed_hours"], over_tolerance_count
        )
    return measures


def _with_check_status(results_df: DataFrame) -> DataFrame:
    has_violations = F.col("violations") > 0
    is_table_level = F.isnull("column_name")
    has_table_total = F.col("check_name").isin("null_check", "non_negative")
    should_report = ~has_table_total | F.when(
        is_table_level, ~has_violations
    ).otherwise(has_violations)
    detail = F.concat_ws(
        " ",
        F.when(has_violations, F.col("violations").cast("string")).otherwise("No"),
        _lookup_check_attribute("counts"),
        F.lit("in"),
        F.concat_ws(".", "source_table", "column_name"),
        F.when(has_violations, F.concat(F.lit("("), "note", F.lit(")"))),
    )
    return results_df.filter(should_report).select(
        "source_table",
        "check_name",
        "column_name",
        F.when(has_violations, _lookup_check_attribute("severity"))
        .otherwise("PASS")
        .alias("status"),
        "violations",
        detail.alias("detail"),
    )


def _lookup_check_attribute(attribute: str) -> Column:
    cases = (
        f"WHEN '{name}' THEN '{getattr(check, attribute)}'"
        for name, check in CHECKS.items()
    )
    return F.expr(f"CASE check_name {' '.join(cases)} END")

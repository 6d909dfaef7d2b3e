"""Count violations of multiple data quality checks in a single pass over a table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    """Definition of one report row. ``violations`` and ``note`` are SQL aggregates or constants."""

    table: str
    check: str
    column: str | None
    violations: str
    note: str = "NULL"


def evaluate(df: DataFrame, measures: list[Measure]) -> DataFrame:
    """Evaluate all measures in a single aggregation and return one row per measure."""
    struct_exprs = (
        f"struct('{m.table}' AS source_table, '{m.check}' AS check_name,"
        f" string({repr(m.column) if m.column else 'NULL'}) AS column_name,"
        f" bigint({m.violations}) AS violations, string({m.note}) AS note)"
        for m in measures
    )
    aggregated_df = df.agg(F.expr(f"array({', '.join(struct_exprs)}) AS measured"))
    return aggregated_df.select(F.inline("measured"))

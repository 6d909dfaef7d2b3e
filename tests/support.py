"""Test helpers for building small source tables and comparing results with reference SQL.

All names, IDs and amounts in the tests are synthetic.
"""

from __future__ import annotations

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from caretally.plain_sql import load_sql, list_sql_queries
from caretally.schema import SOURCES, Source

SQL_STATEMENTS = {name: load_sql(name) for name in list_sql_queries()}

FIRST_CHANGE_TIME = datetime(2025, 1, 16, tzinfo=timezone.utc)

# Defaults for columns that a test row does not specify.
DEFAULT_VALUES = {
    "client_id": "C1",
    "client_name": "Client",
    "city": "Torvalwick",
    "service_program": "Respite",
    "intake_date": "2023-01-01",
    "active_flag": True,
    "worker_id": "W1",
    "worker_name": "Worker",
    "worker_type": "Care Aide",
    "home_city": "Torvalwick",
    "weekly_capacity_hours": 40,
    "hire_date": "2022-01-01",
    "funder_id": "F1",
    "funder_name": "Funder",
    "funding_type": "Federal",
    "claim_limit": 1000,
    "documentation_sla_days": 7,
    "allocation_id": "A1",
    "allocation_start_date": "2024-01-01",
    "allocation_end_date": "2025-12-31",
    "allocated_amount": 1000,
    "approved_hours": 100,
    "visit_id": "V1",
    "service_date": "2024-03-04",
    "service_type": "Wound Dressing",
    "scheduled_hours": 2,
    "completed_hours": 2,
    "hourly_rate": 50,
    "visit_status": "Completed",
    "documentation_submitted_date": "2024-03-05",
    "documentation_delay_days": 0,
    "claim_id": "K1",
    "claim_date": "2024-03-06",
    "claim_amount": 100,
    "claim_status": "Approved",
    "rejection_reason": None,
    "submitted_late_flag": False,
    "duplicate_candidate_flag": False,
    "exception_id": "X1",
    "exception_type": "Short Payment",
    "detected_date": "2024-04-01",
    "resolved_date": None,
    "exception_status": "Open",
    "exception_amount": 10,
    "priority": "Low",
}

_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "source_table": "string",
    "line_no": "bigint",
    "line_text": "string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_export_table(source: Source, rows: list[dict]) -> pa.Table:
    """Build an export table in row order, generating a key (e.g. V3) for rows that omit one."""
    key_template = DEFAULT_VALUES[source.key][0] + "{}"
    records = [
        {**DEFAULT_VALUES, "row_no": n, source.key: key_template.format(n), **row}
        for n, row in enumerate(rows, 1)
    ]
    return _to_arrow_table({"row_no": "bigint", **source.columns}, records)


def make_feed_table(source: Source, rows: list[dict]) -> pa.Table:
    """Build a change feed table in arrival order. Timestamps default to one hour apart."""
    numbered_rows = [
        {**DEFAULT_VALUES, "change_no": n, **row} for n, row in enumerate(rows, 1)
    ]
    timestamped_rows = [
        {"changed_at": FIRST_CHANGE_TIME + timedelta(hours=r["change_no"]), **r}
        for r in numbered_rows
    ]
    return _to_arrow_table(
        {"change_no": "bigint", "changed_at": "timestamp", **source.columns},
        timestamped_rows,
    )


def make_lines_table(files: dict[str, list[str | None]]) -> pa.Table:
    """Build a raw lines table from files named ``office/source.csv``. None marks a missing line."""
    lines = [
        {
            "file_name": name,
            "source_table": Path(name).stem,
            "line_no": n,
            "line_text": text,
        }
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
        if text is not None
    ]
    return _to_arrow_table(
        _LINE_COLUMNS, [{**line, "line_id": n} for n, line in enumerate(lines, 1)]
    )


def make_export_df(spark, source: Source, *rows: dict) -> DataFrame:
    """Build an export table as a Spark DataFrame."""
    return spark.createDataFrame(make_export_table(source, list(rows)))


def write_sources(folder: Path, files: dict | None = None, **tables: list[dict]) -> str:
    """Write all source tables and change feeds to ``folder``, leaving unspecified ones empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        table = make_export_table(source, tables.pop(source.name, []))
        pq.write_table(table, folder / f"{source.name}.parquet", row_group_size=500)
        if source.feed:
            write_feed_file(folder, source, tables.pop(source.feed, []))
    pq.write_table(make_lines_table(files or {}), folder / "export_lines.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_feed_file(folder: Path | str, source: Source, changes: list[dict]) -> Path:
    """Append a Parquet file to the source's change feed and return its path."""
    feed_dir = Path(folder) / f"{source.feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    path = feed_dir / f"{len(list(feed_dir.iterdir())):04d}.parquet"
    pq.write_table(make_feed_table(source, changes), path)
    return path


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of scalars for one column, or of tuples for multiple columns."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        (row[0] if len(row) == 1 else tuple(row) for row in rows), key=_sort_key
    )


def collect_as_dict(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    by_key = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def run_sql(statement: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(statement).arrow())


def assert_matches_sql(
    result_df: DataFrame, query_name: str, folder: Path | str
) -> None:
    """Assert that a query's schema and rows match those of its reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(SQL_STATEMENTS[query_name], folder)
    assert actual.column_names == expected.column_names
    assert _get_type_names(actual) == _get_type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC from the Mann-Whitney U statistic, counting ties as 0.5."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def simulate_executor_loss(spark) -> None:
    """Simulate losing all executors by dropping every shuffle output and cached block."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.table(
        {
            name: _to_arrow_array([row[name] for row in rows], dtype)
            for name, dtype in schema.items()
        }
    )


def _to_arrow_array(items: list, dtype: str) -> pa.Array:
    if dtype == "date":
        return pa.array(
            [item and date.fromisoformat(str(item)) for item in items], pa.date32()
        )
    if dtype.startswith("decimal"):
        precision_and_scale = map(
            int, dtype.removeprefix("decimal").strip("()").split(",")
        )
        decimals = [None if item is None else Decimal(str(item)) for item in items]
        return pa.array(decimals, pa.decimal128(*precision_and_scale))
    return pa.array(items, _ARROW_TYPES[dtype])


def _get_type_names(table: pa.Table) -> list[str]:
    names = (
        f"{t.value_type}[]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    )
    return [re.sub(r", tz=[^\]]*", "", name) for name in names]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: _sort_key(tuple(v for v in row if type(v) is not float))
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return [_sort_key(item) for item in value]
    return (value is not None, type(value).__name__, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted

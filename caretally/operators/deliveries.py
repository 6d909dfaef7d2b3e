"""Validate and parse the CSV files delivered by offices, each of which has its own header.

All operators take one row per line, so a very large file is distributed across many tasks.
Line 1 of a file is its header, and each record occupies a single line.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.numbers import zero_if_null, total
from caretally.functions.text import parse_value, split_fields, unquote
from caretally.operators.frames import create_literal_df, union_all
from caretally.operators.ids import DUPLICATE_KEYS
from caretally.operators.joins import lookup_join
from caretally.operators.quality import date_columns_to_check
from caretally.operators.versions import latest
from caretally.schema import SOURCES, Source

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

_IS_DATA_LINE = "line_no != 1 AND line_text != ''"
_SOURCE_NAMES = [source.name for source in SOURCES]


def check_file_arrivals(lines: DataFrame) -> DataFrame:
    """Return the arrival status, file count and row count for each of the seven sources."""
    expected_sources = create_literal_df(
        lines.sparkSession,
        ({"source_table": n} for n in _SOURCE_NAMES),
        "source_table string",
    )
    file_row_counts = (
        lines.filter(F.col("source_table").isin(_SOURCE_NAMES))
        .groupBy("source_table", "file_name")
        .agg(F.count_if(F.expr(_IS_DATA_LINE)).alias("data_rows"))
    )
    has_files = F.col("files") > 0
    global_window = Window.partitionBy()
    return (
        union_all([file_row_counts, expected_sources])
        .groupBy("source_table")
        .agg(
            F.count("file_name").alias("files"),
            total("data_rows", "bigint").alias("data_rows"),
        )
        .select(
            "source_table",
            F.when(has_files, "loaded").otherwise("missing").alias("status"),
            "files",
            "data_rows",
            F.bool_and(has_files).over(global_window).alias("all_loaded"),
        )
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report the required columns missing from each file header of a known source."""
    required_by_source = F.create_map(
        *(F.lit(part) for s in SOURCES for part in (s.name, sorted(s.required_columns)))
    )
    has_missing_columns = F.size("missing") > 0
    return (
        _parse_headers(lines.filter(F.col("source_table").isin(_SOURCE_NAMES)))
        .withColumn(
            "missing",
            F.array_except(required_by_source[F.col("source_table")], "names"),
        )
        .select(
            "file_name",
            "source_table",
            F.when(has_missing_columns, "FAIL").otherwise("PASS").alias("status"),
            F.size("missing").alias("missing_count"),
            F.when(has_missing_columns, F.array_join("missing", ",")).alias(
                "missing_columns"
            ),
        )
    )


def check_dates(lines: DataFrame) -> DataFrame:
    """Count populated and unparseable dates in well-formed lines, per source and column."""
    date_columns = [
        name for source in SOURCES for name in date_columns_to_check(source)
    ]
    date_layouts = (
        _get_file_layouts(lines, date_columns)
        .select("*", F.posexplode("places").alias("index", "place"))
        .filter("place >= 0")
        .withColumn("column_name", F.get(F.lit(date_columns), "index"))
    )
    layout_columns = ["source_table", "column_name", "width", "place"]
    data_lines = lines.filter(_IS_DATA_LINE).select("file_name", "line_text")
    fields = split_fields(F.col("line_text"))
    date_field = F.when(F.size("fields") == F.col("width"), F.get("fields", "place"))
    counts_by_file = (
        lookup_join(data_lines, date_layouts, "file_name", layout_columns, how="inner")
        .withColumn("fields", fields)
        .withColumn("text", unquote(date_field))
        .groupBy("source_table", "column_name", "file_name")
        .agg(
            F.count("text").alias("filled"),
            (F.count("text") - F.count(parse_value(F.col("text"), "date"))).alias(
                "unreadable"
            ),
        )
    )
    return (
        union_all([counts_by_file, date_layouts.select("source_table", "column_name")])
        .groupBy("source_table", "column_name")
        .agg(
            total("filled", "bigint").alias("filled_values"),
            total("unreadable", "bigint").alias("unreadable_values"),
            F.count_if(zero_if_null("unreadable") > 0).alias("affected_files"),
        )
        .withColumn(
            "status", F.when(F.col("affected_files") > 0, "WARN").otherwise("PASS")
        )
    )


def parse_source_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse each data line of a source's files into typed columns and an ``outcome``.

    ``missing_columns``: the file has no header, or the header lacks a required column.
    ``malformed``: the line has more or fewer fields than the header.
    ``bad_value``: a field can't be parsed; it is set to null and the others are kept.
    ``ok``: none of the above.

    The first two outcomes leave all fields null. Raw text is kept only for lines not marked ``ok``.
    """
    lines = lines.filter(F.col("source_table") == source.name)
    outcome = (
        F.when(F.col("lacks_column"), "missing_columns")
        .when(F.col("is_refused"), "malformed")
        .when(F.size("unreadable") > 0, "bad_value")
        .otherwise("ok")
    )
    parsed = parse_lines(
        lines, source.columns, source.required_columns, fill_short=False
    )
    return parsed.select(*LINE_COLUMNS, outcome.alias("outcome"), *source.columns)


def parse_lines(
    lines: DataFrame,
    columns: Mapping[str, str],
    required: Collection[str],
    fill_short: bool = True,
) -> DataFrame:
    """Parse each data line into typed ``columns`` and their ``<column>_text`` string values.

    A line is rejected (``is_refused``) if its file's header is absent or missing a ``required``
    column (``lacks_column``), or if it has more fields than the header (``surplus_fields``); its
    columns are then null. Short lines are null-padded with ``fill_short`` and rejected without it.
    ``unreadable`` lists the ``column_name`` and ``text`` of fields that failed to parse.
    ``line_text`` is kept only for lines with one of these errors.
    """
    field_index = {name: F.col("places")[index] for index, name in enumerate(columns)}
    missing_required = F.isnull("places")
    for name in required:
        missing_required |= field_index[name] < 0
    extra_fields = F.col("surplus_fields")
    is_rejected = F.col("lacks_column") | (
        extra_fields > 0 if fill_short else extra_fields != 0
    )
    parse_errors_sql = ", ".join(
        f"if({n} IS NULL AND {n}_text IS NOT NULL,"
        f" named_struct('column_name', '{n}', 'text', {n}_text), null)"
        for n in columns
    )
    has_error = F.col("is_refused") | (extra_fields != 0) | (F.size("unreadable") > 0)
    layouts = _get_file_layouts(lines, list(columns))
    return (
        lookup_join(
            lines.filter(_IS_DATA_LINE), layouts, "file_name", ["width", "places"]
        )
        .withColumns(
            {
                "fields": split_fields(F.col("line_text")),
                "lacks_column": missing_required,
            }
        )
        .withColumn("surplus_fields", F.size("fields") - F.col("width"))
        .withColumn("is_refused", is_rejected)
        .withColumn("fields", F.when(~F.col("is_refused"), F.col("fields")))
        .withColumns(
            {
                f"{name}_text": unquote(F.get("fields", field_index[name]))
                for name in columns
            }
        )
        .withColumns(
            {
                name: parse_value(F.col(f"{name}_text"), dtype)
                for name, dtype in columns.items()
            }
        )
        .withColumn("unreadable", F.expr(f"array_compact(array({parse_errors_sql}))"))
        .withColumn("line_text", F.when(has_error, F.col("line_text")))
        .drop("fields", "width", "places")
    )


def columns_in_headers(lines: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that appear in at least one header."""
    header_names = _parse_headers(lines).select(F.explode("names").alias("name"))
    found = {
        name
        for (name,) in header_names.filter(F.col("name").isin(columns))
        .distinct()
        .collect()
    }
    return [name for name in columns if name in found]


def check_duplicates(lines: DataFrame) -> DataFrame:
    """Count duplicate records in each file that has a header.

    Records are compared on the first of ``DUPLICATE_KEYS`` that the header has, or on all fields
    if it has none. Lines with more fields than the header are excluded, and the missing fields of
    short lines are treated as empty.
    """
    headers = _parse_headers(lines).withColumn("earliness", F.bitwise_not("line_id"))
    headers = latest(headers, "file_name", order="earliness")
    available_keys = F.filter(
        F.lit(list(DUPLICATE_KEYS)), lambda key: F.array_position("names", key) > 0
    )
    headers = headers.withColumn("checked_column", F.get(available_keys, 0)).selectExpr(
        "file_name",
        "source_table",
        "checked_column",
        "size(names) AS width",
        "int(array_position(names, checked_column)) - 1 AS place",
    )
    key_indices = F.expr("if(place IS NULL, sequence(0, width - 1), array(place))")
    dedup_key = F.transform(key_indices, lambda index: unquote(F.get("fields", index)))
    key_counts = (
        lookup_join(
            lines.filter(_IS_DATA_LINE),
            headers,
            "file_name",
            ["width", "place"],
            how="inner",
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .filter("size(fields) <= width")
        .groupBy("file_name", dedup_key.alias("compared"))
        .agg(F.count("*").alias("copies"))
    )
    return (
        union_all([headers, key_counts.drop("compared")])
        .groupBy("file_name")
        .agg(
            F.max("source_table").alias("source_table"),
            F.max("checked_column").alias("checked_column"),
            total("copies", "bigint").alias("data_rows"),
            total(F.col("copies") - 1, "bigint").alias("duplicate_rows"),
        )
        .withColumn(
            "status", F.when(F.col("duplicate_rows") > 0, "FAIL").otherwise("PASS")
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    column_names = F.transform(split_fields(F.col("line_text")), unquote)
    return lines.filter("line_no = 1").withColumn("names", column_names)


def _get_file_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's field count and the index of each of the ``columns`` (-1 if absent)."""
    indices_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in columns
    )
    layouts = _parse_headers(lines).selectExpr(
        "line_id",
        "file_name",
        "source_table",
        "size(names) AS width",
        f"array({indices_sql}) AS places",
    )
    return latest(layouts, "file_name", order="line_id")

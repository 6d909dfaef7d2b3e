"""Ingestion of CSV files delivered by branch offices."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.rules import violates_any_rule
from caretally.operators import cleaning, deliveries
from caretally.operators.frames import count_rows_by_frame, union_all
from caretally.plans.warehouse import compute_control_totals
from caretally.schema import CLAIMS, SOURCES, STAR_TABLES, VISITS, Source
from caretally.scratch import checkpointed, written_for_now
from caretally.session import run_in_parallel
from caretally.sources import warehouse
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

_HAS_FIELDS_FILTER = "outcome IN ('ok', 'bad_value')"


def source_file_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report file arrival status for the seven sources, and log a warning if any are missing."""
    status = checkpointed(
        deliveries.check_file_arrivals(Sources(spark, source_dir).delivered_lines())
    )
    if missing := sorted(
        row.source_table for row in status.filter("status = 'missing'").collect()
    ):
        log.warning("No files have arrived for: %s", ", ".join(missing))
    return status


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each delivered file's header for its source's required columns."""
    return deliveries.check_headers(Sources(spark, source_dir).delivered_lines())


def check_date_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count unparseable dates in the delivered files."""
    return deliveries.check_dates(Sources(spark, source_dir).delivered_lines())


def check_file_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each delivered file for duplicates by first id column, falling back to full rows."""
    return deliveries.check_duplicates(Sources(spark, source_dir).delivered_lines())


def load_office_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all office files into the warehouse, and return reconciliation counts per source.

    An empty warehouse is first bootstrapped from the export. Malformed lines or files do not fail
    the run. The ``<source>_office_*`` tables hold the ``valid`` and ``rejected`` rows, ``refused``
    lines, ``unreadable`` values, and a ``quarantine`` of valid rows rejected by the warehouse.
    Refused, rejected and short lines retain their raw text, file name and line number.
    """
    sources = Sources(spark, source_dir)
    store = TableStore(spark, output_dir)
    if not all(warehouse.has_export(store.snapshot(), table) for table in STAR_TABLES):
        warehouse.load_star(store, sources.all_raw())
    lines = sources.delivered_lines()
    with store.transaction() as outputs:
        run_in_parallel(
            spark,
            (
                partial(_validate_and_route_lines, outputs, lines, source)
                for source in SOURCES
            ),
        )

    def read_table(source: Source, kind: str) -> DataFrame:
        return outputs.read(f"{source.name}_office_{kind}")

    def count_rows(count_col: str, *kinds: str, where: str = "true") -> DataFrame:
        dfs = {
            s.name: union_all(read_table(s, kind) for kind in kinds).filter(where)
            for s in SOURCES
        }
        return count_rows_by_frame(dfs, "source_table", count_col)

    context = warehouse.LoadContext(quarantine="office_quarantine")
    warehouse.load_star(
        store, {source: read_table(source, "valid") for source in SOURCES}, load=context
    )
    metrics = union_all(
        [
            count_rows("refused_lines", "refused"),
            count_rows("rejected_rows", "rejected"),
            count_rows("valid_rows", "valid"),
            count_rows("short_lines", "valid", "rejected", where="is_short"),
            count_rows("unreadable_values", "unreadable"),
            compute_control_totals(store.snapshot(), context),
        ]
    )
    return metrics.groupBy("source_table").agg(
        *(F.max(c).alias(c) for c in metrics.columns[1:])
    )


def _validate_and_route_lines(
    outputs: Transaction, lines: DataFrame, source: Source
) -> None:
    lines = lines.filter(F.col("source_table") == source.name)
    lines = lines.withColumn("whole_text", F.col("line_text"))
    parsed = deliveries.parse_lines(lines, source.columns, source.required_columns)
    is_rejected = violates_any_rule(cleaning.validity_rules(source))
    parsed = parsed.select(
        F.col("line_id").alias("row_no"),
        *source.columns,
        "file_name",
        "line_no",
        F.when(is_rejected, F.col("whole_text"))
        .otherwise(F.col("line_text"))
        .alias("line_text"),
        F.expr("surplus_fields < 0 AS is_short"),
        "is_refused",
        "unreadable",
    )
    with written_for_now(parsed, outputs.spark) as parsed:
        rows = parsed.filter("NOT is_refused").drop("is_refused", "unreadable")
        tables = {
            "valid": cleaning.valid_rows(rows, source),
            "rejected": cleaning.rejected_rows(rows, source),
            "refused": parsed.filter("is_refused").select(
                "file_name", "line_no", "line_text"
            ),
            "unreadable": parsed.select("file_name", "line_no", F.inline("unreadable")),
        }
        outputs.replace_all(
            {f"{source.name}_office_{kind}": df for kind, df in tables.items()}
        )


def read_visit_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered visit files into a typed table, recording bad lines separately."""
    return read_delivered_files(
        Sources(spark, source_dir), VISITS, TableStore(spark, output_dir)
    )


def read_claim_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered claim files into a typed table, recording bad lines separately."""
    return read_delivered_files(
        Sources(spark, source_dir), CLAIMS, TableStore(spark, output_dir)
    )


def read_delivered_files(
    sources: Sources, source: Source, store: TableStore
) -> DataFrame:
    """Parse a source's delivered files, and return every data line with its parse outcome.

    Well-formed lines are written as typed rows to ``<source>_delivered``. The file name, line
    number and raw text of each line with an error are written to ``<source>_faulty_lines`` for
    follow-up with the office.
    """
    lines = checkpointed(
        deliveries.parse_source_lines(sources.delivered_lines(), source)
    )
    typed_table = f"{source.name}_delivered"
    error_table = f"{source.name}_faulty_lines"
    with store.transaction() as outputs:
        outputs.replace_all(
            {
                typed_table: lines.filter(_HAS_FIELDS_FILTER).drop(
                    "line_no", "line_text"
                ),
                error_table: lines.filter("outcome != 'ok'").drop(*source.columns),
            }
        )
    unparsed = (
        outputs.read(error_table)
        .filter(f"NOT {_HAS_FIELDS_FILTER}")
        .drop("line_no", "line_text")
    )
    return union_all([outputs.read(typed_table), unparsed])

"""Data quality checks on the raw sources. Nothing is loaded into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators import constraints, ids, quality, versions, visits
from caretally.operators.frames import count_rows_by_frame
from caretally.schema import ALLOCATIONS, SOURCES, VISITS
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every check on the seven raw sources, and write the findings as CSV."""
    with TableStore(spark, output_dir).transaction() as outputs:
        report = write_quality_report(outputs, Sources(spark, source_dir))
    return report.drop("detail")


def write_quality_report(outputs: Transaction, sources: Sources) -> DataFrame:
    """Write the ``quality_report`` table, log its totals, and return the written table."""
    findings = quality.quality_report(sources.all_as_stored()).hint("rebalance")
    report = outputs.replace("quality_report", findings, "csv")
    log.info(
        "%d checks: %d PASS, %d WARN, %d FAIL", *quality.quality_summary(report).first()
    )
    return report


def source_table_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the availability, location and row count of each of the seven source tables."""
    return get_table_status(Sources(spark, source_dir)).drop("path")


def get_table_status(sources: Sources) -> DataFrame:
    """Return each source's status, row count, relative path (``source``) and full ``path``."""
    path_cases = (
        (F.col("source_table") == s.name, sources.location(s)) for s in SOURCES
    )
    path = F.coalesce(*(F.when(*path_case) for path_case in path_cases)).cast("string")
    present = {
        source.name: sources.raw(source)
        for source in SOURCES
        if sources.location(source)
    }
    tables = {s.name: present.get(s.name, sources.spark.range(0)) for s in SOURCES}
    status = F.when(F.col("source_table").isin(list(present)), "loaded").otherwise(
        "missing"
    )
    return count_rows_by_frame(tables, "source_table", "data_rows").select(
        "source_table",
        status.alias("status"),
        "data_rows",
        F.lit(len(present) == len(SOURCES)).alias("all_loaded"),
        F.substr(path, F.lit(len(sources.folder.path("")) + 1)).alias("source"),
        path.alias("path"),
    )


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the checks that pass, warn and fail, without writing a report."""
    tables = Sources(spark, source_dir).all_as_stored()
    return quality.quality_summary(quality.quality_report(tables))


def check_source_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run only the checks that need no shuffle: columns, nulls, dates, negatives and hours."""
    checks = set(quality.CHECKS) - {"unique_id", "duplicates", "foreign_key"}
    return quality.quality_report(
        Sources(spark, source_dir).all_as_stored(), checks
    ).drop("detail")


def check_repeated_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return ids.find_duplicate_ids(Sources(spark, source_dir).all_raw())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity of the eight foreign keys, with sample orphan keys."""
    return ids.summarize_orphan_keys(Sources(spark, source_dir).all_raw())


def check_warehouse_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw values that violate the warehouse's null, range, value and length constraints."""
    return constraints.count_source_violations(Sources(spark, source_dir).all_raw())


def visits_over_hours_tolerance(spark: SparkSession, source_dir: str) -> DataFrame:
    """List raw completed visits that exceeded their scheduled hours by more than 20%."""
    return visits.over_tolerance(Sources(spark, source_dir).raw(VISITS))


def allocations_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate raw allocations by id, keeping the first row and counting the rows dropped."""
    return versions.deduplicate_keep_first(
        Sources(spark, source_dir).raw(ALLOCATIONS), ALLOCATIONS.key
    )

"""Jobs that split sources into valid and rejected rows and export data for downstream tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators import cleaning, visits
from caretally.operators.frames import count_rows_by_frame
from caretally.schema import CLAIMS, SOURCES, VISITS, Source
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore, Transaction


def clean_and_split_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each source's valid and rejected rows, and return the loading summary."""
    with TableStore(spark, output_dir).transaction() as outputs:
        return write_processed(outputs, Sources(spark, source_dir), file_format)


def write_processed(
    outputs: Transaction, sources: Sources, file_format: str
) -> DataFrame:
    """Write ``<source>``, ``<source>_rejected`` (if non-empty) and ``loading_summary``.

    Summary counts are computed from the written files. Both valid and rejected CSV rows retain
    ``line_text`` if the line has an unparseable value or the wrong number of fields.
    """

    def write_rejected(name: str, df: DataFrame) -> None:
        if df.isEmpty():
            outputs.drop(name)
        else:
            outputs.replace(name, df, file_format)

    sources.require()
    write_tasks = []
    for source in SOURCES:
        raw = sources.raw_with_text(source)
        valid = cleaning.valid_rows(raw, source)
        rejected = cleaning.rejected_rows(raw, source)
        write_tasks.append(partial(outputs.replace, source.name, valid, file_format))
        write_tasks.append(
            partial(write_rejected, get_rejected_table_name(source), rejected)
        )
    run_in_parallel(outputs.spark, write_tasks)

    names = [
        name
        for source in SOURCES
        for name in (source.name, get_rejected_table_name(source))
    ]
    counts = count_rows_by_frame(
        {n: outputs.read(n) for n in names if n in outputs}, "output_name", "rows"
    )
    is_rejected_table = F.col("output_name").isin(
        [get_rejected_table_name(source) for source in SOURCES]
    )
    summary = counts.select(
        "output_name",
        F.when(~is_rejected_table, F.col("rows")).alias("valid_rows"),
        F.when(is_rejected_table, F.col("rows")).alias("rejected_rows"),
    )
    return outputs.replace("loading_summary", summary, "csv")


def get_rejected_table_name(source: Source) -> str:
    """Return the table name for a source's rejected rows."""
    return f"{source.name}_rejected"


def rejected_rows_with_reasons(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected row with all its rule violations, and return the audit trail."""
    sources = Sources(spark, source_dir)
    sources.require()
    raw = {source: sources.raw_with_text(source) for source in SOURCES}
    with TableStore(spark, output_dir).transaction() as outputs:
        outputs.replace_all(
            {
                get_rejected_table_name(s): cleaning.rejected_rows(raw[s], s)
                for s in SOURCES
            }
        )
    return cleaning.build_rejection_log(
        {s: outputs.read(get_rejected_table_name(s)) for s in SOURCES}
    )


def processed_claims_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid claims as CSV and read them back."""
    with TableStore(spark, output_dir).transaction() as outputs:
        return outputs.replace(
            CLAIMS.name, Sources(spark, source_dir).valid(CLAIMS), "csv"
        )


def visit_detail_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    service_type: str | None = "Wound Dressing",
) -> DataFrame:
    """Export all valid visits partitioned by service type, and read back the requested type."""
    detail = visits.visit_detail(Sources(spark, source_dir).valid(VISITS))
    with TableStore(spark, output_dir).transaction() as outputs:
        exported = outputs.replace(
            "visit_detail",
            detail.withColumn(
                "service_key", _service_partition_key(F.col("service_type"))
            ),
            subfolders="service_key",
        )
    target_type = F.lit(service_type).cast("string")
    partition = exported.filter(
        F.col("service_key") == _service_partition_key(target_type)
    )
    return partition.filter(F.col("service_type").eqNullSafe(target_type)).drop(
        "service_key"
    )


def _service_partition_key(service_type: Column) -> Column:
    """Hash to a path-safe partition key, as types may be blank, too long or differ only in case."""
    return F.coalesce(F.md5(service_type), F.lit("none"))

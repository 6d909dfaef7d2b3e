"""End-to-end batch job from raw sources to a quality report, processed files and the warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.numbers import total
from caretally.operators.frames import count_rows_by_frame, union_all
from caretally.plans.processing import write_processed
from caretally.plans.quality import write_quality_report
from caretally.plans.warehouse import count_stored_rows
from caretally.schema import REPORT_YEAR, SOURCES
from caretally.scratch import new_scratch_path
from caretally.session import run_in_parallel
from caretally.sources.exports import Sources
from caretally.sources.store import TableStore
from caretally.sources.warehouse import LoadContext, load_star


class WarehouseLoadError(RuntimeError):
    """The warehouse load failed after the quality report and processed files were committed."""


def batch_load_end_to_end(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    file_format: str = "parquet",
    exported_on: date | None = None,
) -> DataFrame:
    """Validate, clean and load all sources, and return per-source counts for each step.

    Output is written to ``processed`` and ``warehouse`` under ``output_dir``. A missing source
    fails the run before any write; data quality findings are non-blocking. The export overwrites
    a change feed update only if that update was made on or before ``exported_on``.
    """
    sources = Sources(spark, source_dir)
    raw = sources.all_raw()
    root = output_dir or new_scratch_path(spark)

    with TableStore(spark, f"{root}/processed").transaction() as outputs:
        report, summary = run_in_parallel(
            spark,
            [
                partial(write_quality_report, outputs, sources),
                partial(write_processed, outputs, sources, file_format),
            ],
        )

    try:
        store = TableStore(spark, f"{root}/warehouse")
        exports = {source: outputs.read(source.name) for source in SOURCES}
        load_star(store, exports, year, LoadContext(exported_on))
    except Exception as error:
        message = f"The warehouse load failed. The processed files are kept in {root}/processed."
        raise WarehouseLoadError(message) from error

    count_cols = ["raw_rows", "valid_rows", "rejected_rows", "loaded_rows"]
    step_results = [
        count_rows_by_frame(
            {source.name: raw[source] for source in SOURCES}, "source_table", "raw_rows"
        ),
        summary.withColumn(
            "source_table", F.regexp_replace("output_name", "_rejected$", "")
        ),
        count_stored_rows(store.snapshot(), "loaded_rows"),
        report,
    ]
    return (
        union_all(step_results)
        .groupBy("source_table")
        .agg(
            *(total(name, "bigint").alias(name) for name in count_cols),
            F.count_if(F.col("status") == "WARN").alias("warnings"),
            F.count_if(F.col("status") == "FAIL").alias("failures"),
        )
    )

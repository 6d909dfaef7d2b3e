"""Streaming validation of visit change events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.dates import to_utc_date
from caretally.functions.terms import over_tolerance_sql
from caretally.operators.cleaning import rejected_rows, valid_rows
from caretally.operators.frames import union_all
from caretally.schema import VISITS
from caretally.session import run_in_parallel
from caretally.sources.store import TableStore, Transaction
from caretally.streaming.feeds import Pace, follow, read_feed, record_once

ACCEPTED_TABLE = "accepted_visit_changes"
REJECTED_TABLE = "rejected_visit_changes"


def stream_visit_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Route each visit change exactly once to the accepted or rejected table; return daily counts."""
    store = TableStore(spark, output_dir)
    changes = read_feed(spark, source_dir, VISITS, pace)
    with store.transaction() as outputs:
        outputs.create(ACCEPTED_TABLE, dict(changes.dtypes))
        outputs.create(REJECTED_TABLE, dict(changes.dtypes, reasons="string"))
    follow(changes, store, "visit_validation", _validate, pace)

    outputs = store.snapshot()
    is_accepted = F.isnull("reasons")
    return (
        union_all([outputs.read(ACCEPTED_TABLE), outputs.read(REJECTED_TABLE)])
        .groupBy(to_utc_date("changed_at").alias("change_date"))
        .agg(
            F.count_if(is_accepted).alias("accepted_changes"),
            F.count_if(~is_accepted).alias("rejected_changes"),
            F.count_if(is_accepted & F.expr(over_tolerance_sql())).alias(
                "over_tolerance"
            ),
        )
    )


def _validate(outputs: Transaction, changes: DataFrame) -> None:
    run_in_parallel(
        outputs.spark,
        [
            partial(record_once, outputs, ACCEPTED_TABLE, valid_rows(changes, VISITS)),
            partial(
                record_once, outputs, REJECTED_TABLE, rejected_rows(changes, VISITS)
            ),
        ],
    )

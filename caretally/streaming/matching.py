"""Join the claim stream to the visit stream.

A stream-stream join without a watermark would keep both feeds in its state store indefinitely, and
process each skewed visit key in a single task. Both histories are stored as Parquet tables instead.
Each micro-batch skips files that are too old to match, and skewed keys are salted across tasks.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.terms import is_completed
from caretally.operators.cleaning import valid_rows
from caretally.operators.frames import union_all
from caretally.operators.joins import lookup_join, filter_by_batch_keys
from caretally.schema import CLAIMS, VISITS, Source
from caretally.session import run_in_parallel
from caretally.sources.store import TableStore, Transaction
from caretally.streaming.feeds import Pace, follow, read_feed, record_once

MATCHES = "claim_visit_matches"
VISIT_HISTORY = "completed_visit_changes"
CLAIM_HISTORY = "valid_claim_changes"

# A claim change matches a visit change made up to 30 days before it.
MATCH_WINDOW_MICROS = timedelta(days=30) // timedelta(microseconds=1)

# Salt a visit's join key if its changes produce more pairs than this within one period.
PAIRS_PER_TASK = 1_000_000

MATCH_COLUMNS = {
    "visit_change_no": "bigint",
    "claim_change_no": "bigint",
    "visit_id": "string",
    "claim_id": "string",
    "claim_amount": CLAIMS.columns["claim_amount"],
    "days_to_claim": "int",
}

# Store epoch microseconds, because Spark's default timestamp encoding has no Parquet statistics.
_CHANGE_COLUMNS = ["change_no", "changed_micros", "visit_id"]
_VISIT_COLUMNS = [*_CHANGE_COLUMNS, "service_date"]
_CLAIM_COLUMNS = [*_CHANGE_COLUMNS, "claim_id", "claim_date", "claim_amount"]


def stream_claim_visit_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join completed visits to their claims to measure billing lag.

    Either side may arrive first. Each match is appended to ``claim_visit_matches`` exactly once.
    """

    def read_valid_changes(source: Source) -> DataFrame:
        changes_df = valid_rows(read_feed(spark, source_dir, source, pace), source)
        return changes_df.withColumn("changed_micros", F.unix_micros("changed_at"))

    visits_df = read_valid_changes(VISITS).filter(is_completed()).select(_VISIT_COLUMNS)
    claims_df = read_valid_changes(CLAIMS).select(_CLAIM_COLUMNS)
    store = TableStore(spark, output_dir)
    with store.transaction() as transaction:
        transaction.create(VISIT_HISTORY, dict(visits_df.dtypes), sort_by=["visit_id"])
        transaction.create(CLAIM_HISTORY, dict(claims_df.dtypes), sort_by=["visit_id"])
        transaction.create(MATCHES, MATCH_COLUMNS)
    follow(union_all([visits_df, claims_df]), store, MATCHES, _match_batch, pace)
    return store.read(MATCHES)


def join_visit_and_claim_changes(
    visits_df: DataFrame, claims_df: DataFrame
) -> DataFrame:
    """Join each visit change to that visit's claim changes that follow it within the match window.

    Timestamps are binned into periods as long as the window, so a visit change only joins claim
    changes in the same or the next period. Keys that still produce too many pairs are salted.
    """
    period_expr = f"changed_micros DIV {MATCH_WINDOW_MICROS}"
    visits_df = visits_df.selectExpr(
        "*", f"explode(array({period_expr}, {period_expr} + 1)) AS period"
    )
    claims_df = claims_df.selectExpr("*", f"{period_expr} AS period")
    join_keys = ["visit_id", "period"]
    claim_count = F.count("claim_id")
    visit_count = F.count("service_date")
    num_salts = F.least(
        claim_count, F.ceil(claim_count / PAIRS_PER_TASK * visit_count)
    ).alias("salts")
    skewed_keys_df = (
        union_all([visits_df, claims_df])
        .groupBy(*join_keys)
        .agg(num_salts)
        .filter("salts > 1")
    )
    if not skewed_keys_df.isEmpty():
        salt_expr = "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
        visits_df = lookup_join(
            visits_df, skewed_keys_df, join_keys, ["salts"]
        ).selectExpr("*", salt_expr)
        salt_expr = "pmod(xxhash64(change_no), coalesce(salts, 1)) AS salt"
        claims_df = lookup_join(
            claims_df, skewed_keys_df, join_keys, ["salts"]
        ).selectExpr("*", salt_expr)
        join_keys.append("salt")
        # Fix the partition count: AQE coalesces by size and would merge these small but costly partitions.
        num_partitions = int(
            claims_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        visits_df = visits_df.repartition(num_partitions, *join_keys)
        claims_df = claims_df.repartition(num_partitions, *join_keys)

    lag_micros = F.col("claim.changed_micros") - F.col("visit.changed_micros")
    return (
        visits_df.alias("visit")
        .join(claims_df.alias("claim"), join_keys)
        .filter(lag_micros.between(0, MATCH_WINDOW_MICROS))
        .selectExpr(
            "visit.change_no AS visit_change_no",
            "claim.change_no AS claim_change_no",
            "visit_id",
            "claim_id",
            "claim_amount",
            "datediff(claim_date, service_date) AS days_to_claim",
        )
    )


def _match_batch(stored: Transaction, changes: DataFrame) -> None:
    """Store new changes, and append each match in the batch where its second side arrives."""
    event_time = F.col("changed_micros")
    window_start, window_end = changes.agg(
        F.min(event_time) - MATCH_WINDOW_MICROS, F.max(event_time) + MATCH_WINDOW_MICROS
    ).first()
    in_window = event_time.between(window_start, window_end)
    existing_visits_df = stored.read(VISIT_HISTORY).filter(in_window)
    existing_claims_df = stored.read(CLAIM_HISTORY).filter(in_window)
    visits_df = changes.filter("claim_id IS NULL").select(_VISIT_COLUMNS)
    claims_df = changes.filter("claim_id IS NOT NULL").select(_CLAIM_COLUMNS)
    new_visits_df, new_claims_df = run_in_parallel(
        stored.spark,
        [
            partial(record_once, stored, VISIT_HISTORY, visits_df),
            partial(record_once, stored, CLAIM_HISTORY, claims_df),
        ],
    )
    candidate_visits_df = filter_by_batch_keys(
        existing_visits_df, new_claims_df, ["visit_id"]
    ).unionByName(new_visits_df)
    match_dfs = [
        join_visit_and_claim_changes(candidate_visits_df, new_claims_df),
        join_visit_and_claim_changes(
            new_visits_df,
            filter_by_batch_keys(existing_claims_df, new_visits_df, ["visit_id"]),
        ),
    ]
    stored.append(MATCHES, union_all(match_dfs))

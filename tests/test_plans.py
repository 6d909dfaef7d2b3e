"""Properties of the physical plans that matter on large and skewed tables."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from caretally.catalog import discover_jobs
from caretally.operators import claims, funding, rollups
from caretally.operators.joins import lookup_join, filter_by_batch_keys
from caretally.operators.versions import latest
from caretally.plans import processing, visits
from caretally.schema import (
    ALLOCATIONS,
    AS_OF,
    CLAIMS,
    CLIENTS,
    EXCEPTIONS,
    FUNDERS,
    VISITS,
)
from caretally.sources.store import TableStore
from caretally.streaming.matching import (
    MATCH_WINDOW_MICROS,
    join_visit_and_claim_changes,
)
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    make_export_df,
    simulate_executor_loss,
    get_physical_plan,
    settings,
    values,
)

QUERIES = {
    name: job
    for name, job in discover_jobs().items()
    if "output_dir" not in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cartesian_joins_and_row_wise_python_udfs(spark, empty_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, empty_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    dedup_window_count = len(re.findall(r"Window \[row_number.* AS _rank#", plan))
    assert (
        len(re.findall(r"WindowGroupLimit .*, 1, Partial", plan)) == dedup_window_count
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(visits.doc_delay_by_month(spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "GreaterThan(documentation_delay_days,0)" in pushed_filters
    assert "GreaterThanOrEqual(scheduled_hours,0.0)" in pushed_filters
    assert "hourly_rate" not in read_schema and "service_type" not in read_schema


def test_service_type_filter_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(processing.visit_detail_export(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^\]]*service_key#\d+ = [0-9a-f]{32}", plan)


@pytest.mark.parametrize(
    "reduce_by_id",
    [
        lambda df: df.groupBy("key").agg(F.count_if(F.expr("payload = detail"))),
        lambda df: latest(df, "key", order="payload"),
    ],
    ids=["aggregate", "latest"],
)
def test_lookup_uses_skew_join_between_reductions_on_join_key(spark, reduce_by_id):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "sha2(string(id), 256) AS payload"
    )
    lookup_df = latest(
        skewed_df.selectExpr("key", "payload AS detail", "payload AS row_no"), "key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        plan = get_final_plan(
            reduce_by_id(lookup_join(skewed_df, lookup_df, "key", ["detail"]))
        )
    assert "skew=true" in plan


def count_scanned_rows(df) -> int:
    """Execute a single-table query and return the number of rows decoded by its scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_rows_scanned_for_small_batch_do_not_grow_with_table_size(spark, tmp_path):
    batch_df = spark.range(10).selectExpr("md5(string(id)) AS k")
    scanned_row_counts = []
    for size in (100_000, 1_000_000):
        with TableStore(spark, str(tmp_path / str(size))).transaction() as txn:
            txn.create("keyed", {"k": "string", "id": "bigint"}, sort_by=["k"])
            df = spark.range(size).selectExpr("md5(string(id)) AS k", "id")
            table_df = txn.append("keyed", df)
        assert values(filter_by_batch_keys(table_df, batch_df, ["k"]), "id") == list(
            range(10)
        )
        scanned_row_counts.append(
            count_scanned_rows(filter_by_batch_keys(table_df, batch_df, ["k"]))
        )
    assert max(scanned_row_counts) <= 21_000


def test_larger_batch_filters_table_with_broadcast_join(spark):
    table_df = spark.range(5_000_000).selectExpr("id AS k")
    matched_df = filter_by_batch_keys(
        table_df, spark.range(2000).selectExpr("id AS k"), ["k"]
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(matched_df)
        and matched_df.count() == 2000
    )


def test_change_join_distributes_hot_key_across_partitions(spark):
    def make_changes(time_expr: str):
        return spark.range(4000).selectExpr(
            "id AS change_no", "'V1' AS visit_id", time_expr
        )

    step = MATCH_WINDOW_MICROS // 4000
    visit_changes_df = make_changes(f"id * {step} AS changed_micros").withColumn(
        "service_date", F.lit(AS_OF)
    )
    claim_changes_df = make_changes(
        f"(id + 4000) * {step} AS changed_micros"
    ).withColumns(
        {"claim_id": F.lit("K1"), "claim_date": F.lit(AS_OF), "claim_amount": F.lit(1)}
    )
    joined_df = join_visit_and_claim_changes(visit_changes_df, claim_changes_df)
    row_counts = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(row_counts) == 4000 * 4001 / 2 and max(row_counts) < sum(row_counts) / 2


@pytest.mark.parametrize("name", ["exception_triage_queue", "duplicate_claim_groups"])
def test_results_survive_executor_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, name, awkward_dir)


def test_single_account_skew_does_not_cause_join_explosion(spark):
    # A row-level join of these tables would produce 10^15 rows.
    size = 100_000

    def make_skewed_df(source):
        df = make_export_df(spark, source, {}).selectExpr(
            "*", f"explode(sequence(1, {size})) AS n"
        )
        return df.withColumn(source.key, F.expr(f"left({source.key}, 1) || n"))

    allocations_df, claims_df, visits_df, exceptions_df = map(
        make_skewed_df, (ALLOCATIONS, CLAIMS, VISITS, EXCEPTIONS)
    )
    funders_df = make_export_df(spark, FUNDERS, {})
    clients_df = make_export_df(spark, CLIENTS, {})

    utilization_df = funding.compute_legacy_utilization(
        allocations_df, claims_df, visits_df, funders_df, AS_OF
    )
    assert values(utilization_df, "total_claim_spend") == [100 * size**3] * 2
    monthly_df = rollups.summarize_legacy_monthly_operations(
        visits_df, claims_df, exceptions_df, 2024
    )
    assert sum(values(monthly_df, "total_claims")) == size
    summary_df = rollups.build_legacy_client_summary(clients_df, visits_df, claims_df)
    assert values(summary_df, "total_visits") == [size**2]
    assert funding.find_uncovered_claims(claims_df, visits_df, allocations_df).isEmpty()
    assert values(
        claims.find_duplicate_groups(claims_df).select("group_size").distinct()
    ) == [size]

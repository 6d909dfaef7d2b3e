"""Test ranking and connected components against brute-force results on multi-partition input."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.operators.components import connected_components
from caretally.operators.ranking import with_global_rank
from caretally.operators.versions import latest
from caretally.schema import CLIENTS
from tests.support import make_export_df, collect_as_dict, settings, values


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_latest_takes_all_columns_from_same_row(spark):
    clients_df = make_export_df(
        spark,
        CLIENTS,
        {"row_no": 9, "client_id": "C1", "client_name": "new", "city": None},
        {"row_no": 2, "client_id": "C1", "client_name": "old"},
    )
    assert values(latest(clients_df, "client_id"), "client_name", "city") == [
        ("new", None)
    ]


def test_global_rank_and_running_total_span_partitions(spark):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.choice([500, rng.randint(0, 9999)])) / 100 for _ in range(3000)
    ]
    input_df = spark.createDataFrame(
        pa.table({"id": range(3000), "amount": amounts})
    ).repartition(5)

    result_df = with_global_rank(
        input_df, [F.desc("amount"), "id"], running_amount="amount"
    )

    sorted_ids = sorted(range(3000), key=lambda n: (-amounts[n], n))
    running_totals = accumulate(amounts[n] for n in sorted_ids)
    expected = list(zip(range(1, 3001), sorted_ids, running_totals, [3000] * 3000))
    assert values(result_df, "position", "id", "running_total", "row_count") == expected
    assert result_df.rdd.getNumPartitions() > 1


def reference_component_labels(edges: list[tuple[str, str]]) -> dict[str, str]:
    components: list[set[str]] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize("links_per_chunk", [1, 1000])
def test_connected_components_on_chains_stars_and_cycles(spark, links_per_chunk):
    rng = random.Random(0)
    chain = [f"chain{n}" for n in rng.sample(range(200), 200)]
    edges = list(zip(chain, chain[1:]))
    edges += [("the hub", f"spoke{n}") for n in range(150)]
    edges += [(f"any{rng.randrange(90)}", f"any{rng.randrange(90)}") for _ in range(70)]
    edges += [("😀", "\uffee"), ("\uffee", "😀"), ("", "a"), ("alone", "alone")]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "root"])
    ).repartition(8)

    # With one edge per chunk, tasks cannot merge components locally, so the star steps do all the merging.
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_chunk)}
    ):
        components_df = connected_components(edges_df, links_per_chunk)

    assert collect_as_dict(components_df, "node", "root") == reference_component_labels(
        edges
    )

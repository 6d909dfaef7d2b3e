from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caretally.llm.sharding import jump_hash, find_rows_to_reshard, write_shards
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import settings, values


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, jump = -1, 0
    while jump < num_shards:
        shard = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 16, 17, 100_000])
def test_vectorised_jump_hash_matches_reference(shards):
    keys = np.append(np.random.default_rng(0).integers(-(2**63), 2**63, 2000), [0, -1])
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(int(k) % 2**64, shards) for k in keys
    ]


def test_adding_shard_moves_proportional_rows_to_new_shard_only(spark):
    target_shards = values(
        find_rows_to_reshard(spark.range(34_000), 16, 17, "id"), "new_shard"
    )
    assert set(target_shards) == {16} and len(target_shards) == pytest.approx(
        2000, rel=0.1
    )


def test_slots_match_row_offsets_in_shard_files(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(600)] + [(7, "again")] * 300
    rows += [(None, "no id"), (None, None), (601, ""), (602, "long " * 200_000)]
    input_df = with_conflicting_columns(
        documents(spark, rows), "Shard", "slot", "file", "_metadata"
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shards = write_shards(input_df, str(tmp_path / "out"), 3)

    written_rows = shards.rows.collect()
    assert sorted(((r.doc_id, r.text) for r in written_rows), key=str) == sorted(
        rows, key=str
    )
    assert len(
        {(r.doc_id, r.shard) for r in written_rows}
    ) == 603 and preserves_conflicting_columns(written_rows)
    texts_by_shard = defaultdict(list)
    for entry in sorted(shards.manifest.collect()):
        assert entry.first_slot == len(texts_by_shard[entry.shard])
        path = tmp_path / "out" / f"shard={entry.shard}" / entry.file
        texts_by_shard[entry.shard] += pq.read_table(path)["text"].to_pylist()
    assert len({(row.shard, row.slot) for row in written_rows}) == len(rows)
    assert shards.manifest.count() > 3
    assert all(texts_by_shard[row.shard][row.slot] == row.text for row in written_rows)


def test_empty_input_writes_no_shards_and_existing_path_raises(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path / "out"), 4)
    assert shards.rows.isEmpty() and shards.manifest.isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), str(tmp_path / "out"), 4)

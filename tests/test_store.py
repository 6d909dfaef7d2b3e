from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from caretally import scratch
from caretally.operators.frames import create_literal_df
from caretally.sources.store import MissingTableError, TableStore
from tests.support import collect_as_dict, values


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(spark, by_key: dict):
    return create_literal_df(
        spark, ({"k": k, "v": v} for k, v in by_key.items()), "k string, v int"
    )


def test_transaction_commits_tables_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.replace_all(
            {"one": rows(spark, {"a": 1}), "two": rows(spark, {"b": 2})}
        )
        assert store.snapshot().names == []
    assert TableStore(spark, store.folder.root).snapshot().names == ["one", "two"]


def test_failed_transaction_rolls_back(spark, store):
    with store.transaction() as transaction:
        transaction.replace("one", rows(spark, {"a": 1}))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace("one", rows(spark, {"a": 2}))
        raise ZeroDivisionError
    assert values(store.read("one")) == [("a", 1)]


def test_reads_are_snapshot_isolated_and_superseded_paths_are_listed(spark, store):
    with store.transaction() as transaction:
        original_df = transaction.replace("one", rows(spark, {"a": 1}))
    original_paths = transaction.paths("one")
    with store.transaction() as transaction:
        transaction.replace("one", rows(spark, {"a": 2}))
        assert store.superseded_paths() == []
    assert (values(original_df, "v"), values(store.read("one"), "v")) == ([1], [2])
    assert store.superseded_paths() == original_paths


def test_conflicting_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_writer:
        slow_writer.create("slow", {"k": "string"})
        with TableStore(spark, store.folder.root).transaction() as quick_writer:
            quick_writer.create("quick", {"k": "string"})
    assert store.snapshot().names == ["quick"]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="No table nothing"):
        store.read("nothing")


def test_exactly_one_concurrent_commit_succeeds(store):
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(store.folder.publish_text, "commit", str(n)) for n in range(8)
        ]
    (winner,) = (n for n, future in enumerate(futures) if not future.exception())
    assert store.folder.read_text("commit") == str(winner) and store.folder.names(
        ""
    ) == ["commit"]


def test_rewrite_overwrites_only_specified_partitions(spark, store):
    with store.transaction() as first_txn:
        first_txn.create(
            "parted", {"k": "string", "v": "int"}, partition="v", sort_by=["k"]
        )
        first_txn.rewrite("parted", rows(spark, {"a": 1, "b": 11, "c": 2}))
    with store.transaction() as second_txn:
        second_txn.rewrite("parted", rows(spark, {"d": 2, None: 3}), [1, 2, 3])

    assert collect_as_dict(store.read("parted"), "k", "v") == {"b": 11, "d": 2, None: 3}
    path_v1, path_v11, path_v2 = first_txn.paths("parted")
    assert path_v11 in second_txn.paths("parted") and store.superseded_paths() == [
        path_v1,
        path_v2,
    ]


def test_insert_absent_appends_new_keys_and_compaction_preserves_rows(spark, store):
    for n in range(3):
        with store.transaction() as transaction:
            batch = rows(spark, {None: n, "a": n, str(n): n})
            transaction.insert_absent("first_seen", batch, ["k"])
    assert len(transaction.paths("first_seen")) == 3

    with store.transaction() as transaction:
        transaction.compact("first_seen")
    (compacted_path,) = transaction.paths("first_seen")
    expected = {None: 0, "a": 0, "0": 0, "1": 1, "2": 2}
    assert collect_as_dict(spark.read.parquet(compacted_path), "k", "v") == expected


def test_materialize_writes_to_shared_scratch_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_scratch_dir(spark).removeprefix("file:") in f for f in files
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.written_for_now(spark.range(3), spark) as table:
        table_dir = Path(table.inputFiles()[0].removeprefix("file:")).parent
        assert table.count() == 3
    assert not table_dir.exists() and table_dir.parent.exists()


def test_workspace_cleanup_preserves_only_retained_tables(spark):
    with scratch.Workspace(spark) as workspace:
        tables = [workspace.write(spark.range(3)) for _ in range(3)]
        table_dirs = [
            Path(table.inputFiles()[0].removeprefix("file:")).parent for table in tables
        ]
        workspace.release(tables[0])
        workspace.keep(tables[1])
        assert [table_dir.exists() for table_dir in table_dirs] == [False, True, True]
    assert [table_dir.exists() for table_dir in table_dirs] == [False, True, False]


def session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        scratch.get_scratch_dir(session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert Path(scratch.get_scratch_dir(session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_dir(session(master, {}))

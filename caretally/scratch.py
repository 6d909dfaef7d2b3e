"""Intermediate results, stored in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caretally.folders import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="caretally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def get_scratch_uri(spark: SparkSession) -> str:
    """Return the fully qualified URI of the scratch directory, for non-Spark clients."""
    path, fs = resolve_hadoop_path(spark, get_scratch_dir(spark))
    return fs.makeQualified(path).toUri().toString()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/caretally-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that it can be reused without recomputation."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    Unlike a checkpoint, which inherits the planner's estimate, the result has a measured size. That
    lets Spark decide whether it can be broadcast, and stops estimates from compounding in a loop.
    """
    return _write_and_read(rows, rows.sparkSession, new_scratch_path(rows.sparkSession))


class Workspace:
    """Context manager for a computation's intermediate tables. Deletes any that remain on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._own_folders)

    def write(self, rows: DataFrame, partition: str | None = None) -> DataFrame:
        """Like :func:`materialize`, for data that is needed only within the ``with`` block.

        If ``partition`` is given, the output is partitioned by that column to allow pruning.
        """
        path = new_scratch_path(self._spark)
        df = _write_and_read(rows, self._spark, path, partition)
        self._own_folders[df] = path
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a table returned by :meth:`write` from cleanup on exit."""
        del self._own_folders[df]
        return df

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables returned by :meth:`write`. They must not be read afterwards."""
        for df in dfs:
            path, fs = resolve_hadoop_path(self._spark, self._own_folders.pop(df))
            fs.delete(path, True)


@contextmanager
def written_for_now(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the data back in ``spark`` and delete it on exit."""
    with Workspace(spark) as workspace:
        yield workspace.write(rows)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each query's shuffle files as soon as the query ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_read(
    rows: DataFrame, spark: SparkSession, path: str, partition: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition)
    return spark.read.schema(rows.schema).parquet(path)

"""A table store with atomic multi-table commits.

Each write goes to a new subdirectory, called a part. A versioned commit file in ``_commits`` lists
the parts of each table, and reading a table scans those parts. Readers use the latest commit, so
they never see partial writes, and a failed run can be retried without cleanup. Files are never
overwritten or deleted. Only one job may write to a store at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caretally.folders import HadoopDirectory
from caretally.operators.frames import create_literal_df
from caretally.operators.joins import semi_join, anti_join
from caretally.schema import to_ddl
from caretally.scratch import new_scratch_path
from caretally.session import run_in_parallel, writing_unsorted
from caretally.sources.formats import READ_OPTIONS, SORTED_PARQUET, WRITE_OPTIONS

COMMITS_DIR = "_commits"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass
class _Table:
    columns: dict[str, str]
    file_format: str = "parquet"
    partition: str | None = None
    sort_by: Sequence[str] = ()
    parts: list[str] = field(default_factory=list)


class Snapshot:
    """A view of the tables as of one commit. Its DataFrames are unaffected by later writes."""

    def __init__(
        self, spark: SparkSession, folder: HadoopDirectory, version: int
    ) -> None:
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_get_commit_path(version))) if version else {}
        )
        self._tables = {name: _Table(**metadata) for name, metadata in manifest.items()}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """Names of all tables."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's part paths, oldest first, or an empty list if it has no parts."""
        return (
            [self._folder.path(p) for p in self._tables[name].parts]
            if name in self
            else []
        )

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was declared or written with."""
        if name not in self:
            raise MissingTableError(
                f"No table {name} in {self._folder.root}; it has {self.names}"
            )
        return self._scan(name, self._tables[name].parts)

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        table = self._tables[name]
        if not parts:
            return create_literal_df(self.spark, [], to_ddl(table.columns))
        reader = self.spark.read.options(**READ_OPTIONS[table.file_format])
        if table.partition:
            reader = reader.option("basePath", self._folder.path(name))
        paths = [self._folder.path(part) for part in parts]
        return reader.load(paths, table.file_format, to_ddl(table.columns)).select(
            *table.columns
        )


class Transaction(Snapshot):
    """A set of writes that are visible only within the transaction until it commits.

    Different tables may be written from different threads.
    """

    def create(
        self,
        name: str,
        columns: Mapping[str, str],
        partition: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table if it does not exist.

        Each value of the integer column ``partition`` is stored as a separate part. Rows are sorted
        by ``sort_by`` on write, so filters on the first sort column can skip most files.
        """
        self._tables.setdefault(
            name, _Table(dict(columns), "parquet", partition, sort_by)
        )

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self._tables.pop(name, None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        subfolders: str | None = None,
    ) -> DataFrame:
        """Create or replace a table as a single part, and return the written rows.

        If ``subfolders`` is given, the files within that part are partitioned by that column.
        """
        table = self._tables[name] = _Table(dict(df.dtypes), file_format)
        table.parts = self._write(name, df, subfolders)
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace multiple tables in parallel."""
        run_in_parallel(
            self.spark,
            (
                partial(self.replace, name, df, file_format)
                for name, df in tables.items()
            ),
        )

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        carried: DataFrame | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the given ``partitions`` of an existing table, or the whole table by default.

        ``carried`` holds additional rows read from the table itself. They are already sorted, so
        they are copied without a shuffle or sort. If ``shuffle`` is false, ``df`` is only sorted
        within each task, so every file is sorted but key ranges may overlap between files.
        """
        table = self._tables[name]
        suffixes = tuple(f"/{table.partition}={value}" for value in partitions or ())
        retained_parts = (
            []
            if partitions is None
            else [p for p in table.parts if not p.endswith(suffixes)]
        )
        table.parts = retained_parts + self._write(
            name, df, carried=carried, shuffle=shuffle
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and return the written rows."""
        self.create(name, dict(df.dtypes))
        table = self._tables[name]
        parts = self._write(name, df)
        appended_df = self._scan(name, parts)
        if not table.parts or not appended_df.isEmpty():
            table.parts += parts
        return appended_df

    def insert_absent(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Insert and return the rows whose key is not in the table. Expects one row per key."""
        if self.paths(name):
            existing_df = semi_join(self.read(name), df, key_cols, nullable=True)
            df = anti_join(df, existing_df, key_cols, nullable=True)
        return self.append(name, df)

    def compact(self, name: str) -> None:
        """Compact the small parts left by appends to an unpartitioned table into one."""
        if len(self.paths(name)) > 1 and not self._tables[name].partition:
            self.rewrite(name, self.read(name))

    def _write(
        self,
        name: str,
        df: DataFrame,
        subfolders: str | None = None,
        carried: DataFrame | None = None,
        shuffle: bool = True,
    ) -> list[str]:
        table = self._tables[name]
        # Use Hive-style naming so that Spark reads partitions from different commits as one table.
        folder = f"{name}/commit={self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        df = df.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in table.columns.items())
        )
        options = WRITE_OPTIONS[table.file_format]
        if sort_cols := [*filter(None, [table.partition]), *table.sort_by]:
            df = (
                df.repartitionByRange(*sort_cols) if shuffle else df
            ).sortWithinPartitions(sort_cols)
            options = SORTED_PARQUET
        if carried is not None:
            df = df.unionByName(carried)
        path = self._folder.path(folder)
        partition_col = table.partition or subfolders
        with nullcontext() if carried is None else writing_unsorted(self.spark):
            df.write.save(path, table.file_format, partitionBy=partition_col, **options)
        return _list_partitions(self._folder, folder) if table.partition else [folder]

    def _commit(self) -> None:
        manifest = {name: asdict(self._tables[name]) for name in self.names}
        self._folder.publish_text(
            _get_commit_path(self.version + 1), json.dumps(manifest, indent=1)
        )


class TableStore:
    """The tables under ``root``, or under a new folder in ``spark.checkpoint.dir`` without one."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root or new_scratch_path(spark))
        commits = (
            name for name in self.folder.names(COMMITS_DIR) if name.endswith(".json")
        )
        self._version = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.folder, self._newest_version())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        transaction = Transaction(self.spark, self.folder, self._newest_version())
        yield transaction
        transaction._commit()

    def superseded_paths(self) -> list[str]:
        """List old parts that the latest commit no longer references, for use by a retention job."""
        snapshot, unreferenced_paths = self.snapshot(), []
        for name in self.folder.names(""):
            active_paths = set(snapshot.paths(name))
            for entry in self.folder.names(name):
                version_match = re.match(r"commit=(\d+)-", entry)
                if version_match and int(version_match[1]) <= snapshot.version:
                    folder = f"{name}/{entry}"
                    has_active_parts = any(
                        p.startswith(self.folder.path(f"{folder}/"))
                        for p in active_paths
                    )
                    parts = (
                        _list_partitions(self.folder, folder)
                        if has_active_parts
                        else [folder]
                    )
                    unreferenced_paths += (
                        set(map(self.folder.path, parts)) - active_paths
                    )
        return sorted(unreferenced_paths)

    def _newest_version(self) -> int:
        while self.folder.exists(_get_commit_path(self._version + 1)):
            self._version += 1
        return self._version


def _list_partitions(root: HadoopDirectory, folder: str) -> list[str]:
    return [f"{folder}/{entry}" for entry in sorted(root.names(folder)) if "=" in entry]


def _get_commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:010d}.json"

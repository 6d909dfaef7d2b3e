"""Read source tables, their change feeds and delivered files from a directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.folders import HadoopDirectory
from caretally.functions.text import cast_to_declared_type
from caretally.operators.cleaning import valid_rows
from caretally.operators.deliveries import columns_in_headers, parse_lines
from caretally.operators.versions import latest
from caretally.schema import PARENT_TABLE, SOURCES, Source
from caretally.scratch import materialize
from caretally.session import run_in_parallel
from caretally.sources.csv_files import read_records
from caretally.sources.formats import READ_OPTIONS
from caretally.sources.store import COMMITS_DIR, TableStore

LINES_TABLE = "export_lines.parquet"
LINES_SCHEMA = "line_id bigint, file_name string, source_table string, line_no bigint, line_text string"


class MissingSourcesError(FileNotFoundError):
    """Raised when source tables required by a job are missing."""

    def __init__(self, folder: str, names: Iterable[str]) -> None:
        self.names = list(names)
        super().__init__(f"Missing sources in {folder}: {', '.join(self.names)}")


class Sources:
    """Reader for the source tables in a directory.

    A table is ``<name>.parquet``, which must have ``row_no``, or ``<name>.csv`` with a header.
    Either may be a file or a directory, and the ``care_`` prefix is optional. The source directory
    may also be the processed output of a batch load or, for queries that read only current
    records, a warehouse or the output of the reporting views.

    CSV is converted to Parquet on first use. Missing trailing fields are read as null, and a line
    with more fields than its header is read as all nulls.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, source_dir)
        is_store = self.folder.exists(COMMITS_DIR)
        self._stored = TableStore(spark, source_dir).snapshot() if is_store else None
        self._raw: dict[Source, DataFrame] = {}
        self._converted: dict[Source, DataFrame] = {}

    def location(self, source: Source) -> str | None:
        """Return the table's path, or None if it is missing."""
        if self._stored is not None:
            return next(iter(self._stored.paths(source.name)), None)
        stems = dict.fromkeys([source.name, source.name.removeprefix("care_")])
        file_names = (
            f"{stem}.{file_format}" for stem in stems for file_format in READ_OPTIONS
        )
        return next(
            (self.folder.path(name) for name in file_names if self.folder.exists(name)),
            None,
        )

    def require(self, sources: Iterable[Source] = SOURCES) -> None:
        """Check that the tables exist, raising a single error that lists all missing ones."""
        missing = [source.name for source in sources if not self.location(source)]
        if missing:
            raise MissingSourcesError(self.folder.root, missing)

    def as_stored(self, source: Source) -> DataFrame:
        """Read the table with the actual schema of its files, for validation."""
        path = self._path(source)
        if self._stored is not None:
            return self._stored.read(source.name)
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        return self._from_csv(source).select("texts.*")

    def raw(self, source: Source) -> DataFrame:
        """Read all rows in the declared schema. Missing columns and unparseable values are null."""
        if source not in self._raw:
            error_expr = f"raise_error('A row of {source.name} has no row_no to order its versions')"
            row_no = F.expr(f"coalesce(row_no, {error_expr})")
            self._raw[source] = self._read(source).withColumn("row_no", row_no)
        return self._raw[source]

    def raw_with_text(self, source: Source) -> DataFrame:
        """Like :meth:`raw`, but CSV sources also include ``line_text`` for malformed lines."""
        if self._stored is None and self._path(source).endswith(".csv"):
            return self._from_csv(source).drop("texts")
        return self.raw(source)

    def all_as_stored(self) -> dict[Source, DataFrame]:
        """Read all seven tables with :meth:`as_stored`."""
        self.require()
        dfs = run_in_parallel(
            self.spark, (partial(self.as_stored, source) for source in SOURCES)
        )
        return dict(zip(SOURCES, dfs))

    def all_raw(self) -> dict[Source, DataFrame]:
        """Read all seven tables with :meth:`raw`."""
        self.require()
        return {source: self.raw(source) for source in SOURCES}

    def valid(self, source: Source) -> DataFrame:
        """Return the rows that pass validation, without deduplicating by key."""
        return valid_rows(self.raw(source), source)

    def current(self, source: Source, by_key: bool = False) -> DataFrame:
        """Return the latest valid row per key.

        Warehouse tables are already deduplicated, which saves a shuffle. Set ``by_key`` when the
        result feeds a one-to-one join on its primary key.
        """
        if name := self.stored_current(source):
            return self._stored.read(name)
        return latest(self.valid(source), source.key, by_key=by_key)

    def stored_current(self, source: Source) -> str | None:
        """Return the name of a stored table that already has one row per source key, if any."""
        stored_names = self._stored.names if self._stored else []
        candidates = (source.current_table, PARENT_TABLE[source.key].name)
        return next((name for name in candidates if name in stored_names), None)

    def changes(self, source: Source) -> DataFrame:
        """Read the table's full change feed from ``<feed>.parquet``."""
        path = self.folder.path(f"{source.feed}.parquet")
        return self.spark.read.schema(source.feed_schema).parquet(path)

    def delivered_lines(self) -> DataFrame:
        """Read the raw lines of the CSV files delivered by offices.

        Uses ``export_lines.parquet`` if it exists. Otherwise, recursively reads all files named
        ``<source>.csv`` in the source directory.
        """
        if self.folder.exists(LINES_TABLE):
            return self.spark.read.schema(LINES_SCHEMA).parquet(
                self.folder.path(LINES_TABLE)
            )
        read_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
        lines_df = read_records(
            self.spark, self.folder.root, multi_line=False, **read_options
        )
        return lines_df.withColumn(
            "source_table", F.regexp_extract("file_name", r"([^/]*)\.csv$", 1)
        )

    def _read(self, source: Source) -> DataFrame:
        path = self._path(source)
        if path.endswith(".parquet"):
            return self.spark.read.schema(source.export_schema).parquet(path)
        if self._stored is None:
            return self._from_csv(source).drop("texts", "line_text")
        df = self.as_stored(source)
        declared_types = {"row_no": "bigint", **source.columns}
        stored_types = dict(df.dtypes)
        return df.select(
            *(
                cast_to_declared_type(n, stored_types.get(n), dtype)
                for n, dtype in declared_types.items()
            )
        )

    def _from_csv(self, source: Source) -> DataFrame:
        """Parse CSV into typed columns, ``line_text`` and a ``texts`` struct of raw field values."""
        if source not in self._converted:
            lines_df = read_records(self.spark, self._path(source), multi_line=True)
            lines_df = lines_df.withColumn("source_table", F.lit(source.name))
            declared_types = {"row_no": "bigint", **source.columns}
            header_columns = columns_in_headers(lines_df, list(declared_types))
            raw_fields = F.struct(
                *(F.col(f"{n}_text").alias(n) for n in header_columns), "surplus_fields"
            )
            row_no = F.expr(
                "row_no" if "row_no" in header_columns else "line_id - 1 AS row_no"
            )
            self._converted[source] = materialize(
                parse_lines(lines_df, declared_types, required=()).select(
                    row_no, *source.columns, "line_text", raw_fields.alias("texts")
                )
            )
        return self._converted[source]

    def _path(self, source: Source) -> str:
        path = self.location(source)
        if not path and self.stored_current(source):
            raise ValueError(
                f"This job reads every exported row of {source.name}, but {self.folder.root} holds"
                " only current ones. Run it on the exports or on the processed folder."
            )
        if not path:
            raise MissingSourcesError(self.folder.root, [source.name])
        return path

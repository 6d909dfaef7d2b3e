"""Run a query or job by name, or inspect job outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caretally.catalog import discover_jobs
from caretally.plans.batch import WarehouseLoadError
from caretally.plans.views import register_store_views
from caretally.plans.warehouse import audit
from caretally.session import build_session
from caretally.sources.exports import MissingSourcesError
from caretally.sources.formats import WRITE_OPTIONS
from caretally.sources.store import MissingTableError, TableStore
from caretally.streaming.feeds import Pace

log = logging.getLogger(__name__)

# These errors have actionable messages, so they are logged without a traceback.
_USER_FACING_ERRORS = (
    MissingSourcesError,
    MissingTableError,
    FileExistsError,
    AnalysisException,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stderr
    )
    logging.getLogger("caretally").setLevel(logging.INFO)
    try:
        arguments.command(build_session(), arguments)
    except _USER_FACING_ERRORS as error:
        log.error("%s", error)
        return 1
    except WarehouseLoadError as error:
        log.error("%s Cause: %s", error, error.__cause__)
        return 1
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_parameters = inspect.signature(arguments.job).parameters
    options = {
        name: value for name, value in vars(arguments).items() if name in job_parameters
    }
    if "pace" in job_parameters:
        options["pace"] = Pace(arguments.interval, arguments.files_per_batch)
    result_df = arguments.job(spark, **options)
    if arguments.output_dir and "output_dir" not in job_parameters:
        with TableStore(spark, arguments.output_dir).transaction() as txn:
            result_df = txn.replace(
                arguments.job.__name__, result_df, arguments.file_format
            )
    # Results are unordered, so sort by the leading columns, which hold the rank or key.
    result_df.orderBy(*result_df.columns[:2]).show(arguments.show, truncate=60)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_store_views(spark, arguments.output_dir, arguments.as_of, arguments.year)
    spark.sql(arguments.statement).show(arguments.show, truncate=60)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    findings_df = audit(TableStore(spark, arguments.warehouse_dir).snapshot())
    findings_df.orderBy("status", "star_table", "column_name").show(
        1000, truncate=False
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with TableStore(spark, arguments.output_dir).transaction() as txn:
        for name in txn.names:
            txn.compact(name)


def _list_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = TableStore(spark, arguments.output_dir)
    snapshot = store.snapshot()
    if arguments.superseded:
        lines = store.superseded_paths()
    else:
        lines = ["\t".join([name, *snapshot.paths(name)]) for name in snapshot.names]
    print(*lines, sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caretally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(**defaults)
        return subparser

    tables_parser = add_command(
        "tables", "List an output folder's tables.", command=_list_tables
    )
    tables_parser.add_argument("output_dir")
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list unused paths instead"
    )

    compact_parser = add_command(
        "compact", "Merge the small files of streams.", command=_compact
    )
    compact_parser.add_argument("output_dir")

    audit_parser = add_command(
        "audit", "Check all the rules of a warehouse.", command=_audit
    )
    audit_parser.add_argument("warehouse_dir")

    sql_parser = add_command(
        "sql", "Query an output folder's tables and views.", command=_run_sql
    )
    sql_parser.add_argument("output_dir")
    sql_parser.add_argument("statement")
    _add_option(sql_parser, "as_of", date, None)
    _add_option(sql_parser, "year", int, None)
    _add_option(sql_parser, "show", int, 20)

    for name, job in discover_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_options(add_command(name, summary, command=_run_job, job=job), job)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose the job's parameters as CLI options."""
    parameters = inspect.signature(job).parameters
    parser.add_argument("source_dir")
    parser.add_argument("--output-dir", required="output_dir" in parameters)
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    if "file_format" in parameters or "output_dir" not in parameters:
        parser.add_argument("--file-format", choices=WRITE_OPTIONS, default="parquet")
    if "pace" in parameters:
        parser.add_argument(
            "--interval", help="keep running, and look for new files this often"
        )
        parser.add_argument("--files-per-batch", type=int)
    for name, parameter in parameters.items():
        if name not in ("spark", "source_dir", "output_dir", "file_format", "pace"):
            _add_option(parser, name, get_type_hints(job)[name], parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    if type(None) in get_args(hint):
        hint = get_args(hint)[0]
    if get_origin(hint) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": date.fromisoformat if hint is date else hint}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)

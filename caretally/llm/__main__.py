"""Apply one corpus operator, at its production settings, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from caretally.llm import queries
from caretally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m caretally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL_QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("corpus_dir")
        subparser.add_argument("result_dir", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.corpus_dir).write.parquet(
        arguments.result_dir
    )


if __name__ == "__main__":
    main()

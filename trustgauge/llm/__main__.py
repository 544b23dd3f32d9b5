"""Run one of the corpus queries and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from trustgauge.llm import queries
from trustgauge.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="trustgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--tables",
                required=True,
                help="the folder with documents.parquet and labels.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

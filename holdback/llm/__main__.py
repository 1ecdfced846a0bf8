"""Run a named corpus query over a folder of tables, and store its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from holdback.llm.queries import QUERIES
from holdback.session import create_session
from holdback.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected query's result to ``<results-folder>/<query>``, and show the first rows."""
    parser = ArgumentParser("python -m holdback.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--results-folder", required=True, help="folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(create_session(args.query.__name__), args.data_dir)
    write_table(result_df, args.results_folder, args.query.__name__).show()


if __name__ == "__main__":
    main()

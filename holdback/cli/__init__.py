"""Command-line interface for the jobs: ``python -m holdback <command> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from holdback.cli import models, queries, scorers, streams, tables
from holdback.session import create_session

COMMANDS = (
    *models.COMMANDS,
    *scorers.COMMANDS,
    *tables.COMMANDS,
    *streams.COMMANDS,
    *queries.COMMANDS,
)

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(queries.describe_queries())
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("holdback").setLevel(logging.INFO)
    try:
        args.run(create_session(f"holdback {args.command}"), args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as exc:
        log.error("error: %s", exc)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "holdback", description="Vendor refund risk and collateral sizing."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    subparsers.add_parser("list", help="List the named queries.")
    return parser

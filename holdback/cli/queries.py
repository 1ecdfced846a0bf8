"""Commands for the named queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from holdback.cli.options import command, option, show
from holdback.plans.catalog import discover_queries
from holdback.sources.sinks import write_table


@command(
    option(
        "name", "a name that 'list' shows", choices=discover_queries(), metavar="name"
    ),
    option("--data-dir", "folder of <table>.parquet", required=True),
    option("--results-folder", "also store the result there as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of warehouse tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    show(
        write_table(result, args.results_folder, args.name)
        if args.results_folder
        else result
    )


def describe_queries() -> str:
    """Return the name and description of each named query, one per line."""
    return "\n".join(
        f"{name:<30}{query_fn.__doc__}" for name, query_fn in discover_queries().items()
    )


COMMANDS = (query,)

"""Helpers for declaring CLI commands, and the options shared between them."""

from __future__ import annotations

import posixpath
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdback import config
from holdback.config import CollateralPolicy, ModelSettings, TrainingPeriod
from holdback.sources import inputs
from holdback.sources.exports import ExportFormat
from holdback.sources.files import HadoopFolder, join_path

CommandHandler = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 50
WINDOW_SETS = {
    "standard": config.STANDARD_WINDOWS,
    "true": config.TRUE_WINDOWS,
    "basic": config.BASIC_WINDOWS,
}


class Option(NamedTuple):
    """The arguments of one ``add_argument`` call."""

    name: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A command handler and its options. The handler's name and docstring supply the command name and help text."""

    run: CommandHandler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Declare an option, appending its default value, if any, to the help text."""
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return Option(name, {"help": help_text + default_suffix, **kwargs})


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


_INPUT_SOURCES_HELP = "CSV files, folders or globs, Parquet data, or table:<name>"
_PERIOD = config.STANDARD_PERIOD
_MODEL = config.STANDARD_MODEL
_POLICY = config.STANDARD_POLICY

PAYMENTS_OPTION = option("--payments", _INPUT_SOURCES_HELP, nargs="+", required=True)
ACCOUNTS_OPTION = option("--accounts", _INPUT_SOURCES_HELP, nargs="+", required=True)
SCORES_OPTION = option("--scores", "Parquet data or table:<name>", required=True)
FORMAT_OPTIONS = (
    option("--time-format", "Spark datetime pattern of times that are not ISO"),
    option("--text-ids", "keep identifiers as text", action="store_true"),
    option(
        "--relaxed",
        "also read CSV values like 01/31/2024 10:00Z, 2E3 and $1,250.00",
        action="store_true",
    ),
    option(
        "--single-line",
        "take every line for a record, so an open quote costs only its own",
        action="store_true",
    ),
)
INPUT_OPTIONS = (PAYMENTS_OPTION, ACCOUNTS_OPTION, *FORMAT_OPTIONS)

MODEL_FOLDER_OPTION = option(
    "--model-folder", "folder of the saved model versions", required=True
)
RESULTS_FOLDER_OPTION = option(
    "--results-folder", "folder for the output and the report", required=True
)
TABLE_FOLDER_OPTION = option(
    "--table-folder",
    "folder in which the job keeps its tables from run to run",
    required=True,
)

CUTOFF_OPTION = option(
    "--cutoff",
    "features end and labels start here",
    type=datetime.fromisoformat,
    default=_PERIOD.cutoff,
)
PERIOD_OPTIONS = (
    CUTOFF_OPTION,
    option(
        "--reference-date",
        "recency ends here",
        type=datetime.fromisoformat,
        default=_PERIOD.reference_date,
    ),
)
WINDOWS_OPTION = option(
    "--windows", "set of trailing windows", choices=WINDOW_SETS, default="standard"
)
MODEL_OPTIONS = (
    option(
        "--settings", "start from the model settings that 'tune' saved in this file"
    ),
    option("--trees", f"number of boosted trees (default: {_MODEL.trees})", type=int),
    option("--depth", f"depth of each tree (default: {_MODEL.depth})", type=int),
    option("--rate", f"learning rate (default: {_MODEL.rate})", type=float),
    option(
        "--seed", f"seed of the split and the fit (default: {_MODEL.seed})", type=int
    ),
)
POLICY_OPTIONS = (
    option(
        "--threshold",
        "flat collateral below this risk",
        type=float,
        default=_POLICY.threshold,
    ),
    option(
        "--weight-min",
        "the risk's weight at the threshold",
        type=float,
        default=_POLICY.weight_min,
    ),
    option(
        "--weight-max",
        "the risk's weight at risk 1",
        type=float,
        default=_POLICY.weight_max,
    ),
)


def export_format_from_args(args: Namespace) -> ExportFormat:
    """Build an ``ExportFormat`` from the parsed ``FORMAT_OPTIONS``."""
    return ExportFormat(
        args.time_format, args.text_ids, args.relaxed, multiline=not args.single_line
    )


def period(args: Namespace) -> TrainingPeriod:
    """Build a ``TrainingPeriod`` from the parsed ``PERIOD_OPTIONS``."""
    return TrainingPeriod(args.cutoff, args.reference_date)


def policy_from_args(args: Namespace) -> CollateralPolicy:
    """Build a ``CollateralPolicy`` from the parsed ``POLICY_OPTIONS``."""
    return CollateralPolicy(args.threshold, args.weight_min, args.weight_max)


def model_settings(spark: SparkSession, args: Namespace) -> ModelSettings:
    """Build ``ModelSettings`` from the parsed ``MODEL_OPTIONS``. Individual flags override the settings file."""
    settings = config.STANDARD_MODEL
    if args.settings:
        folder, file_name = posixpath.split(args.settings)
        settings = ModelSettings(
            **HadoopFolder(spark, folder or ".").read_json(file_name)
        )
    overrides = {
        name: getattr(args, name) for name in ("trees", "depth", "rate", "seed")
    }
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def payments(
    spark: SparkSession, args: Namespace, folder: str, strict: bool = False
) -> DataFrame:
    """Load the payments given by ``PAYMENTS_OPTION``. CSV files are imported into ``<folder>/inputs``."""
    return inputs.load_payments(
        spark,
        args.payments,
        join_path(folder, "inputs"),
        strict,
        export_format_from_args(args),
    )


def accounts(spark: SparkSession, args: Namespace, folder: str) -> DataFrame:
    """Load the accounts given by ``ACCOUNTS_OPTION``. CSV files are imported into ``<folder>/inputs``."""
    return inputs.load_accounts(
        spark, args.accounts, join_path(folder, "inputs"), export_format_from_args(args)
    )


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows without truncating values."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)

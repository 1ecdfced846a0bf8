"""Commands that run the streaming jobs. Each processes the available data and exits unless ``--every`` is set."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from holdback.cli import options
from holdback.cli.options import (
    ACCOUNTS_OPTION,
    FORMAT_OPTIONS,
    INPUT_OPTIONS,
    MODEL_FOLDER_OPTION,
    POLICY_OPTIONS,
    TABLE_FOLDER_OPTION,
    command,
    option,
)
from holdback.jobs.scorers import compute_current_historical_rates
from holdback.sources.tables import SCHEMAS
from holdback.streaming import refunds, scores, vendors
from holdback.streaming.ingest import start_payment_ingest, watch_csv_files
from holdback.streaming.runner import watch_table

PAYMENT_STREAM_OPTION = option(
    "--payment-stream", "folder in which Parquet files of payments land", required=True
)
SCORE_STREAM_OPTION = option(
    "--score-stream", "folder in which Parquet files of scores land", required=True
)
STREAMING_OPTIONS = (
    TABLE_FOLDER_OPTION,
    option("--every", "keep running at this interval, such as '5 minutes'"),
    option("--files-per-batch", "most files to take in one batch", type=int),
)


@command(
    option("--inbox", "folder in which the files land", required=True),
    *FORMAT_OPTIONS,
    *STREAMING_OPTIONS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest payment CSV files from a landing folder, appending each record to a typed table exactly once."""
    lines = watch_csv_files(spark, args.inbox, args.files_per_batch)
    start_payment_ingest(
        lines, args.table_folder, args.every, options.export_format_from_args(args)
    ).awaitTermination()


@command(PAYMENT_STREAM_OPTION, *STREAMING_OPTIONS)
def watch_features(spark: SparkSession, args: Namespace) -> None:
    """Update each vendor's refund rate and trailing 30-day totals as payments arrive."""
    vendors.start_vendor_features(
        _read_payment_stream(spark, args), args.table_folder, args.every
    ).awaitTermination()


@command(
    PAYMENT_STREAM_OPTION,
    ACCOUNTS_OPTION,
    *FORMAT_OPTIONS,
    MODEL_FOLDER_OPTION,
    *STREAMING_OPTIONS,
)
def watch_risk(spark: SparkSession, args: Namespace) -> None:
    """Rescore vendors with the saved model as payments arrive."""
    payments = _read_payment_stream(spark, args)
    accounts = options.accounts(spark, args, args.table_folder)
    vendors.start_rescoring(
        payments, accounts, args.model_folder, args.table_folder, args.every
    ).awaitTermination()


@command(PAYMENT_STREAM_OPTION, ACCOUNTS_OPTION, *FORMAT_OPTIONS, *STREAMING_OPTIONS)
def watch_refunds(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily payment, refund and dispute totals per company type."""
    payments = _read_payment_stream(spark, args)
    accounts = options.accounts(spark, args, args.table_folder)
    refunds.start_daily_refunds(
        payments, accounts, args.table_folder, args.every
    ).awaitTermination()


@command(PAYMENT_STREAM_OPTION, *STREAMING_OPTIONS)
def watch_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain an alert table of vendors whose 30-day refunds exceed the maximum collateral."""
    refunds.start_refund_alerts(
        _read_payment_stream(spark, args), args.table_folder, args.every
    ).awaitTermination()


@command(SCORE_STREAM_OPTION, *INPUT_OPTIONS, *POLICY_OPTIONS, *STREAMING_OPTIONS)
def watch_collateral(spark: SparkSession, args: Namespace) -> None:
    """Update each vendor's collateral as external scores arrive."""
    folder = args.table_folder
    policy = options.policy_from_args(args)
    payments = options.payments(spark, args, folder, strict=True)
    accounts = options.accounts(spark, args, folder)
    historical_rates = compute_current_historical_rates(payments, accounts, policy)
    scores.start_collateral_updates(
        _read_score_stream(spark, args), historical_rates, folder, args.every, policy
    ).awaitTermination()


@command(SCORE_STREAM_OPTION, PAYMENT_STREAM_OPTION, *STREAMING_OPTIONS)
def watch_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Track payments and refunds in the 30 days after each external score."""
    score_feed = _read_score_stream(spark, args)
    payments = _read_payment_stream(spark, args)
    scores.start_score_outcomes(
        score_feed, payments, args.table_folder, args.every
    ).awaitTermination()


def _read_payment_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return watch_table(
        spark, args.payment_stream, SCHEMAS["payments"], args.files_per_batch
    )


def _read_score_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return watch_table(
        spark, args.score_stream, SCHEMAS["score_feed"], args.files_per_batch
    )


COMMANDS = (
    ingest,
    watch_features,
    watch_risk,
    watch_refunds,
    watch_alerts,
    watch_collateral,
    watch_outcomes,
)

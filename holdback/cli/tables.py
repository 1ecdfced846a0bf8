"""Commands that validate inputs and maintain stored tables. All are idempotent, so reruns do not double-count."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from holdback.cli import options
from holdback.cli.options import (
    ACCOUNTS_OPTION,
    FORMAT_OPTIONS,
    PAYMENTS_OPTION,
    TABLE_FOLDER_OPTION,
    command,
    option,
)
from holdback.jobs import upkeep
from holdback.operators.policy import get_vendor_collateral
from holdback.sources import exports
from holdback.sources.csv_records import read_records
from holdback.sources.files import join_path
from holdback.sources.inputs import load_payments, load_table, read_transactions
from holdback.sources.scratch import materialize
from holdback.sources.sinks import read_summary
from holdback.sources.stored_table import StoredTable
from holdback.streaming.ingest import replay_quarantine

FILES_OPTION = option("files", "payment CSV files, folders or globs", nargs="+")
BATCH_NAME_OPTION = option(
    "--name",
    "name of this delivery; one that has been applied before is skipped",
    required=True,
)


@command(
    FILES_OPTION,
    *FORMAT_OPTIONS,
    option(
        "--strict", "fail if any file holds something unreadable", action="store_true"
    ),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Count malformed records and missing timestamps per payment CSV file, listing failing files first."""
    export_format = options.export_format_from_args(args)
    parsed_records = exports.parse_records(
        read_records(spark, args.files, export_format.multiline), export_format.payments
    )
    validation_results = materialize(exports.validate_payment_files(parsed_records))
    options.show(validation_results.orderBy("passes_strict", "file_name"))
    if args.strict:
        exports.require_readable(validation_results)


@command(
    FILES_OPTION,
    *FORMAT_OPTIONS,
    TABLE_FOLDER_OPTION,
    option("--ledger", "Parquet data or table:<name> to start from; added once"),
)
def append_payments(spark: SparkSession, args: Namespace) -> None:
    """Append payment CSV files to the combined ledger, skipping paths already loaded, and reconcile by month."""
    combined_ledger = upkeep.CombinedLedger(spark, args.table_folder)
    import_folder = join_path(args.table_folder, "inputs")
    export_format = options.export_format_from_args(args)
    if args.ledger:
        combined_ledger.add_ledger(
            load_payments(
                spark, args.ledger, import_folder, export_format=export_format
            )
        )
    combined_ledger.add_files(
        read_transactions(
            spark,
            args.files,
            import_folder,
            export_format=export_format,
            with_path=True,
        )
    )
    options.show(combined_ledger.reconcile().orderBy("month_start", ascending=False))


@command(PAYMENTS_OPTION, *FORMAT_OPTIONS, TABLE_FOLDER_OPTION, BATCH_NAME_OPTION)
def update_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored lifetime features with one batch of payments."""
    payment_batch = options.payments(spark, args, args.table_folder)
    upkeep.LifetimeFeatures(spark, args.table_folder).apply(payment_batch, args.name)


@command(ACCOUNTS_OPTION, *FORMAT_OPTIONS, TABLE_FOLDER_OPTION, BATCH_NAME_OPTION)
def merge_accounts(spark: SparkSession, args: Namespace) -> None:
    """Merge an account snapshot into the account table and show row counts by change type."""
    account_table = upkeep.AccountTable(spark, args.table_folder)
    account_table.merge(options.accounts(spark, args, args.table_folder), args.name)
    options.show(account_table.table.read().groupBy("change_kind").count())


@command(
    option("--results-folder", "where a job wrote its summary", required=True),
    TABLE_FOLDER_OPTION,
    BATCH_NAME_OPTION,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a run's recommendations to the collateral table and show vendor counts by change type."""
    collateral_table = upkeep.CollateralTable(spark, args.table_folder)
    collateral_table.publish(
        get_vendor_collateral(read_summary(spark, args.results_folder)), args.name
    )
    options.show(collateral_table.changes(args.name).groupBy("change_kind").count())


@command(
    option(
        "--ledger", "Parquet data or table:<name>, with delivery dates", required=True
    ),
    TABLE_FOLDER_OPTION,
    option(
        "--first",
        "first snapshot, the first of a month",
        type=date.fromisoformat,
        required=True,
    ),
    option(
        "--last",
        "last snapshot; without it, only the first is written",
        type=date.fromisoformat,
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill point-in-time vendor features for each month start, overwriting only those snapshot dates."""
    ledger = load_table(spark, args.ledger)
    upkeep.backfill_monthly_features(
        ledger, args.table_folder, args.first, args.last or args.first
    )


@command(*FORMAT_OPTIONS, TABLE_FOLDER_OPTION)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess records quarantined by 'ingest' with relaxed parsing, and append recovered rows to its table."""
    replay_results = replay_quarantine(
        spark,
        args.table_folder,
        replace(options.export_format_from_args(args), relaxed=True),
    )
    options.show(replay_results.groupBy("outcome").count())


@command(option("tables", "folders of stored tables", nargs="+"))
def expired(spark: SparkSession, args: Namespace) -> None:
    """Print the expired data folders of stored tables, one per line. Nothing is deleted."""
    for folder in args.tables:
        for path in StoredTable(spark, folder).expired_parts():
            print(path)


COMMANDS = (
    validate,
    append_payments,
    update_features,
    merge_accounts,
    publish,
    backfill,
    replay,
    expired,
)

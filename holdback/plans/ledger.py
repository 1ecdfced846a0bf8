"""Queries that validate, union and filter the payment ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdback.columns import PAYMENT_COLUMNS, TRANSACTION_TIME
from holdback.config import STANDARD_WINDOWS
from holdback.jobs.upkeep import CombinedLedger
from holdback.operators import payments, quality
from holdback.sources import exports
from holdback.sources.csv_records import records_from_table
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.sinks import write_table
from holdback.sources.tables import read_table, read_tables


def validate_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payment exports parse cleanly and how many records lenient mode drops from each."""
    return exports.validate_payment_files(_parse_payment_exports(spark, data_dir)).drop(
        "most_record_lines"
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp string and the parsed timestamp for each exported payment record."""
    raw_times_df = exports.field_texts(
        _read_export_records(spark, data_dir), {TRANSACTION_TIME: "time_text"}
    )
    return payments.parse_event_time(
        raw_times_df.select(
            "record_id", "time_text", raw_times_df["time_text"].alias(TRANSACTION_TIME)
        )
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger and the exported payments to one table and reconcile it by month."""
    combined_ledger = CombinedLedger(
        spark, create_scratch_folder(spark, "combined-ledger")
    )
    combined_ledger.add_files(
        exports.accepted_rows(_parse_payment_exports(spark, data_dir))
    )
    combined_ledger.add_ledger(read_table(spark, data_dir, "payments"))
    return combined_ledger.reconcile()


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payments with a null transaction timestamp."""
    return payments.drop_undated(read_table(spark, data_dir, "payments"))


def split_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dated payments at the cutoff and write them to 'past' and 'future' partitions."""
    periods_df = payments.with_period_name(
        read_table(spark, data_dir, "payments").select(*PAYMENT_COLUMNS)
    )
    return write_table(
        periods_df,
        create_scratch_folder(spark, "periods"),
        "payments",
        partition_by=["period_name"],
    )


def history_before_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments used for scoring: those strictly before the latest timestamp."""
    return payments.filter_before_latest(read_table(spark, data_dir, "payments"))


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments in the 90-day lookback window, up to and including the latest timestamp."""
    payments_df = read_table(spark, data_dir, "payments")
    return payments.filter_lookback_window(
        payments_df, payments.latest_time(payments_df), STANDARD_WINDOWS.recent_days
    )


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's time range and the anchor timestamps of the training and scoring windows."""
    return payments.time_bounds(read_table(spark, data_dir, "payments"))


def payment_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, anomalous amounts and late-arriving payments by load month."""
    return quality.payment_quality_audit(read_table(spark, data_dir, "payments"))


def repeated_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment IDs and the amounts by which the duplicates inflate totals."""
    return quality.repeated_payment_ids(read_table(spark, data_dir, "payments"))


def late_payment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how payments loaded after the cutoff change the pre-cutoff features."""
    return quality.late_payment_restatement(read_table(spark, data_dir, "payments"))


def vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each vendor is included, dropped or duplicated in training and scoring."""
    return quality.vendor_coverage(
        *read_tables(spark, data_dir, "payments", "vendor_accounts", "fresh_accounts")
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of payment and refund amounts per company type."""
    return quality.approx_payment_quantiles(
        *read_tables(spark, data_dir, "payments", "fresh_accounts")
    )


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_from_table(read_table(spark, data_dir, "payment_csv"))


def _parse_payment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_records(
        _read_export_records(spark, data_dir), exports.STANDARD_FORMAT.payments
    )

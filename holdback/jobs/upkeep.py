"""Idempotent table maintenance jobs. Each can be rerun, even after a failure, without double counting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from holdback.columns import (
    LOADED_ON,
    TRANSACTION_MONTH,
    PAYMENT_AMOUNT,
    PAYMENT_COLUMNS,
    REFUND_AMOUNT,
    VENDOR_ID,
)
from holdback.functions.numbers import money_sum, null_to_zero
from holdback.operators import features
from holdback.operators.accounts import upsert_snapshot
from holdback.operators.payments import drop_undated, union_batches, with_month
from holdback.operators.policy import COLLATERAL_PERCENT
from holdback.operators.skew import lookup_join
from holdback.operators.timelines import build_monthly_snapshots
from holdback.sources.files import join_path
from holdback.sources.sinks import replace_partitions
from holdback.sources.small import collect_small
from holdback.sources.stored_table import IdempotencyKey, StoredTable

_CSV_APPEND_SOURCE = "csv files"


class CombinedLedger:
    """The union of the ledger and the payment CSV batches, partitioned by month. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, partition_by=[TRANSACTION_MONTH])
        self._files = StoredTable(spark, join_path(folder, "files"))

    def add_ledger(self, payments: DataFrame, batch_id: str = "ledger") -> None:
        """Append a typed payments table, at most once per ``batch_id``. Its rows have a null ``file_name``."""
        ledger_df = payments.select(
            *PAYMENT_COLUMNS, lit(None).cast("string").alias("file_name")
        )
        self.table.append(with_month(ledger_df), IdempotencyKey(batch_id))

    def add_files(self, valid_df: DataFrame) -> None:
        """Append the rows of all files not yet ingested, in a single commit.

        Files are identified by ``file_path``, or by ``file_name`` for archive table records, which have no path. Paths
        are first written to a manifest with this append's sequence number, and only count as ingested once the ledger
        has committed that number.
        """
        if "file_path" not in valid_df.columns:
            valid_df = valid_df.withColumn("file_path", col("file_name"))
        idempotency_key = IdempotencyKey(
            _CSV_APPEND_SOURCE, self.table.last_applied(_CSV_APPEND_SOURCE) + 1
        )
        incoming_files = valid_df.select(
            "file_path", lit(idempotency_key.sequence).alias("append_no")
        )
        committed_files = (
            [self._files.read().filter(col("append_no") < idempotency_key.sequence)]
            if self._files.exists()
            else []
        )
        manifest = (
            union_batches(incoming_files, *committed_files)
            .groupBy("file_path")
            .agg(F.min("append_no").alias("append_no"))
        )
        self._files.replace(manifest)

        new_files = self._files.read().filter(
            col("append_no") == idempotency_key.sequence
        )
        new_payments = lookup_join(valid_df, new_files, "file_path", "left_semi")
        self.table.append(
            with_month(new_payments.select(*PAYMENT_COLUMNS, "file_name")),
            idempotency_key,
        )

    def reconcile(self) -> DataFrame:
        """Return monthly row counts by source, vendor counts and amount totals; undated rows fall under a null month."""
        return (
            self.table.read()
            .groupBy(col(TRANSACTION_MONTH).alias("month_start"))
            .agg(
                count_if(col("file_name").isNull()).alias("ledger_rows"),
                count("file_name").alias("csv_rows"),
                count_distinct(VENDOR_ID).alias("vendor_count"),
                money_sum(null_to_zero(PAYMENT_AMOUNT)).alias("total_paid"),
                money_sum(null_to_zero(REFUND_AMOUNT)).alias("total_refunded"),
            )
        )


class AccountTable:
    """The latest account records of every vendor that has ever had an account."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, join_path(folder, "accounts"))
        self.vendorless = StoredTable(spark, join_path(folder, "vendorless"))

    def merge(self, snapshot: DataFrame, snapshot_name: str) -> None:
        """Upsert a snapshot by vendor, setting each row's ``change_kind``. Rows with a null vendor ID are quarantined."""
        idempotency_key = IdempotencyKey(snapshot_name)
        self.vendorless.append(
            snapshot.filter(col(VENDOR_ID).isNull()).withColumn(
                "snapshot", lit(snapshot_name)
            ),
            idempotency_key,
        )
        existing_df = (
            self.table.read().drop("change_kind")
            if self.table.exists()
            else snapshot.limit(0)
        )
        self.table.replace(upsert_snapshot(existing_df, snapshot), idempotency_key)


class LifetimeFeatures:
    """Per-vendor lifetime features, updated incrementally from payment batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, keys=[VENDOR_ID])

    def apply(self, payments: DataFrame, batch_id: str) -> None:
        """Apply a batch unless its ``batch_id`` was already applied. Only rows for vendors in the batch are rewritten."""
        if self.table.has_applied(IdempotencyKey(batch_id)):
            return
        # Means are not additive, so also store the count of amounts needed to recompute them.
        agg_exprs = (
            features.lifetime_feature_exprs(),
            features.date_range_exprs(),
            [F.sum("amounts").alias("num_amounts")],
        )
        totals = self.table.accumulate(
            features.compute_features(drop_undated(payments), *agg_exprs),
            counts=["num_transactions", "num_refunds", "num_disputes", "num_amounts"],
            money=["total_payment_usd", "total_refunded_usd"],
            highest=["max_payment", "last_txn_date"],
            lowest=["first_txn_date"],
        )
        self.table.upsert(
            totals.withColumns(features.lifetime_ratio_exprs(col("num_amounts"))),
            IdempotencyKey(batch_id),
        )

    def apply_by_load_year(self, payments: DataFrame) -> None:
        """Apply a finalized ledger as one batch per calendar year of ``loaded_on``."""
        years = sorted(
            year
            for (year,) in collect_small(
                payments.select(F.year(LOADED_ON)).distinct(), "years"
            )
        )
        for year in years:
            self.apply(
                payments.filter(
                    col(LOADED_ON).between(date(year, 1, 1), date(year, 12, 31))
                ),
                str(year),
            )
        if not self.table.exists():
            self.apply(payments, "empty ledger")

    def read(self) -> DataFrame:
        """Return each vendor's lifetime features and first and last payment timestamps."""
        return self.table.read().select(
            VENDOR_ID, *features.LIFETIME_FEATURES, *features.DATE_COLUMNS
        )


class CollateralTable:
    """The current collateral percentage for each vendor. Vendors are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, keys=[VENDOR_ID])

    def publish(self, collateral: DataFrame, run_name: str) -> None:
        """Upsert a run's percentages and record the previous values. Idempotent per ``run_name``."""
        updates = self.table.with_stored(collateral, [COLLATERAL_PERCENT]).select(
            VENDOR_ID,
            col("stored")[COLLATERAL_PERCENT].alias("previous_percent"),
            COLLATERAL_PERCENT,
            lit(run_name).alias("run_name"),
        )
        self.table.upsert(updates, IdempotencyKey(run_name))

    def changes(self, run_name: str) -> DataFrame:
        """Return each vendor's collateral and how it changed in ``run_name``, which must be the latest run."""
        is_carried_over = col("run_name") != run_name
        previous = col("previous_percent")
        current = col(COLLATERAL_PERCENT)
        change_kind = (
            when(is_carried_over, "carried")
            .when(previous.isNull(), "new")
            .when(current > previous, "raised")
            .when(current < previous, "lowered")
            .otherwise("same")
        )
        return self.table.read().select(
            VENDOR_ID,
            when(is_carried_over, current)
            .otherwise(previous)
            .alias("previous_percent"),
            current,
            change_kind.alias("change_kind"),
        )


def backfill_monthly_features(
    payments: DataFrame, folder: str, start_date: date, end_date: date
) -> DataFrame:
    """Write month-start snapshots to ``<folder>/snapshots``, overwriting exactly the requested date partitions."""
    snapshots = build_monthly_snapshots(payments, start_date, end_date)
    month_indices = range(
        12 * start_date.year + start_date.month - 1, 12 * end_date.year + end_date.month
    )
    partition_dates = [date(index // 12, index % 12 + 1, 1) for index in month_indices]
    return replace_partitions(
        snapshots, folder, "snapshots", "snapshot_date", partition_dates
    )

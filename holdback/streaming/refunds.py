"""Streaming refund monitoring: daily totals per company type and alerts per vendor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from holdback.columns import (
    COMPANY_TYPE,
    IS_DISPUTE,
    LOADED_ON,
    PAYMENT_AMOUNT,
    PAYMENT_ID,
    REFUND_AMOUNT,
    TRANSACTION_TIME,
    VENDOR_ID,
)
from holdback.config import STANDARD_POLICY, CollateralPolicy
from holdback.functions.numbers import money_sum, null_to_zero, refund_ratio
from holdback.functions.times import (
    timestamp_ntz_literal,
    month_start,
    next_month_start,
)
from holdback.operators.payments import (
    drop_undated,
    drop_null_vendors,
    collect_months,
    union_batches,
)
from holdback.operators.skew import prefilter_by_keys
from holdback.sources.files import join_path
from holdback.sources.scratch import materialize
from holdback.sources.stored_table import IdempotencyKey, StoredTable
from holdback.streaming.runner import start_batches

DAILY_TOTALS_TABLE = "daily_totals"
ALERTS_TABLE = "alerts"
STEP_TOTALS_TABLE = "steps"
# Sliding windows span three 10-day steps and slide by one step, aligned to 1970-01-01.
WINDOW_STEPS, SLIDE_DAYS = 3, 10

_STEP, _WINDOW = "step_start", "window_start"


def start_daily_refunds(
    payments: DataFrame,
    accounts: DataFrame,
    folder: str,
    every: str | None = None,
    late_days: int = 30,
) -> StreamingQuery:
    """Maintain totals per transaction date and company type in ``<folder>/daily_totals``.

    A vendor with several company types is assigned the minimum. Rows loaded more than ``late_days`` after their
    transaction date count only toward ``too_late_rows``. Lateness depends on the row's data, not on processing time.
    """
    keys = ["txn_date", COMPANY_TYPE]
    totals_table = StoredTable(
        payments.sparkSession, join_path(folder, DAILY_TOTALS_TABLE), keys
    )
    company_types = materialize(
        accounts.groupBy(VENDOR_ID).agg(F.min(COMPANY_TYPE).alias(COMPANY_TYPE))
    )
    txn_date = col(TRANSACTION_TIME).cast("date")
    is_on_time = datediff(LOADED_ON, txn_date) <= late_days
    agg_exprs = {
        "payment_rows": count_if(is_on_time),
        "total_paid": money_sum(when(is_on_time, col(PAYMENT_AMOUNT))),
        "total_refunded": money_sum(when(is_on_time, col(REFUND_AMOUNT))),
        "disputes": count_if(is_on_time & col(IS_DISPUTE)),
        "too_late_rows": count_if(~is_on_time),
    }

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # Pre-aggregate to avoid join skew: even the largest vendor contributes only one row per day.
        by_vendor = drop_undated(batch_df).groupBy(
            VENDOR_ID, txn_date.alias("txn_date")
        )
        by_vendor = by_vendor.agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        increments = by_vendor.join(
            prefilter_by_keys(company_types, batch_df, [VENDOR_ID]), VENDOR_ID, "left"
        ).select(*keys, *agg_exprs)
        count_cols = ["payment_rows", "disputes", "too_late_rows"]
        money_cols = ["total_paid", "total_refunded"]
        totals_table.upsert(
            totals_table.accumulate(increments, count_cols, money_cols), idempotency_key
        )

    return start_batches(payments, folder, process_batch, every)


def aggregate_step_totals(
    payments: DataFrame, slide_days: int = SLIDE_DAYS
) -> DataFrame:
    """Aggregate payments by vendor and step, the interval between the starts of consecutive sliding windows."""
    txn_date = col(TRANSACTION_TIME).cast("date")
    return (
        drop_undated(drop_null_vendors(payments))
        .groupBy(
            VENDOR_ID,
            date_sub(txn_date, pmod(unix_date(txn_date), slide_days)).alias(_STEP),
        )
        .agg(
            count(PAYMENT_ID).alias("txn_count"),
            money_sum(null_to_zero(PAYMENT_AMOUNT)).alias("total_paid"),
            money_sum(null_to_zero(REFUND_AMOUNT)).alias("total_refunded"),
        )
    )


def get_affected_windows(
    step_totals: DataFrame,
    window_steps: int = WINDOW_STEPS,
    slide_days: int = SLIDE_DAYS,
) -> DataFrame:
    """Return the distinct sliding windows per vendor that contain any of the given steps."""
    window_starts = array(
        *[date_sub(_STEP, slide_days * offset) for offset in range(window_steps)]
    )
    return step_totals.select(
        VENDOR_ID, explode(window_starts).alias(_WINDOW)
    ).distinct()


def aggregate_sliding_refund_totals(
    step_totals: DataFrame,
    windows: DataFrame,
    window_steps: int = WINDOW_STEPS,
    slide_days: int = SLIDE_DAYS,
) -> DataFrame:
    """Compute each window's totals and refund ratio from ``aggregate_step_totals`` output for any number of batches."""
    step_starts = array(
        *[date_add(_WINDOW, slide_days * offset) for offset in range(window_steps)]
    )
    total_paid = money_sum("total_paid")
    total_refunded = money_sum("total_refunded")
    return (
        windows.withColumn(_STEP, explode(step_starts))
        .hint("shuffle_hash")
        .join(step_totals, [VENDOR_ID, _STEP])
        .groupBy(VENDOR_ID, _WINDOW)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total_paid.alias("total_paid"),
            total_refunded.alias("total_refunded"),
            refund_ratio(total_refunded, total_paid).alias("refund_ratio"),
        )
    )


def start_refund_alerts(
    payments: DataFrame,
    folder: str,
    every: str | None = None,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Maintain alerts in ``<folder>/alerts`` for windows whose refund ratio exceeds the collateral cap.

    Late rows are always counted, so totals never expire. They are therefore logged to ``<folder>/steps``,
    partitioned by month, instead of being held in memory. An alert is retracted when later rows bring its window back
    under the threshold. Each batch reads only the affected months and writes only new, updated or
    retracted alerts.
    """
    spark = payments.sparkSession
    keys = [VENDOR_ID, _WINDOW]
    alerts_table = StoredTable(
        spark, join_path(folder, ALERTS_TABLE), keys, by_month_of=_WINDOW
    )
    step_log = StoredTable(
        spark, join_path(folder, STEP_TOTALS_TABLE), by_month_of=_STEP
    )
    alert_condition = (col("txn_count") >= policy.min_transactions) & (
        col("refund_ratio") > policy.cap
    )
    day = col("day")
    earliest_start = greatest(
        date_sub(day, WINDOW_STEPS * SLIDE_DAYS - 1), timestamp_ntz_literal(date.min)
    )

    def can_trigger_alert(refund_col: str) -> Column:
        # A window with no refunds has a ratio of 0, so it can only exceed a negative cap.
        return (col(refund_col) != 0) | lit(policy.cap < 0)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if step_log.has_applied(idempotency_key):
            return
        if step_log.last_applied(idempotency_key.source) < idempotency_key.sequence - 1:
            raise FileNotFoundError(
                f"the totals of earlier batches are not in {folder}; start over in a new folder"
            )
        txn_dates = materialize(
            drop_undated(batch_df)
            .select(col(TRANSACTION_TIME).cast("date").alias("day"))
            .distinct()
        )
        months = collect_months(txn_dates, earliest_start, day)
        vendors = materialize(batch_df.select(VENDOR_ID).distinct())

        step_totals = batch_totals = materialize(aggregate_step_totals(batch_df))
        candidate_steps = aggregate_step_totals(
            batch_df.filter(can_trigger_alert(REFUND_AMOUNT))
        )
        if step_log.exists():
            # A window's last step starts in the same month as the window or in the following month.
            prior_totals = step_log.read(
                collect_months(
                    txn_dates,
                    earliest_start,
                    least(next_month_start(day), timestamp_ntz_literal(date.max)),
                )
            )
            step_totals = step_totals.unionByName(prior_totals)
            candidate_steps = candidate_steps.unionByName(
                prior_totals.filter(can_trigger_alert("total_refunded"))
            )
        windows = get_affected_windows(
            candidate_steps.join(vendors, VENDOR_ID, "left_semi")
        )
        windows = windows.filter(month_start(col(_WINDOW)).isin(months))
        alerts = materialize(
            aggregate_sliding_refund_totals(step_totals, windows).filter(
                alert_condition
            )
        )

        if alerts_table.exists():
            existing_alerts = alerts_table.read(months)
            retracted_keys = (
                existing_alerts.join(alerts, keys, "left_anti")
                .join(vendors, VENDOR_ID, "left_semi")
                .select(*keys)
            )
            alerts = union_batches(alerts.subtract(existing_alerts), retracted_keys)
        # Append to the log last, so a batch replayed after a failure does not double count its own totals.
        alerts_table.upsert(alerts, idempotency_key, delete_where=isnull("txn_count"))
        step_log.append(batch_totals, idempotency_key)

    return start_batches(payments, folder, process_batch, every)

"""Input reconciliation for training and scoring runs: which records were used, and why the rest were excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from holdback.columns import TRANSACTION_TIME, VENDOR_ID
from holdback.config import DEFAULT_CUTOFF
from holdback.functions.numbers import money_sum
from holdback.functions.times import TimestampLike, timestamp_ntz_literal
from holdback.operators.activity import aggregate_payments
from holdback.operators.payments import latest_time, union_batches
from holdback.sources.small import create_small_df

TRAINING, SCORING = "training", "scoring"
PAYMENTS, ACCOUNTS = "payment_csv", "account_csv"
REJECTED = "rejected"
UNDATED = "undated"
USED = "used"


def reconcile_inputs(
    payments: DataFrame,
    accounts: DataFrame,
    rejected_counts: Mapping[str, int],
    runs: Sequence[str] = (TRAINING, SCORING),
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Summarize record counts, vendor counts and amounts by run, source and outcome.

    ``rejected_counts`` holds the number of records rejected upstream per source. An accepted payment is classified as
    'undated', 'no_vendor', 'unlabelled' (training only: its vendor was not active on both sides of the cutoff),
    'at_latest' (scoring only) or 'used'. An account is 'no_vendor', 'unmatched' (no used payment matches it) or 'used'.
    """
    event_time = col(TRANSACTION_TIME)
    latest = latest_time(payments) if SCORING in runs else None
    period_flags = (event_time < timestamp_ntz_literal(cutoff)).alias("is_past"), (
        event_time < timestamp_ntz_literal(latest)
    ).alias("is_history")
    # Pre-aggregate so that even the largest vendor has only a few rows in the per-vendor window.
    vendor_totals = union_batches(
        aggregate_payments(payments, VENDOR_ID, *period_flags).withColumn(
            "source_table", lit(PAYMENTS)
        ),
        accounts.groupBy(VENDOR_ID)
        .agg(F.count("*").alias("rows"))
        .withColumn("source_table", lit(ACCOUNTS)),
    )
    outcomes = array(
        *[
            struct(lit(run).alias("run_name"), _classify_outcome(run).alias("outcome"))
            for run in runs
        ]
    )
    accepted_df = (
        vendor_totals.withColumn("outcomes", outcomes)
        .select("*", inline("outcomes"))
        .groupBy("run_name", "source_table", "outcome")
        .agg(
            F.sum("rows").alias("record_count"),
            count_distinct(VENDOR_ID).alias("vendor_count"),
            money_sum("paid").alias("total_paid"),
            money_sum("refunded").alias("total_refunded"),
        )
    )
    rejected_rows = [
        (run, source, REJECTED, count)
        for run in runs
        for source, count in rejected_counts.items()
        if count
    ]
    schema = "run_name string, source_table string, outcome string, record_count bigint"
    return union_batches(
        accepted_df, create_small_df(payments.sparkSession, rejected_rows, schema)
    )


def _classify_outcome(run: str) -> Column:
    def vendor_has(condition: Column) -> Column:
        return count_if(condition).over(Window.partitionBy(VENDOR_ID)) > 0

    is_payment = col("source_table") == PAYMENTS
    is_past = col("is_past")
    is_history = col("is_history")
    if run == TRAINING:
        is_vendor_used = vendor_has(is_past) & vendor_has(~is_past)
        payment_outcome = when(is_vendor_used, USED).otherwise("unlabelled")
    else:
        is_vendor_used = vendor_has(is_history)
        payment_outcome = when(is_history, USED).otherwise("at_latest")
    return (
        when(is_payment & is_past.isNull(), UNDATED)
        .when(col(VENDOR_ID).isNull(), "no_vendor")
        .when(is_payment, payment_outcome)
        .when(is_vendor_used, USED)
        .otherwise("unmatched")
    )

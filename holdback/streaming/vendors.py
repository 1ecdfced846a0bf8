"""Streaming updates of vendor features and risk scores from payments.

Windows end at the latest event time of the whole stream, so a new payment can also affect other vendors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from holdback.columns import RISK, TRANSACTION_TIME, TOTAL_TYPE, VENDOR_ID
from holdback.config import TrailingWindow
from holdback.functions.numbers import refund_ratio
from holdback.functions.times import TimestampLike, days, timestamp_ntz_literal
from holdback.operators.accounts import select_account_attributes, join_accounts
from holdback.operators.activity import (
    MONEY_MEASURES,
    merge_activity,
    to_payment_activity,
)
from holdback.operators.feature_tables import build_current_features, encode_with_levels
from holdback.operators.features import get_window_feature_names
from holdback.operators.payments import (
    drop_undated,
    drop_null_vendors,
    get_two_latest_times,
    union_batches,
)
from holdback.operators.skew import find_hot_keys
from holdback.sources.files import join_path
from holdback.sources.model_store import ModelStore
from holdback.sources.scratch import cached, materialize
from holdback.sources.stored_table import IdempotencyKey, StoredTable
from holdback.streaming.runner import start_batches

ACTIVITY_TABLE = "activity"
IN_WINDOW = "in_window"
FEATURES_TABLE = "features"
SCORES_TABLE = "scores"


def start_vendor_features(
    payments: DataFrame, folder: str, every: str | None = None, window_days: int = 30
) -> StreamingQuery:
    """Maintain each vendor's lifetime totals, refund rate and trailing totals in ``<folder>/features``.

    Each micro-batch adds its payments to the totals and subtracts expired payments from the trailing totals,
    using a short log of in-window payments. Only vendors with new or expired payments are upserted.
    """
    spark = payments.sparkSession
    features_table = StoredTable(
        spark, join_path(folder, FEATURES_TABLE), keys=[VENDOR_ID]
    )
    window_log = StoredTable(spark, join_path(folder, IN_WINDOW))
    count_col, paid_col, refunded_col, disputes_col = window_features = (
        get_window_feature_names(TrailingWindow(window_days, window_days))
    )
    # Map each stored total to the activity measure it sums.
    lifetime_measures = {
        "num_transactions": "ids",
        "total_payment_usd": "paid",
        "total_refunded_usd": "refunded",
    }
    trailing_measures = {
        "window_rows": "rows",
        count_col: "amounts",
        paid_col: "paid",
        refunded_col: "refunded",
        disputes_col: "disputes",
    }
    count_cols = ["num_transactions", "window_rows", count_col, disputes_col]
    money_cols = ["total_payment_usd", "total_refunded_usd", paid_col, refunded_col]
    derived_cols = {
        "refund_rate": refund_ratio(
            col("total_refunded_usd"), col("total_payment_usd")
        ),
        **{name: when(col("window_rows") > 0, col(name)) for name in window_features},
    }

    def is_in_window(anchor: TimestampLike) -> Column:
        return col("last_time") >= timestamp_ntz_literal(anchor) - days(window_days)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        previous_anchor = features_table.notes().get("latest_time")
        current_anchor = batch_df.agg(
            greatest(F.max(TRANSACTION_TIME), timestamp_ntz_literal(previous_anchor))
        ).first()[0]
        activity_df = to_payment_activity(
            drop_undated(drop_null_vendors(batch_df)), VENDOR_ID
        )
        in_window_df = activity_df.filter(is_in_window(current_anchor)).select(
            VENDOR_ID, "last_time", *trailing_measures.values()
        )
        window_log.append(
            in_window_df,
            idempotency_key,
            shrink=lambda log_df: log_df.filter(is_in_window(previous_anchor)),
        )

        increments_df = activity_df.select(
            VENDOR_ID,
            col("last_time").alias("last_txn_date"),
            *[col(measure).alias(name) for name, measure in lifetime_measures.items()],
            *[
                when(is_in_window(current_anchor), col(measure)).alias(name)
                for name, measure in trailing_measures.items()
            ],
        )
        expired_df = window_log.read().filter(
            is_in_window(previous_anchor) & ~is_in_window(current_anchor)
        )
        retractions_df = expired_df.select(
            VENDOR_ID,
            *[
                (-col(measure)).alias(name)
                for name, measure in trailing_measures.items()
            ],
        )
        totals_df = features_table.accumulate(
            union_batches(increments_df, retractions_df),
            count_cols,
            money_cols,
            highest=["last_txn_date"],
        )
        features_table.upsert(
            totals_df.withColumns(derived_cols),
            idempotency_key,
            latest_time=current_anchor,
        )

    return start_batches(payments, folder, process_batch, every)


def start_rescoring(
    payments: DataFrame,
    accounts: DataFrame,
    model_folder: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain features and risk scores equivalent to batch scoring in ``<folder>/scores``.

    Recency changes for every vendor, so each micro-batch rescores all of them, reading a compacted activity
    table instead of the full ledger. The serving model and the accounts are read once, when the query starts.
    """
    spark = payments.sparkSession
    model, contract = ModelStore(spark, model_folder).load()
    activity_table = StoredTable(spark, join_path(folder, ACTIVITY_TABLE))
    scores_table = StoredTable(spark, join_path(folder, SCORES_TABLE))
    lookback_days = max(
        [
            contract.windows.recent_days,
            *(window.days for window in contract.windows.trailing),
        ]
    )
    accounts = materialize(select_account_attributes(accounts))
    levels = contract.vocabulary.found_in(accounts)
    hot_vendors = find_hot_keys(accounts, VENDOR_ID)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # Keep rows with a null vendor, because they also determine the window anchors.
        with cached(drop_undated(batch_df)) as dated_df:
            activity_df = _compact_activity(
                to_payment_activity(dated_df, VENDOR_ID), lookback_days
            )
            activity_table.append(
                activity_df,
                idempotency_key,
                shrink=lambda stored_df: _compact_activity(stored_df, lookback_days),
            )
        features_df = join_accounts(
            build_current_features(activity_table.read(), contract.windows),
            accounts,
            hot_vendors,
        )
        scored_df = model.predict(encode_with_levels(features_df, levels, contract))
        scores_table.replace(
            scored_df.select(VENDOR_ID, *contract.numeric_features, RISK),
            idempotency_key,
        )

    return start_batches(payments, folder, process_batch, every)


def _compact_activity(activity_df: DataFrame, lookback_days: int) -> DataFrame:
    """Aggregate activity older than the longest window into one row per vendor.

    Anchors only move forward, so those rows can never re-enter a window. Scoring excludes the latest timestamp,
    so the lookback is measured from the second latest. Newer rows must keep their exact timestamps, which leaves
    almost nothing to aggregate, so they pass through without a shuffle.
    """
    _, anchor = get_two_latest_times(activity_df, "last_time")
    is_expired = (
        lit(False)
        if anchor is None
        else col("last_time") < timestamp_ntz_literal(anchor) - days(lookback_days)
    )
    recent_df = activity_df.filter(~is_expired).withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in MONEY_MEASURES}
    )
    return merge_activity(activity_df.filter(is_expired), VENDOR_ID).unionByName(
        recent_df
    )

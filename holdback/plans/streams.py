"""Queries that replay the input tables through the streaming jobs and return the output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdback.columns import RISK, VENDOR_ID
from holdback.config import TrailingWindow
from holdback.operators.features import get_window_feature_names
from holdback.plans.collateral import historical_rate
from holdback.plans.modelling import create_trained_model_folder
from holdback.sources.files import join_path
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.stored_table import StoredTable
from holdback.sources.tables import read_table, table_path
from holdback.streaming import refunds, scores, vendors
from holdback.streaming.runner import replay


def stream_vendor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each vendor's lifetime refund rate and trailing 30-day totals from the payment stream."""
    features_df = run_stream_to_completion(
        spark,
        vendors.start_vendor_features,
        vendors.FEATURES_TABLE,
        _replay_table(spark, data_dir, "payments"),
    )
    trailing_columns = get_window_feature_names(TrailingWindow(30, 30))
    return features_df.select(
        VENDOR_ID, "num_transactions", "last_txn_date", "refund_rate", *trailing_columns
    )


def stream_rescore_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore vendors with a saved model as payments arrive on the stream."""
    payment_stream = _replay_table(spark, data_dir, "payments")
    accounts_df = read_table(spark, data_dir, "fresh_accounts")
    model_folder = create_trained_model_folder(spark, data_dir)
    scores_df = run_stream_to_completion(
        spark,
        vendors.start_rescoring,
        vendors.SCORES_TABLE,
        payment_stream,
        accounts_df,
        model_folder,
    )
    return scores_df.select(
        VENDOR_ID,
        "num_transactions",
        "refund_rate",
        "days_since_last_txn",
        "recent_txns",
        RISK,
    )


def stream_daily_refunds_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed payments, refunds and disputes by day and company type, counting very late rows separately."""
    payment_stream = _replay_table(spark, data_dir, "payments")
    accounts_df = read_table(spark, data_dir, "fresh_accounts")
    return run_stream_to_completion(
        spark,
        refunds.start_daily_refunds,
        refunds.DAILY_TOTALS_TABLE,
        payment_stream,
        accounts_df,
    )


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day sliding windows in which a vendor's refund ratio exceeds the maximum collateral rate."""
    return run_stream_to_completion(
        spark,
        refunds.start_refund_alerts,
        refunds.ALERTS_TABLE,
        _replay_table(spark, data_dir, "payments"),
    )


def stream_collateral_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each vendor's collateral from a score stream that contains duplicate and out-of-order events."""
    score_stream = _replay_table(spark, data_dir, "score_feed")
    historical_rates_df = historical_rate(spark, data_dir)
    return run_stream_to_completion(
        spark,
        scores.start_collateral_updates,
        scores.COLLATERAL_TABLE,
        score_stream,
        historical_rates_df,
    )


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the score and payment streams to aggregate payments and refunds in the 30 days after each score."""
    score_stream = _replay_table(spark, data_dir, "score_feed")
    payment_stream = _replay_table(spark, data_dir, "payments")
    return run_stream_to_completion(
        spark,
        scores.start_score_outcomes,
        scores.OUTCOMES_TABLE,
        score_stream,
        payment_stream,
    )


def run_stream_to_completion(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    table: str,
    *inputs: object,
) -> DataFrame:
    """Run a streaming job in a new scratch folder until all input is processed, then read the output ``table``."""
    output_folder = create_scratch_folder(spark, table)
    start(*inputs, output_folder).awaitTermination()
    return StoredTable(spark, join_path(output_folder, table)).read()


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(spark, table_path(data_dir, name))

"""Queries for vendor features and labels, from individual feature groups to the full training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdback.columns import LABEL, VENDOR_ID
from holdback.config import (
    BASIC_WINDOWS,
    DEFAULT_CUTOFF,
    DEFAULT_REFERENCE_DATE,
    STANDARD_PERIOD,
    STANDARD_WINDOWS,
    TRUE_WINDOWS,
    FeatureWindows,
    TrainingPeriod,
)
from holdback.jobs.training import write_training_table
from holdback.operators import accounts, contract, feature_tables, features, labels
from holdback.operators.payments import filter_before, filter_before_latest, latest_time
from holdback.plans.accounts import active_indicator_columns, round_trip_contract
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.sinks import write_table
from holdback.sources.tables import read_table, read_tables


def refund_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's net refunds on or after the cutoff and flag totals above 0."""
    return labels.build_period_labels(read_table(spark, data_dir, "payments"))


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vendor's payments, refunds and disputes before the cutoff."""
    return features.compute_lifetime_totals(_read_pre_cutoff_payments(spark, data_dir))


def refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's transaction count and refund rate as of the latest payment, as inputs to the policy."""
    return features.refund_rate(
        filter_before_latest(read_table(spark, data_dir, "payments"))
    )


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each vendor's last pre-cutoff payment and the days from its first payment to that one."""
    return features.recency(_read_pre_cutoff_payments(spark, data_dir))


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's payments per month before the cutoff."""
    return features.frequency(_read_pre_cutoff_payments(spark, data_dir))


def recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's date range, recency and frequency features from pre-cutoff payments."""
    feature_groups = (
        features.date_range_exprs(),
        features.recency_feature_exprs(DEFAULT_REFERENCE_DATE),
        features.frequency_feature_exprs(),
    )
    return features.compute_features(
        _read_pre_cutoff_payments(spark, data_dir), *feature_groups
    )


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's payment totals and refund ratio for the 90 days before the latest transaction timestamp."""
    payments_df = read_table(spark, data_dir, "payments")
    latest_txn_time = latest_time(payments_df)
    return features.compute_recent_activity(
        filter_before(payments_df, latest_txn_time), latest_txn_time
    )


def trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's totals over the last 7, 30, 90 and 120 days of the scoring history."""
    history_df = filter_before_latest(read_table(spark, data_dir, "payments"))
    return features.compute_trailing_window_totals(
        history_df, [window.days for window in TRUE_WINDOWS.trailing]
    )


def trailing_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``last_7_days_*`` training features, which span 30 days in the standard feature set."""
    return _build_standard_window_features(spark, data_dir, 7)


def trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``last_30_days_*`` training features."""
    return _build_standard_window_features(spark, data_dir, 30)


def trailing_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``last_90_days_*`` training features."""
    return _build_standard_window_features(spark, data_dir, 90)


def trailing_120d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``last_120_days_*`` training features."""
    return _build_standard_window_features(spark, data_dir, 120)


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all pre-cutoff payment feature groups, for both labelled and unlabelled vendors."""
    pre_cutoff_df = _read_pre_cutoff_payments(spark, data_dir)
    feature_group_dfs = features.build_feature_group_tables(
        pre_cutoff_df,
        features.lifetime_feature_exprs(),
        [
            *features.date_range_exprs(),
            *features.recency_feature_exprs(DEFAULT_REFERENCE_DATE),
            *features.frequency_feature_exprs(),
        ],
        features.recent_feature_exprs(
            DEFAULT_REFERENCE_DATE, STANDARD_WINDOWS.recent_days
        ),
        features.trailing_feature_exprs(
            latest_time(pre_cutoff_df), STANDARD_WINDOWS.trailing
        ),
    )
    return features.join_feature_groups(*feature_group_dfs)


def drop_non_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the vendor metadata columns from the joined feature groups."""
    return contract.drop_non_features(join_feature_blocks(spark, data_dir))


def join_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lifetime totals to the training accounts, giving one row per account or one with nulls if unmatched."""
    return accounts.join_accounts(
        lifetime_totals(spark, data_dir), read_table(spark, data_dir, "vendor_accounts")
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lifetime totals to the label, which is null for vendors with no payments on or after the cutoff."""
    return labels.join_labels(
        lifetime_totals(spark, data_dir), refund_labels(spark, data_dir)
    )


def keep_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals and labels for vendors active both before and after the cutoff."""
    return labels.filter_labelled(join_labels(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table with the standard features, along with its column list."""
    return _materialize_training_table(
        spark, data_dir, STANDARD_PERIOD, STANDARD_WINDOWS
    )


def training_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table with recency measured at the cutoff and a true 7-day window."""
    return _materialize_training_table(
        spark, data_dir, TrainingPeriod.as_of(DEFAULT_CUTOFF), TRUE_WINDOWS
    )


def basic_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table without trailing window features."""
    return _materialize_training_table(spark, data_dir, STANDARD_PERIOD, BASIC_WINDOWS)


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unlabelled scoring table as of the latest payment, with exactly the columns used in training."""
    saved_contract = round_trip_contract(spark, data_dir)
    scoring_df = feature_tables.scoring_table(
        *read_tables(spark, data_dir, "payments", "fresh_accounts"), saved_contract
    )
    written_df = write_table(
        scoring_df.select(*saved_contract.columns),
        create_scratch_folder(spark, "scoring-table"),
        "table",
    )
    return written_df.select(
        VENDOR_ID,
        *saved_contract.numeric_features,
        *active_indicator_columns(saved_contract.vocabulary),
    )


def _read_pre_cutoff_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_before(read_table(spark, data_dir, "payments"), DEFAULT_CUTOFF)


def _build_standard_window_features(
    spark: SparkSession, data_dir: str, label: int
) -> DataFrame:
    windows = [window for window in STANDARD_WINDOWS.trailing if window.label == label]
    return features.trailing_windows(
        _read_pre_cutoff_payments(spark, data_dir), windows
    )


def _materialize_training_table(
    spark: SparkSession, data_dir: str, period: TrainingPeriod, windows: FeatureWindows
) -> DataFrame:
    payments_df, accounts_df = read_tables(
        spark, data_dir, "payments", "vendor_accounts"
    )
    written_df, fitted_contract = write_training_table(
        payments_df,
        accounts_df,
        create_scratch_folder(spark, "training-table"),
        period,
        windows,
    )
    return written_df.select(
        VENDOR_ID,
        *fitted_contract.numeric_features,
        *active_indicator_columns(fitted_contract.vocabulary),
        LABEL,
    )

"""Queries that compute vendor features and labels over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdback.jobs.upkeep import LifetimeFeatures, backfill_monthly_features
from holdback.operators import timelines
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.tables import read_table

FIRST_SNAPSHOT = date(2023, 1, 1)
LAST_SNAPSHOT = date(2024, 12, 1)
# Quarter start dates from January 2022 to July 2024.
QUARTERLY_CUTOFFS = [
    date(2022 + quarter // 4, 1 + 3 * (quarter % 4), 1) for quarter in range(11)
]


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time vendor features for each month start of 2023 and 2024, using only data loaded by then."""
    payments_df = read_table(spark, data_dir, "payments")
    return backfill_monthly_features(
        payments_df,
        create_scratch_folder(spark, "backfill"),
        FIRST_SNAPSHOT,
        LAST_SNAPSHOT,
    )


def rolling_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's trailing 7, 30, 90 and 120-day totals for every day on which it has a transaction."""
    return timelines.rolling_daily_windows(read_table(spark, data_dir, "payments"))


def walk_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label vendors at the start of each quarter based on refunds in the next 120 days."""
    return timelines.walk_forward_labels(
        read_table(spark, data_dir, "payments"), QUARTERLY_CUTOFFS
    )


def incremental_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lifetime vendor features into a stored table, one batch per load year."""
    feature_table = LifetimeFeatures(
        spark, create_scratch_folder(spark, "lifetime-features")
    )
    feature_table.apply_by_load_year(read_table(spark, data_dir, "payments"))
    return feature_table.read()


def cohort_refund_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund curves by vendor tenure, with cohorts defined by month of first payment."""
    return timelines.cohort_refund_curves(read_table(spark, data_dir, "payments"))


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and refunding vendors per month, and of active vendors over three months."""
    return timelines.approx_active_vendors(read_table(spark, data_dir, "payments"))

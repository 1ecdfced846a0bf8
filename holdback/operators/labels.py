"""Training labels: whether a vendor refunds money after the cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from holdback.columns import LABEL, VENDOR_ID
from holdback.config import STANDARD_PERIOD, TrainingPeriod
from holdback.operators.activity import aggregate_payments
from holdback.operators.payments import (
    filter_before,
    drop_null_vendors,
    split_at_cutoff,
)


def refund_flag(refunded: Column) -> Column:
    """Return 1 if the net refunded amount is positive, else 0. A reversal can therefore cancel a refund."""
    return (refunded > 0).cast("int").alias(LABEL)


def build_refund_labels(future_payments: DataFrame) -> DataFrame:
    """Label each vendor in ``future_payments``. Other vendors are omitted rather than labelled 0."""
    refunded = col("refunded")
    totals = aggregate_payments(drop_null_vendors(future_payments), VENDOR_ID)
    return totals.select(
        VENDOR_ID, refunded.alias("future_refunded"), refund_flag(refunded)
    )


def build_period_labels(
    payments: DataFrame, period: TrainingPeriod = STANDARD_PERIOD
) -> DataFrame:
    """Build the refund labels for a training period."""
    _, future_payments = split_at_cutoff(payments, period.cutoff)
    return build_refund_labels(
        filter_before(future_payments, period.label_end)
        if period.label_end
        else future_payments
    )


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join labels to per-vendor features. Unlabelled vendors get a null label."""
    return features.join(labels.select(VENDOR_ID, LABEL), VENDOR_ID, "left")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(col(LABEL).isNotNull())

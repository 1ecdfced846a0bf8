"""Payment activity: mergeable aggregates over a set of payments.

Batch features, incremental tables and streams all build on these aggregates, so their metrics are consistent.

=============  ==========================================================
``rows``       payment rows, including duplicates
``ids``        rows with a payment id
``amounts``    rows with a payment amount
``refunds``    rows with a refund above 0
``disputes``   rows flagged as disputed
``paid``       sum of the amounts paid, nulls as 0
``refunded``   sum of the amounts refunded, nulls as 0, net of reversals
``largest``    highest amount paid, null if there is none
``first_time`` earliest payment time
``last_time``  latest payment time
=============  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdback.columns import (
    IS_DISPUTE,
    PAYMENT_AMOUNT,
    PAYMENT_ID,
    REFUND_AMOUNT,
    TRANSACTION_TIME,
    TOTAL_TYPE,
)
from holdback.functions.numbers import money_sum, null_to_zero, sum_where, indicator

COUNT_MEASURES = ("rows", "ids", "amounts", "refunds", "disputes")
MONEY_MEASURES = ("paid", "refunded")
MEASURES = (*COUNT_MEASURES, *MONEY_MEASURES, "largest", "first_time", "last_time")


def to_payment_activity(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert each payment to a row of the given keys and its activity measures."""
    return payments.select(
        *keys,
        lit(1).cast("long").alias("rows"),
        indicator(col(PAYMENT_ID).isNotNull()).alias("ids"),
        indicator(col(PAYMENT_AMOUNT).isNotNull()).alias("amounts"),
        indicator(col(REFUND_AMOUNT) > 0).alias("refunds"),
        indicator(col(IS_DISPUTE).cast("boolean")).alias("disputes"),
        null_to_zero(PAYMENT_AMOUNT).alias("paid"),
        null_to_zero(REFUND_AMOUNT).alias("refunded"),
        col(PAYMENT_AMOUNT).alias("largest"),
        col(TRANSACTION_TIME).alias("first_time"),
        col(TRANSACTION_TIME).alias("last_time"),
    )


def total_refunded() -> Column:
    """Return an aggregate expression for the net amount refunded. Most rows have no refund and are skipped for speed."""
    return null_to_zero(sum_where("refunded", "refunded != 0")).cast(TOTAL_TYPE)


def merge_activity(activity: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge activity by key. Partial aggregation mitigates skew from hot keys, and unused measures are pruned."""
    return activity.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in COUNT_MEASURES],
        money_sum("paid").alias("paid"),
        total_refunded().alias("refunded"),
        F.max("largest").alias("largest"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def aggregate_payments(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate payments into activity measures by key."""
    activity = to_payment_activity(payments, *keys)
    return merge_activity(activity, *activity.columns[: len(keys)])

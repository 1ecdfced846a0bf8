"""Operators that join external risk scores to labels and payment outcomes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from holdback.columns import LABEL, RISK, SCORE, SCORED_AT, TRANSACTION_TIME, VENDOR_ID
from holdback.config import STANDARD_POLICY
from holdback.functions.numbers import (
    is_probability,
    money_sum,
    null_to_zero,
    refund_ratio,
)
from holdback.functions.times import days, month_start
from holdback.operators.accounts import get_vendor_types
from holdback.operators.activity import merge_activity, to_payment_activity
from holdback.operators.labels import refund_flag
from holdback.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    with_running_aggregates,
)
from holdback.operators.payments import drop_undated, drop_null_vendors
from holdback.operators.skew import salted_join, get_hot_key_threshold, find_hot_keys
from holdback.sources.scratch import materialize

OUTCOME_HORIZON_DAYS = 30

_TOTAL_COLUMNS = ("rows", "paid", "refunded")
# ``rows`` is null for non-payment events and nulls sort first, so those events precede payments with the same timestamp.
_TIMELINE_ORDER = (TRANSACTION_TIME, "rows")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop scores that are null, NaN or outside [0, 1]."""
    return scores.filter(is_probability(col(SCORE)))


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Keep the highest valid score for each vendor and timestamp."""
    return (
        filter_valid_scores(scores)
        .groupBy(VENDOR_ID, SCORED_AT)
        .agg(F.max(SCORE).alias(SCORE))
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return each vendor's latest valid score as its risk, with a count of valid scores. Ties use the highest score."""
    latest = F.max(struct(SCORED_AT, SCORE))
    return (
        filter_valid_scores(scores)
        .groupBy(VENDOR_ID)
        .agg(
            latest[SCORED_AT].alias(SCORED_AT),
            count("*").alias("scores_seen"),
            latest[SCORE].alias(RISK),
        )
    )


def label_scores(
    scores: DataFrame, labels: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Build evaluation rows by joining valid scores, renamed to the risk column, to ``labels`` on vendor ID."""
    return salted_join(
        filter_valid_scores(scores).withColumnRenamed(SCORE, RISK),
        labels,
        VENDOR_ID,
        hot_rows=hot_rows,
    )


def label_scores_by_type(
    scores: DataFrame, labels: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one evaluation row per score and vendor company type.

    The join fans out each score by the vendor's number of types, so the hot key threshold is lowered to compensate.
    """
    vendor_types = materialize(get_vendor_types(accounts))
    max_types_per_vendor = (
        vendor_types.groupBy(VENDOR_ID).count().agg(F.max("count")).first()[0] or 1
    )
    hot_rows = math.ceil(
        get_hot_key_threshold(scores.sparkSession) / max_types_per_vendor
    )
    return label_scores(scores, labels.join(vendor_types, VENDOR_ID), hot_rows)


def join_scores_as_of(
    payments: DataFrame, scores: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Return payment totals by vendor and timestamp with the latest score as of that time, or null if there is none.

    The as-of join is sort-based, so a payment is never paired with more than one score.
    """
    score_events = deduplicate_scores(scores).select(
        VENDOR_ID,
        col(SCORED_AT).alias(TRANSACTION_TIME),
        struct(SCORED_AT, SCORE).alias("latest"),
    )
    timeline = with_running_aggregates(
        _build_timeline(payments, score_events, hot_rows),
        [VENDOR_ID],
        _TIMELINE_ORDER,
        ["latest"],
        F.max,
    )
    return timeline.filter(col("rows").isNotNull()).select(
        VENDOR_ID, TRANSACTION_TIME, *_TOTAL_COLUMNS, f"running_latest.{SCORE}"
    )


def refunds_by_risk_in_force(
    payments: DataFrame, scores: DataFrame, threshold: float = STANDARD_POLICY.threshold
) -> DataFrame:
    """Aggregate payments and refunds by month and risk band at payment time: 'unscored', 'low' or 'high'."""
    score = col(SCORE)
    risk_band = (
        when(score.isNull(), "unscored")
        .when(score < threshold, "low")
        .otherwise("high")
    )
    total_paid = money_sum("paid")
    total_refunded = money_sum("refunded")
    vendor_totals = (
        join_scores_as_of(payments, scores)
        .groupBy(
            month_start(col(TRANSACTION_TIME)).alias("month_start"),
            risk_band.alias("risk_band"),
            VENDOR_ID,
        )
        .agg(
            F.sum("rows").alias("rows"),
            total_paid.alias("paid"),
            total_refunded.alias("refunded"),
            F.sum(score * col("rows")).alias("score_sum"),
        )
    )
    return vendor_totals.groupBy("month_start", "risk_band").agg(
        F.sum("rows").alias("payment_rows"),
        count("*").alias("vendor_count"),
        total_paid.alias("total_paid"),
        total_refunded.alias("total_refunded"),
        refund_ratio(total_refunded, total_paid).alias("refund_rate"),
        (F.sum("score_sum") / F.sum("rows")).alias("mean_score"),
    )


def compute_score_outcomes(
    scores: DataFrame,
    payments: DataFrame,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Return payment totals and a refund label for each valid score that has payments within its horizon."""
    totals = compute_horizon_totals(
        deduplicate_scores(scores), payments, horizon_days, hot_rows
    )
    return totals.withColumn(LABEL, refund_flag(col("total_refunded")))


def compute_horizon_totals(
    scores: DataFrame,
    payments: DataFrame,
    horizon_days: int,
    hot_rows: int | None = None,
) -> DataFrame:
    """Sum the vendor's payments over the ``horizon_days`` from each score. Scores must be unique per vendor and time.

    Each total is the vendor's running sum at the end of the horizon minus the running sum at its start, so the
    cost does not grow with the number of overlapping horizons that contain a payment.
    """
    horizon_start = struct(
        col(SCORED_AT).alias(TRANSACTION_TIME), lit(-1).alias("sign")
    )
    horizon_end = struct(
        (col(SCORED_AT) + days(horizon_days)).alias(TRANSACTION_TIME),
        lit(1).alias("sign"),
    )
    boundaries = scores.select(
        VENDOR_ID, SCORED_AT, SCORE, inline(array(horizon_start, horizon_end))
    )
    timeline = with_running_aggregates(
        _build_timeline(payments, boundaries, hot_rows),
        [VENDOR_ID],
        _TIMELINE_ORDER,
        _TOTAL_COLUMNS,
    )

    signed_totals = {name: null_to_zero(f"running_{name}") for name in _TOTAL_COLUMNS}
    signed_totals = {
        name: when(col("sign") < 0, -total).otherwise(total)
        for name, total in signed_totals.items()
    }
    outcomes = (
        timeline.filter(col("sign").isNotNull())
        .groupBy(VENDOR_ID, SCORED_AT, SCORE)
        .agg(
            F.sum(signed_totals["rows"]).alias("payment_rows"),
            money_sum(signed_totals["paid"]).alias("total_paid"),
            money_sum(signed_totals["refunded"]).alias("total_refunded"),
        )
    )
    return outcomes.filter(col("payment_rows") > 0)


def _build_timeline(payments: DataFrame, events: DataFrame, hot_rows: int) -> DataFrame:
    """Union payments with other events. Hot vendors are pre-aggregated by timestamp and split into even range slices."""
    activity = to_payment_activity(
        drop_undated(drop_null_vendors(payments)), VENDOR_ID, TRANSACTION_TIME
    )

    def union_with_events(totals: DataFrame, vendor_filter: Column) -> DataFrame:
        return (
            totals.select(VENDOR_ID, TRANSACTION_TIME, *_TOTAL_COLUMNS)
            .unionByName(events, allowMissingColumns=True)
            .filter(vendor_filter)
        )

    hot_keys = [
        *find_hot_keys(activity, VENDOR_ID, hot_rows),
        *find_hot_keys(events, VENDOR_ID, hot_rows),
    ]
    is_hot = col(VENDOR_ID).isin(hot_keys)
    timeline = union_with_events(activity, ~is_hot).withColumn(
        SLICE_COL, lit(None).cast("long")
    )
    if not hot_keys:
        return timeline
    return timeline.unionByName(
        assign_range_slices(
            union_with_events(
                merge_activity(activity, VENDOR_ID, TRANSACTION_TIME), is_hot
            ),
            VENDOR_ID,
            TRANSACTION_TIME,
        )
    )

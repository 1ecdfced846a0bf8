"""Time-series features and labels for vendors.

Payments are pre-aggregated by vendor and day or month, so a vendor's window partition holds at most one row
per calendar period, regardless of its payment volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    month,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from holdback.columns import (
    LOADED_ON,
    REFUND_AMOUNT,
    TRANSACTION_TIME,
    TOTAL_TYPE,
    VENDOR_ID,
)
from holdback.config import STANDARD_WINDOWS
from holdback.functions.numbers import money_sum, null_to_zero, refund_ratio
from holdback.functions.times import elapsed_days, month_start, next_month_start
from holdback.operators.activity import MONEY_MEASURES, aggregate_payments
from holdback.operators.labels import refund_flag
from holdback.operators.payments import filter_before, drop_undated, drop_null_vendors

ROLLING_WINDOW_DAYS = (7, 30, 90, 120)
# 2^14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
SNAPSHOT_ROWS_PER_TASK = 500_000


def rolling_daily_windows(
    payments: DataFrame,
    window_days: Sequence[int] = ROLLING_WINDOW_DAYS,
    count_window_days: int = 30,
) -> DataFrame:
    """Compute rolling totals for each vendor and active day, over calendar-day windows that include that day."""
    daily = aggregate_payments(
        _filter_valid_payments(payments),
        VENDOR_ID,
        col(TRANSACTION_TIME).cast("date").alias("txn_date"),
    )
    daily = daily.withColumn("day", unix_date("txn_date"))
    vendor_window = Window.partitionBy(VENDOR_ID).orderBy("day")

    def rolling_sum(measure: str, num_days: int) -> Column:
        # Subtract two cumulative sums: Spark recomputes a sliding frame per row but updates an expanding one incrementally.
        cumulative_sum = F.sum(measure).over(
            vendor_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        return cumulative_sum - null_to_zero(
            F.sum(measure).over(
                vendor_window.rangeBetween(Window.unboundedPreceding, -num_days)
            )
        )

    amount_columns = [
        rolling_sum(measure, num_days).cast(TOTAL_TYPE).alias(f"{measure}_{num_days}d")
        for num_days in window_days
        for measure in ("paid", "refunded")
    ]
    return daily.select(
        VENDOR_ID,
        "txn_date",
        *amount_columns,
        rolling_sum("amounts", count_window_days).alias(
            f"txn_count_{count_window_days}d"
        ),
        rolling_sum("disputes", count_window_days).alias(
            f"disputes_{count_window_days}d"
        ),
    )


def build_monthly_snapshots(
    payments: DataFrame,
    first_month: date,
    last_month: date,
    recent_days: int = STANDARD_WINDOWS.recent_days,
    task_rows: int = SNAPSHOT_ROWS_PER_TASK,
) -> DataFrame:
    """Build point-in-time vendor features at each month start from ``first_month`` to ``last_month``.

    Each snapshot uses only the payments loaded by its date. A payment changes its vendor's features twice: in
    the first snapshot that includes it, and in the one where it leaves the recent window. Snapshots are
    cumulative sums of those deltas, so the ledger is aggregated only once.

    A few deltas explode into one row per month, which Spark cannot predict from the shuffle size. Vendors are
    therefore counted first and repartitioned so that each task outputs at most about ``task_rows`` rows.
    """
    if first_month.day != 1 or last_month.day != 1 or first_month > last_month:
        raise ValueError(
            f"snapshots run from one first of a month to a later one, got {first_month} and {last_month}"
        )
    loaded_by = next_month_start(date_sub(LOADED_ON, 1))
    known_from = greatest(
        next_month_start(col(TRANSACTION_TIME)), loaded_by, lit(first_month)
    )
    stale_from = next_month_start(
        date_add(col(TRANSACTION_TIME).cast("date"), recent_days)
    )
    loaded_payments = drop_null_vendors(filter_before(payments, last_month)).filter(
        col(LOADED_ON) <= last_month
    )
    # ``stale_from`` is null for payments that are never recent, so a vendor's older history aggregates to one row.
    month_columns = known_from.alias("known_from"), when(
        stale_from > known_from, stale_from
    ).alias("stale_from")
    num_snapshots = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    num_vendors = loaded_payments.agg(approx_count_distinct(VENDOR_ID)).first()[0]
    num_partitions = max(
        math.ceil(num_vendors * num_snapshots / task_rows),
        payments.sparkSession.sparkContext.defaultParallelism,
    )
    activity = aggregate_payments(
        loaded_payments, VENDOR_ID, *month_columns
    ).repartition(num_partitions, VENDOR_ID)

    is_ever_recent = col("stale_from").isNotNull()
    arrival = struct(
        col("known_from").alias("month"), is_ever_recent.cast("int").alias("recency")
    )
    expiry = struct(col("stale_from").alias("month"), lit(-1).alias("recency"))
    events = activity.select("*", inline(array(arrival, expiry))).filter(
        col("month") <= last_month
    )
    is_arrival = col("recency") >= 0
    recency = col("recency")
    delta_exprs = {
        name: when(is_arrival, col(name))
        for name in ("ids", "disputes", *MONEY_MEASURES)
    }
    for name in ("rows", "ids", *MONEY_MEASURES):
        delta_exprs[f"recent_{name}"] = when(recency > 0, col(name)).when(
            recency < 0, -col(name)
        )
    monthly_deltas = events.groupBy(VENDOR_ID, "month").agg(
        *[
            (money_sum if name.endswith(MONEY_MEASURES) else F.sum)(value).alias(name)
            for name, value in delta_exprs.items()
        ],
        F.max(when(is_arrival, col("last_time"))).alias("last_time"),
    )

    vendor_window = Window.partitionBy(VENDOR_ID).orderBy("month")
    cumulative_window = vendor_window.rowsBetween(Window.unboundedPreceding, 0)
    valid_until = coalesce(
        add_months(lead("month").over(vendor_window), -1), lit(last_month)
    )
    running_totals = monthly_deltas.select(
        VENDOR_ID,
        sequence("month", valid_until, expr("INTERVAL 1 MONTH")).alias("months"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in delta_exprs],
        F.max("last_time").over(cumulative_window).alias("last_time"),
    )
    snapshot_date = col("snapshot_date")
    has_recent_payments = col("recent_rows") > 0
    return running_totals.withColumn("snapshot_date", explode("months")).select(
        snapshot_date,
        VENDOR_ID,
        col("ids").alias("num_transactions"),
        col("paid").cast(TOTAL_TYPE).alias("total_payment_usd"),
        col("refunded").cast(TOTAL_TYPE).alias("total_refunded_usd"),
        refund_ratio(col("refunded"), col("paid")).alias("refund_rate"),
        col("disputes").alias("num_disputes"),
        elapsed_days(col("last_time"), snapshot_date.cast("timestamp_ntz")).alias(
            "days_since_last_txn"
        ),
        when(has_recent_payments, col("recent_ids")).alias("recent_txns"),
        when(has_recent_payments, col("recent_paid"))
        .cast(TOTAL_TYPE)
        .alias("recent_total_paid"),
        when(has_recent_payments, col("recent_refunded"))
        .cast(TOTAL_TYPE)
        .alias("recent_refunds"),
    )


def walk_forward_labels(
    payments: DataFrame, cutoffs: Sequence[date], horizon_days: int = 120
) -> DataFrame:
    """Label vendors at each cutoff by their refunds in the following ``horizon_days``. Horizons may overlap.

    A vendor needs a payment before the cutoff and one within the horizon. Payments are first aggregated into
    buckets between consecutive horizon boundaries, so only the bucket totals are replicated for each relevant cutoff.
    """
    boundaries = sorted(
        {*cutoffs, *(cutoff + timedelta(horizon_days) for cutoff in cutoffs)}
    )
    bucket_end = coalesce(
        *[
            when(col(TRANSACTION_TIME).cast("date") < boundary, lit(boundary))
            for boundary in boundaries
        ]
    )
    bucket_totals = aggregate_payments(
        drop_null_vendors(filter_before(payments, boundaries[-1])),
        VENDOR_ID,
        bucket_end.alias("ends_on"),
    )

    cutoff = col("cutoff_date")
    ends_on = col("ends_on")
    is_before_cutoff = ends_on <= cutoff
    horizon_refunded = money_sum(when(~is_before_cutoff, col("refunded")))
    return (
        bucket_totals.repartition(VENDOR_ID)
        .withColumn("cutoff_date", explode(lit(sorted(set(cutoffs)))))
        .filter(ends_on <= date_add(cutoff, horizon_days))
        .groupBy(cutoff, VENDOR_ID)
        .agg(
            F.sum(when(is_before_cutoff, col("ids"))).alias("past_transactions"),
            money_sum(when(~is_before_cutoff, col("paid"))).alias("horizon_paid"),
            horizon_refunded.alias("horizon_refunded"),
            refund_flag(horizon_refunded),
        )
        .dropna(subset=["past_transactions", "horizon_paid"])
    )


def cohort_refund_curves(payments: DataFrame) -> DataFrame:
    """Aggregate payments and refunds by vendor cohort (month of first payment) and cohort age in months."""
    monthly = aggregate_payments(
        _filter_valid_payments(payments),
        VENDOR_ID,
        month_start(col(TRANSACTION_TIME)).alias("month"),
    )
    cohort_month = F.min("month").over(Window.partitionBy(VENDOR_ID))
    cohort_age = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    curves = (
        monthly.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_vendors"),
            count_if(col("refunded") > 0).alias("refunding_vendors"),
            money_sum("paid").alias("total_paid"),
            money_sum("refunded").alias("total_refunded"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cumulative_rate = refund_ratio(
        F.sum("total_refunded").over(cumulative_window),
        F.sum("total_paid").over(cumulative_window),
    )
    return curves.select(
        "cohort_month",
        "months_since",
        first("active_vendors").over(cumulative_window).alias("cohort_size"),
        "active_vendors",
        "refunding_vendors",
        "total_paid",
        "total_refunded",
        cumulative_rate.alias("cumulative_refund_rate"),
    )


def approx_active_vendors(payments: DataFrame) -> DataFrame:
    """Estimate distinct active and refunding vendors per month, and active vendors over a rolling three months.

    The three-month count merges the monthly HyperLogLog sketches, so vendor IDs are never shuffled.
    """
    monthly_sketches = (
        _filter_valid_payments(payments)
        .groupBy(month_start(col(TRANSACTION_TIME)).alias("month_start"))
        .agg(
            count("*").alias("payment_rows"),
            hll_sketch_agg(VENDOR_ID, SKETCH_BITS).alias("active"),
            hll_sketch_agg(
                when(col(REFUND_AMOUNT) > 0, col(VENDOR_ID)), SKETCH_BITS
            ).alias("refunding"),
        )
    )
    is_current_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(lit([0, 1, 2])))
        .groupBy(add_months("month_start", "months_later").alias("month_start"))
        .agg(
            F.sum(when(is_current_month, col("payment_rows"))).alias("payment_rows"),
            F.max(when(is_current_month, hll_sketch_estimate("active"))).alias(
                "active_vendors"
            ),
            F.max(when(is_current_month, hll_sketch_estimate("refunding"))).alias(
                "refunding_vendors"
            ),
            hll_sketch_estimate(hll_union_agg("active")).alias("active_vendors_3m"),
        )
        .filter(col("payment_rows").isNotNull())
    )


def _filter_valid_payments(payments: DataFrame) -> DataFrame:
    return drop_undated(drop_null_vendors(payments))

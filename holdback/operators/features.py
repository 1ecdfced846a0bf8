"""Per-vendor payment features.

Each feature group is a list of aggregate expressions over activity rows. A group can be computed on its own, but
``build_vendor_features`` evaluates them all in one aggregation, so the payments are shuffled once. All-null
amounts sum to 0, whereas all of a window's features are null if the vendor has no rows in it. Ratios reference
the preceding totals by alias.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from holdback.columns import TOTAL_TYPE, VENDOR_ID
from holdback.config import (
    DEFAULT_REFERENCE_DATE,
    STANDARD_WINDOWS,
    FeatureWindows,
    TrailingWindow,
)
from holdback.functions.numbers import money_sum, refund_ratio, sum_where
from holdback.functions.times import (
    TimestampLike,
    elapsed_days,
    timestamp_ntz_literal,
    window_start_condition,
)
from holdback.operators.activity import (
    MONEY_MEASURES,
    to_payment_activity,
    total_refunded,
)
from holdback.operators.payments import (
    drop_null_vendors,
    latest_time,
    filter_lookback_window,
)
from holdback.sources.scratch import materialize

LIFETIME_FEATURES = (
    "num_transactions",
    "total_payment_usd",
    "total_refunded_usd",
    "avg_payment",
    "max_payment",
    "num_refunds",
    "num_disputes",
    "refund_rate",
)
RECENCY_FEATURES = ("days_since_last_txn", "active_days")
FREQUENCY_FEATURES = ("total_txns", "txn_period_days", "txns_per_month")
RECENT_FEATURES = (
    "recent_txns",
    "recent_total_paid",
    "recent_refunds",
    "recent_refund_ratio",
)
WINDOW_MEASURES = ("txn_count", "total_paid", "total_refunds", "total_disputes")
DATE_COLUMNS = ("first_txn_date", "last_txn_date")

DAYS_PER_MONTH = 30.0


def get_window_feature_names(window: TrailingWindow) -> list[str]:
    """Return the feature names for one trailing window."""
    return [f"last_{window.label}_days_{measure}" for measure in WINDOW_MEASURES]


def get_payment_feature_names(windows: FeatureWindows = STANDARD_WINDOWS) -> list[str]:
    """Return the output columns of ``build_vendor_features`` in order, excluding the vendor ID."""
    trailing_names = [
        name for window in windows.trailing for name in get_window_feature_names(window)
    ]
    return [
        *LIFETIME_FEATURES,
        *RECENCY_FEATURES,
        *FREQUENCY_FEATURES,
        *RECENT_FEATURES,
        *trailing_names,
    ]


def lifetime_feature_exprs() -> list[Column]:
    """Return aggregates for a vendor's lifetime counts, totals and refund rate by amount."""
    exprs = {
        "num_transactions": F.sum("ids"),
        "total_payment_usd": money_sum("paid"),
        "total_refunded_usd": total_refunded(),
        "max_payment": F.max("largest"),
        "num_refunds": F.sum("refunds"),
        "num_disputes": F.sum("disputes"),
        **lifetime_ratio_exprs(F.sum("amounts")),
    }
    return [exprs[name].alias(name) for name in LIFETIME_FEATURES]


def lifetime_ratio_exprs(amount_count: Column) -> dict[str, Column]:
    """Derive the mean payment and refund rate from the lifetime totals and the count of payment amounts."""
    paid = col("total_payment_usd")
    refunded = col("total_refunded_usd")
    return {
        "avg_payment": try_divide(paid.cast("double"), amount_count),
        "refund_rate": refund_ratio(refunded, paid),
    }


def date_range_exprs() -> list[Column]:
    """Return aggregates for the first and last payment timestamps. These are descriptive, not model inputs."""
    return _alias_columns(DATE_COLUMNS, [F.min("first_time"), F.max("last_time")])


def recency_feature_exprs(reference_date: TimestampLike) -> list[Column]:
    """Return aggregates for the days from the last payment to the reference date, and from first to last payment."""
    return _alias_columns(
        RECENCY_FEATURES,
        [
            elapsed_days(F.max("last_time"), timestamp_ntz_literal(reference_date)),
            _active_days(),
        ],
    )


def frequency_feature_exprs() -> list[Column]:
    """Return aggregates for payments per 30 days over the vendor's active period, including its first day."""
    per_month = col("total_txns") / (col("txn_period_days") / DAYS_PER_MONTH)
    return _alias_columns(
        FREQUENCY_FEATURES, [F.sum("ids"), _active_days() + 1, per_month]
    )


def recent_feature_exprs(
    reference_date: TimestampLike, window_days: int
) -> list[Column]:
    """Return aggregates for the payment ID count, totals and refund ratio since ``window_days`` before the reference date."""
    totals = _sum_in_window(reference_date, window_days, "ids", "paid", "refunded")
    ratio = refund_ratio(col("recent_refunds"), col("recent_total_paid"))
    return _alias_columns(RECENT_FEATURES, [*totals, ratio])


def trailing_feature_exprs(
    anchor: TimestampLike, windows: Sequence[TrailingWindow]
) -> list[Column]:
    """Return aggregates for the count of payment amounts, totals and disputes in each window ending at ``anchor``."""
    exprs = []
    for window in windows:
        totals = _sum_in_window(
            anchor, window.days, "amounts", "paid", "refunded", "disputes"
        )
        exprs += _alias_columns(get_window_feature_names(window), totals)
    return exprs


def get_trailing_anchor(activity: DataFrame, windows: FeatureWindows) -> TimestampLike:
    """Return the latest timestamp across all vendors as the end of the trailing windows, or None if there are none."""
    return latest_time(activity, "last_time") if windows.trailing else None


def all_feature_exprs(
    reference_date: TimestampLike, anchor: TimestampLike, windows: FeatureWindows
) -> list[Column]:
    """Return aggregates for all payment features, with trailing windows ending at ``anchor``."""
    return [
        *lifetime_feature_exprs(),
        *recency_feature_exprs(reference_date),
        *frequency_feature_exprs(),
        *recent_feature_exprs(reference_date, windows.recent_days),
        *trailing_feature_exprs(anchor, windows.trailing),
    ]


def aggregate_by_vendor(
    activity: DataFrame, *feature_groups: Sequence[Column]
) -> DataFrame:
    """Aggregate activity rows into one row per vendor with the given feature groups."""
    return (
        drop_null_vendors(activity)
        .groupBy(VENDOR_ID)
        .agg(*[column for group in feature_groups for column in group])
    )


def build_vendor_features(
    activity: DataFrame,
    reference_date: TimestampLike,
    windows: FeatureWindows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute all payment features for each vendor from historical activity rows."""
    return aggregate_by_vendor(
        activity,
        all_feature_exprs(
            reference_date, get_trailing_anchor(activity, windows), windows
        ),
    )


def compute_features(
    history: DataFrame, *feature_groups: Sequence[Column]
) -> DataFrame:
    """Aggregate payments into one row per vendor with the given feature groups."""
    return aggregate_by_vendor(to_payment_activity(history, VENDOR_ID), *feature_groups)


def build_feature_group_tables(
    history: DataFrame, *feature_groups: Sequence[Column]
) -> list[DataFrame]:
    """Build a per-vendor table for each feature group, shuffling the payments only once."""
    vendors = materialize(compute_features(history, *feature_groups))
    feature_names = iter(vendors.columns[1:])
    return [
        vendors.select(VENDOR_ID, *islice(feature_names, len(group)))
        for group in feature_groups
    ]


def compute_lifetime_totals(history: DataFrame) -> DataFrame:
    """Compute only the lifetime features."""
    return compute_features(history, lifetime_feature_exprs())


def refund_rate(history: DataFrame) -> DataFrame:
    """Return each vendor's transaction count and refund rate, as required by the collateral policy."""
    return compute_lifetime_totals(history).select(
        VENDOR_ID, "num_transactions", "refund_rate"
    )


def recency(
    history: DataFrame, reference_date: TimestampLike = DEFAULT_REFERENCE_DATE
) -> DataFrame:
    """Compute only the recency features."""
    return compute_features(history, recency_feature_exprs(reference_date))


def frequency(history: DataFrame) -> DataFrame:
    """Compute only the frequency features."""
    return compute_features(history, frequency_feature_exprs())


def compute_recent_activity(
    history: DataFrame,
    reference_date: TimestampLike,
    window_days: int = STANDARD_WINDOWS.recent_days,
) -> DataFrame:
    """Compute only the recent activity features, for every vendor with payment history."""
    return compute_features(history, recent_feature_exprs(reference_date, window_days))


def trailing_windows(
    history: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Compute only the trailing window features. Vendors with no payments in the longest window are omitted."""
    anchor = latest_time(history)
    lookback_payments = filter_lookback_window(
        history, anchor, max(window.days for window in windows)
    )
    return compute_features(lookback_payments, trailing_feature_exprs(anchor, windows))


def compute_trailing_window_totals(
    history: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Return trailing totals in long format: one row per vendor and window length (in days) with a payment."""
    windows = [TrailingWindow(days, days) for days in window_lengths]
    window_structs = [
        struct(
            lit(window.days).alias("window_days"),
            *_alias_columns(
                WINDOW_MEASURES,
                [col(name) for name in get_window_feature_names(window)],
            ),
        )
        for window in windows
    ]
    unpivoted = trailing_windows(history, windows).select(
        VENDOR_ID, inline(array(*window_structs))
    )
    return unpivoted.filter(col("txn_count").isNotNull())


def join_feature_groups(base: DataFrame, *feature_tables: DataFrame) -> DataFrame:
    """Left join per-vendor feature tables to ``base``. Vendors missing from a table get nulls for its columns."""
    return reduce(
        lambda joined, table: joined.join(table, VENDOR_ID, "left"),
        feature_tables,
        base,
    )


def _alias_columns(names: Sequence[str], exprs: Sequence[Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in zip(names, exprs, strict=True)]


def _active_days() -> Column:
    return elapsed_days(F.min("first_time"), F.max("last_time"))


def _sum_in_window(
    anchor: TimestampLike, window_days: int, *measures: str
) -> list[Column]:
    """Sum each measure over the rows in the window. The sums are null if the window is empty."""
    totals = {
        measure: sum_where(
            measure, window_start_condition("last_time", anchor, window_days)
        )
        for measure in measures
    }
    return [
        total.cast(TOTAL_TYPE) if measure in MONEY_MEASURES else total
        for measure, total in totals.items()
    ]

"""Collateral exposure reports and backtests of the recommendations against later refunds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
)

from holdback.columns import COMPANY_TYPE, HAS_ACCOUNT, SCORED_AT, SEGMENT, VENDOR_ID
from holdback.config import DEFAULT_CUTOFF, STANDARD_POLICY, CollateralPolicy
from holdback.functions.collateral import held_amount, to_whole_percent
from holdback.functions.numbers import money_sum
from holdback.functions.times import TimestampLike, timestamp_ntz_literal
from holdback.operators import features, peers
from holdback.operators.accounts import join_accounts
from holdback.operators.activity import aggregate_payments
from holdback.operators.payments import (
    filter_before,
    drop_null_vendors,
    latest_time,
    split_at_cutoff,
)
from holdback.operators.policy import (
    COLLATERAL_PERCENT,
    recommend_from_feed,
    get_vendor_collateral,
)
from holdback.operators.skew import lookup_join
from holdback.sources.scratch import materialize

RECENT_VOLUME = "recent_volume"
VOLUME_WINDOW_DAYS = 90


def compute_rates_and_volumes(
    payments: DataFrame, volume_days: int = VOLUME_WINDOW_DAYS
) -> DataFrame:
    """Return each vendor's transaction count, refund rate and recent volume (clipped at 0) as of the latest payment."""
    as_of = latest_time(payments)
    feature_groups = features.lifetime_feature_exprs(), features.recent_feature_exprs(
        as_of, volume_days
    )
    vendors = features.compute_features(filter_before(payments, as_of), *feature_groups)
    return vendors.select(
        VENDOR_ID,
        "num_transactions",
        "refund_rate",
        _clip_at_zero("recent_total_paid").alias(RECENT_VOLUME),
    )


def recommend_as_of(
    payments: DataFrame,
    accounts: DataFrame,
    scores: DataFrame,
    as_of: TimestampLike = DEFAULT_CUTOFF,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute point-in-time recommendations using only the payments and scores before ``as_of``."""
    vendors = features.refund_rate(filter_before(payments, as_of))
    earlier_scores = scores.filter(col(SCORED_AT) < timestamp_ntz_literal(as_of))
    return recommend_from_feed(vendors, accounts, earlier_scores, policy=policy)


def rollup_exposure(
    recommendations: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate vendor counts, volume and collateral by company type and segment, by type, and overall.

    A vendor with conflicting accounts belongs to several groups but is counted once per subtotal, so a subtotal
    may be less than the sum of its groups. A plain ``rollup`` would double-count it.
    """
    keys = ("rollup_level", COMPANY_TYPE, SEGMENT)
    grouping_sets = {
        "type_segment": (COMPANY_TYPE, SEGMENT),
        "type": (COMPANY_TYPE,),
        "all": (),
    }
    group_structs = [
        struct(
            lit(level),
            *[col(name) if name in group_cols else lit(None) for name in keys[1:]],
        ).cast(f"struct<{', '.join(f'{key} string' for key in keys)}>")
        for level, group_cols in grouping_sets.items()
    ]
    non_key_cols = [name for name in recommendations.columns if name not in keys]
    vendors = get_vendor_collateral(
        recommendations.select(*non_key_cols, inline(array(*group_structs))),
        *keys,
        RECENT_VOLUME,
    )
    return vendors.groupBy(*keys).agg(
        count("*").alias("vendor_count"),
        count_if(col(COLLATERAL_PERCENT) == to_whole_percent(lit(policy.cap))).alias(
            "capped_vendors"
        ),
        money_sum(RECENT_VOLUME).alias(RECENT_VOLUME),
        F.sum(held_amount(col(RECENT_VOLUME), col(COLLATERAL_PERCENT))).alias(
            "collateral_amount"
        ),
    )


def top_exposure_by_type(recommendations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top vendors by collateral amount for each company type, breaking ties by lowest vendor ID.

    Spark applies the rank limit within each partition before the shuffle, so a large type is not a bottleneck.
    """
    amount = col("collateral_amount")
    rank_window = Window.partitionBy(COMPANY_TYPE).orderBy(amount.desc(), VENDOR_ID)
    return (
        get_vendor_collateral(recommendations, COMPANY_TYPE, RECENT_VOLUME)
        .withColumn(
            "collateral_amount",
            held_amount(col(RECENT_VOLUME), col(COLLATERAL_PERCENT)),
        )
        .filter(amount > 0)
        .select(
            COMPANY_TYPE,
            row_number().over(rank_window).alias("place"),
            VENDOR_ID,
            COLLATERAL_PERCENT,
            RECENT_VOLUME,
            amount,
        )
        .filter(col("place") <= top_n)
    )


def add_flat_baselines(
    collateral: DataFrame, strategy_name: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per vendor and ``strategy``: its own percentage as ``strategy_name``, plus each flat baseline."""
    strategies = {
        strategy_name: col(COLLATERAL_PERCENT),
        **{f"flat {percent}%": lit(percent) for percent in percents},
    }
    strategy_structs = [
        struct(lit(name).alias("strategy"), value.alias(COLLATERAL_PERCENT))
        for name, value in strategies.items()
    ]
    return collateral.select(VENDOR_ID, inline(array(*strategy_structs)))


def backtest_collateral(
    collateral: DataFrame, later_payments: DataFrame, by: str = COLLATERAL_PERCENT
) -> DataFrame:
    """Compare the collateral that would have been held from later payments with the actual refunds.

    ``collateral`` must have at most one row per vendor and value of ``by``. One vendor's surplus never offsets
    another's shortfall.
    """
    later_totals = aggregate_payments(drop_null_vendors(later_payments), VENDOR_ID)
    paid = _clip_at_zero("paid")
    refunded = _clip_at_zero("refunded")
    held = held_amount(paid, col(COLLATERAL_PERCENT))
    shortfall = refunded - held.cast("decimal(32,4)")
    return (
        collateral.join(later_totals, VENDOR_ID)
        .groupBy(by)
        .agg(
            count("*").alias("vendor_count"),
            money_sum(paid).alias("later_paid"),
            money_sum(refunded).alias("later_refunded"),
            F.sum(held).alias("held_amount"),
            count_if(shortfall > 0).alias("uncovered_vendors"),
            F.sum(_clip_at_zero(shortfall)).alias("shortfall"),
        )
    )


def peer_fallback_backtest(
    payments: DataFrame,
    accounts: DataFrame,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    min_transactions: int = STANDARD_POLICY.min_transactions,
) -> DataFrame:
    """Measure how well past vendor, type, segment and global refund rates predict a sparse vendor's later rate."""
    past, future = split_at_cutoff(payments, cutoff)
    later_rates = features.refund_rate(future).select(
        VENDOR_ID, col("refund_rate").alias("later_rate")
    )
    members = materialize(
        join_accounts(
            features.refund_rate(past).join(later_rates, VENDOR_ID, "left"), accounts
        )
    )

    is_sparse = col("num_transactions") < min_transactions
    sparse_members = members.filter(
        col(HAS_ACCOUNT) & col("later_rate").isNotNull() & is_sparse
    )
    levels = peers.OWN_LEVEL, *peers.PEER_LEVELS, peers.GLOBAL_LEVEL
    estimators = [
        struct(lit(level).alias("estimator"), peers.peer_key(level).alias("peer_key"))
        for level in levels
    ]
    estimate = coalesce("peers.mean_refund_rate", "refund_rate")
    return (
        lookup_join(
            sparse_members.select("*", inline(array(*estimators))),
            peers.build_peer_rate_lookup(members),
            "peer_key",
            "left",
        )
        .groupBy(
            "estimator", col("num_transactions").cast("int").alias("past_transactions")
        )
        .agg(
            count("*").alias("member_count"),
            avg(estimate).alias("mean_estimate"),
            avg("later_rate").alias("mean_later_rate"),
            avg(F.abs(estimate - col("later_rate"))).alias("mean_abs_error"),
        )
    )


def _clip_at_zero(amount: Column | str) -> Column:
    return greatest(amount, lit(0))

"""Training and scoring tables, built from the same feature code.

The ``*_rows`` functions return account categories as strings. The ``*_table`` functions one-hot encode them after
the last shuffle and put the contract's columns first, followed by the string categories that the collateral
policy needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from holdback.columns import CATEGORICAL_COLUMNS, HAS_ACCOUNT, LABEL, VENDOR_ID
from holdback.config import (
    STANDARD_PERIOD,
    STANDARD_WINDOWS,
    FeatureWindows,
    TrainingPeriod,
)
from holdback.functions.numbers import sum_where
from holdback.functions.times import timestamp_ntz_literal
from holdback.operators.accounts import join_accounts
from holdback.operators.activity import MEASURES, to_payment_activity
from holdback.operators.contract import FeatureContract, align_to_contract
from holdback.operators.encoding import Vocabulary, one_hot_encode
from holdback.operators.features import (
    all_feature_exprs,
    aggregate_by_vendor,
    get_trailing_anchor,
)
from holdback.operators.labels import filter_labelled, refund_flag
from holdback.operators.payments import (
    filter_before,
    drop_undated,
    get_two_latest_times,
)

PEER_COLUMNS = (*CATEGORICAL_COLUMNS, HAS_ACCOUNT)


def build_labelled_features(
    payments: DataFrame,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
) -> DataFrame:
    """Build pre-cutoff payment features and the post-cutoff label for vendors active in both periods.

    Both are computed in one pass over the payments. Activity at or after the cutoff is masked with nulls so that
    it does not leak into the features.
    """
    dated_payments = (
        filter_before(payments, period.label_end)
        if period.label_end
        else drop_undated(payments)
    )
    activity = to_payment_activity(dated_payments, VENDOR_ID)
    is_past = col("last_time") < timestamp_ntz_literal(period.cutoff)
    feature_exprs = all_feature_exprs(
        period.reference_date,
        get_trailing_anchor(activity.filter(is_past), windows),
        windows,
    )
    masked_activity = activity.select(
        VENDOR_ID,
        *[when(is_past, col(name)).alias(name) for name in MEASURES],
        when(~is_past, col("refunded")).alias("future_refunded"),
    )
    vendors = aggregate_by_vendor(
        masked_activity,
        feature_exprs,
        [refund_flag(sum_where("future_refunded", "future_refunded IS NOT NULL"))],
    )
    return filter_labelled(vendors).filter(col("num_transactions").isNotNull())


def build_current_features(
    activity: DataFrame, windows: FeatureWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Build payment features as of the latest activity timestamp, excluding rows at that timestamp."""
    as_of, anchor = get_two_latest_times(activity, "last_time")
    return aggregate_by_vendor(
        activity.filter(col("last_time") < timestamp_ntz_literal(as_of)),
        all_feature_exprs(as_of, anchor, windows),
    )


def training_rows(
    payments: DataFrame,
    accounts: DataFrame,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
) -> DataFrame:
    """Return labelled vendor features, with one row per vendor and account."""
    return join_accounts(build_labelled_features(payments, period, windows), accounts)


def scoring_rows(
    payments: DataFrame, accounts: DataFrame, windows: FeatureWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Return vendor features as of the latest payment, with one row per vendor and account."""
    return join_accounts(
        build_current_features(to_payment_activity(payments, VENDOR_ID), windows),
        accounts,
    )


def training_table(
    payments: DataFrame,
    accounts: DataFrame,
    contract: FeatureContract,
    period: TrainingPeriod = STANDARD_PERIOD,
) -> DataFrame:
    """Build the labelled, one-hot encoded training table. ``contract`` must have been fitted on ``accounts``."""
    df = training_rows(payments, accounts, period, contract.windows)
    return one_hot_encode(df, contract.vocabulary.indicators).select(
        *contract.columns, LABEL, *PEER_COLUMNS
    )


def scoring_table(
    payments: DataFrame, accounts: DataFrame, contract: FeatureContract
) -> DataFrame:
    """Build the unlabelled scoring table as of the latest payment, with the feature columns used in training."""
    return encode_for_scoring(
        scoring_rows(payments, accounts, contract.windows), accounts, contract
    )


def encode_for_scoring(
    df: DataFrame,
    accounts: DataFrame,
    contract: FeatureContract,
    *passthrough_cols: str,
) -> DataFrame:
    """One-hot encode rows already joined to ``accounts``, using the vocabulary of an earlier training run.

    Levels unseen in training are dropped. Levels that no longer appear in any account are 0 on every row,
    including rows for vendors without an account.
    """
    return encode_with_levels(
        df, contract.vocabulary.found_in(accounts), contract, *passthrough_cols
    )


def encode_with_levels(
    df: DataFrame,
    observed_levels: Vocabulary,
    contract: FeatureContract,
    *passthrough_cols: str,
) -> DataFrame:
    """Encode like ``encode_for_scoring``, given the training levels already known to appear in the accounts."""
    indicators = contract.vocabulary.indicators
    active_indicators = [
        ind
        for ind in indicators
        if ind.level is None or ind.level in observed_levels.values[ind.source]
    ]
    return align_to_contract(
        one_hot_encode(df, active_indicators),
        contract,
        *passthrough_cols,
        *PEER_COLUMNS,
    )


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """The first rows in vendor order. A vendor's own rows are ordered by their other columns."""
    return df.orderBy(VENDOR_ID, *df.columns).limit(num_rows)

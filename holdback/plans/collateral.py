"""Queries for each step of the collateral policy, the end-to-end recommendations and their backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdback.columns import COLLATERAL_PCT, HISTORICAL_RATE, RISK, SCORED_AT, VENDOR_ID
from holdback.config import DEFAULT_CUTOFF, CollateralPolicy
from holdback.functions.times import timestamp_ntz_literal
from holdback.jobs import scorers
from holdback.jobs.publishing import publish_recommendations
from holdback.jobs.upkeep import CollateralTable
from holdback.operators import exposure, feature_tables, peers, policy, scores
from holdback.operators.accounts import join_accounts
from holdback.operators.activity import to_payment_activity
from holdback.operators.features import get_payment_feature_names
from holdback.operators.payments import split_at_cutoff
from holdback.plans.accounts import round_trip_contract
from holdback.plans.features import refund_labels, refund_rate
from holdback.sources import sinks
from holdback.sources.scratch import materialize, create_scratch_folder
from holdback.sources.tables import read_table, read_tables

RECOMMENDATION_COLUMNS = (
    VENDOR_ID,
    "num_transactions",
    "refund_rate",
    HISTORICAL_RATE,
    RISK,
    COLLATERAL_PCT,
)


def peer_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean refund rates by type, by segment and overall, as fallbacks for vendors with few transactions."""
    return peers.compute_peer_refund_rates(_load_peer_members(spark, data_dir))


def peer_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean refund rate per company type."""
    return peers.compute_peer_rate_by_type(_load_peer_members(spark, data_dir))


def peer_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean refund rate per member segment."""
    return peers.compute_peer_rate_by_segment(_load_peer_members(spark, data_dir))


def global_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean refund rate across all vendors being scored."""
    return peers.compute_global_refund_rate(_load_peer_members(spark, data_dir))


def historical_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund rate the policy uses for each vendor and its source: own, type, segment or global."""
    rates_df = peers.historical_rate(
        materialize(_load_peer_members(spark, data_dir)),
        _load_known_levels(spark, data_dir),
    )
    return rates_df.select(
        VENDOR_ID,
        "num_transactions",
        "rate_source",
        "peer_value",
        "peer_count",
        HISTORICAL_RATE,
    )


def low_risk_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flat collateral to vendors whose risk is below the threshold."""
    return policy.with_low_risk_collateral(_build_policy_inputs(spark, data_dir))


def confidence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights for each vendor's predicted risk and historical refund rate."""
    return policy.with_confidence_weights(_build_policy_inputs(spark, data_dir))


def blended_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's weighted average of predicted risk and historical rate, before clipping."""
    return policy.blended_risk(confidence_weights(spark, data_dir))


def clip_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's blended risk with the collateral level it is clipped and rounded to."""
    return policy.clip_and_round(blended_risk(spark, data_dir))


def recommend_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend collateral from each vendor's latest score and write the summary as CSV."""
    input_dfs = read_tables(spark, data_dir, "payments", "fresh_accounts", "score_feed")
    output_dir = create_scratch_folder(spark, "results")
    known_levels_df = _load_known_levels(spark, data_dir)
    return scorers.run_feed_policy(
        *input_dfs, output_dir, known=known_levels_df
    ).select(*RECOMMENDATION_COLUMNS)


def calibrated_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's collateral before and after calibrating the feed on its labelled scores as of the cutoff."""
    pre_cutoff_scores_df = read_table(spark, data_dir, "score_feed").filter(
        col(SCORED_AT) < timestamp_ntz_literal(DEFAULT_CUTOFF)
    )
    labelled_scores_df = materialize(
        scores.get_latest_scores(pre_cutoff_scores_df).join(
            refund_labels(spark, data_dir), VENDOR_ID
        )
    )
    return scorers.compare_calibrations(
        _build_policy_inputs(spark, data_dir), labelled_scores_df
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five recommendations ordered by vendor ID."""
    recommendations_df = _recommend(spark, data_dir, refund_rate(spark, data_dir))
    return feature_tables.preview_rows(
        recommendations_df.select(*RECOMMENDATION_COLUMNS)
    )


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vendor ID, risk and collateral as CSV and return the written data."""
    recommendations_df = _recommend(spark, data_dir, refund_rate(spark, data_dir))
    return sinks.write_summary(
        recommendations_df, create_scratch_folder(spark, "results")
    )


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all payment features with risk and collateral as CSV and return the written data."""
    recommendations_df = _recommend_with_features(spark, data_dir).select(
        VENDOR_ID, *get_payment_feature_names(), RISK, COLLATERAL_PCT
    )
    return sinks.write_recommendations(
        recommendations_df, create_scratch_folder(spark, "results")
    )


def results_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all features, risk and collateral under their verbatim names and return per-column descriptions and counts."""
    contract = round_trip_contract(spark, data_dir)
    accounts_df = read_table(spark, data_dir, "fresh_accounts")
    encoded_df = feature_tables.encode_for_scoring(
        _recommend_with_features(spark, data_dir),
        accounts_df,
        contract,
        RISK,
        COLLATERAL_PCT,
    )
    return publish_recommendations(
        encoded_df, contract, create_scratch_folder(spark, "results")
    )


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vendor distribution over collateral levels per candidate policy. Invalid policies are skipped and reported."""
    return policy.compare_policies(
        _build_policy_inputs(spark, data_dir), _load_valid_policies(spark, data_dir)
    )


def policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate policy from the cutoff onward, returning the amount held and the refund shortfall."""
    _, post_cutoff_df = split_at_cutoff(read_table(spark, data_dir, "payments"))
    policy_results_df = policy.apply_policies(
        _recommend_at_cutoff(spark, data_dir), _load_valid_policies(spark, data_dir)
    )
    return exposure.backtest_collateral(
        policy.get_vendor_collateral(policy_results_df, "policy_id"),
        post_cutoff_df,
        "policy_id",
    )


def collateral_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the recommended collateral amount on the last 90 days of payment volume by type and segment."""
    return exposure.rollup_exposure(_recommend_with_volumes(spark, data_dir))


def top_exposure_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by collateral amount for each company type."""
    return exposure.top_exposure_by_type(_recommend_with_volumes(spark, data_dir))


def collateral_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the collateral recommended at the cutoff against subsequent refunds."""
    _, post_cutoff_df = split_at_cutoff(read_table(spark, data_dir, "payments"))
    return exposure.backtest_collateral(
        _get_collateral_at_cutoff(spark, data_dir), post_cutoff_df
    )


def collateral_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current recommendations into the collateral table seeded at the cutoff and return per-vendor changes."""
    new_scores_df = read_table(spark, data_dir, "score_feed").filter(
        col(SCORED_AT) >= timestamp_ntz_literal(DEFAULT_CUTOFF)
    )
    current_collateral_df = policy.get_vendor_collateral(
        _recommend(spark, data_dir, refund_rate(spark, data_dir), new_scores_df)
    )
    collateral_table = CollateralTable(
        spark, create_scratch_folder(spark, "collateral-book")
    )
    collateral_table.publish(_get_collateral_at_cutoff(spark, data_dir), "cutoff")
    collateral_table.publish(current_collateral_df, "current")
    return collateral_table.changes("current")


def peer_fallback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peer means and own history as predictors of future refund rates for vendors with few transactions."""
    return exposure.peer_fallback_backtest(
        *read_tables(spark, data_dir, "payments", "vendor_accounts")
    )


def refunds_by_risk_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by month and risk band, using the latest score as of each payment."""
    return scores.refunds_by_risk_in_force(
        *read_tables(spark, data_dir, "payments", "score_feed")
    )


def _load_known_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_accounts")


def _load_valid_policies(
    spark: SparkSession, data_dir: str
) -> dict[int, CollateralPolicy]:
    policies, skip_reasons = policy.parse_candidate_policies(
        read_table(spark, data_dir, "policy_settings")
    )
    skipped_policies = [
        {"policy_id": policy_id, "reason": reason}
        for policy_id, reason in sorted(skip_reasons.items())
    ]
    sinks.write_report(
        spark,
        {"skipped_policies": skipped_policies},
        create_scratch_folder(spark, "policies"),
    )
    return policies


def _load_peer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_accounts(
        refund_rate(spark, data_dir), read_table(spark, data_dir, "fresh_accounts")
    )


def _recommend(
    spark: SparkSession,
    data_dir: str,
    vendors: DataFrame,
    feed: DataFrame | None = None,
) -> DataFrame:
    accounts_df, all_scores_df = read_tables(
        spark, data_dir, "fresh_accounts", "score_feed"
    )
    feed = all_scores_df if feed is None else feed
    return policy.recommend_from_feed(
        vendors, accounts_df, feed, _load_known_levels(spark, data_dir)
    )


def _build_policy_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir, refund_rate(spark, data_dir)).select(
        VENDOR_ID, HISTORICAL_RATE, RISK
    )


def _recommend_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    activity_df = to_payment_activity(
        read_table(spark, data_dir, "payments"), VENDOR_ID
    )
    return _recommend(
        spark, data_dir, feature_tables.build_current_features(activity_df)
    )


def _recommend_with_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(
        spark,
        data_dir,
        exposure.compute_rates_and_volumes(read_table(spark, data_dir, "payments")),
    )


def _recommend_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.recommend_as_of(
        *read_tables(spark, data_dir, "payments", "vendor_accounts", "score_feed")
    )


def _get_collateral_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.get_vendor_collateral(_recommend_at_cutoff(spark, data_dir))

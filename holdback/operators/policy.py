"""Collateral policy: derive the share of payment volume to hold from refund risk and historical refund rate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, inline, when

from holdback.columns import COLLATERAL_PCT, HISTORICAL_RATE, RISK, VENDOR_ID
from holdback.config import STANDARD_POLICY, CollateralPolicy
from holdback.functions.collateral import (
    blend_risk,
    risk_weight,
    round_to_step,
    to_whole_percent,
)
from holdback.functions.numbers import clip, nan_to_null
from holdback.operators.accounts import join_accounts
from holdback.operators.peers import KnownLevels, historical_rate
from holdback.operators.scores import get_latest_scores
from holdback.sources.scratch import materialize
from holdback.sources.small import collect_small, literal_array

FLAT_COLLATERAL = "flat_collateral_pct"
RISK_WEIGHT = "weight_pred"
HISTORY_WEIGHT = "weight_hist"
BLENDED_RISK = "blended_risk"
COLLATERAL_PERCENT = "collateral_percent"


def with_low_risk_collateral(
    scored_df: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the flat collateral for rows below the risk threshold, otherwise null. The floor and cap do not apply."""
    flat_collateral = round_to_step(policy.threshold * policy.flat_factor, policy.step)
    return scored_df.withColumn(
        FLAT_COLLATERAL, when(col(RISK) < policy.threshold, flat_collateral)
    )


def with_confidence_weights(
    scored_df: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the risk and history weights for rows at or above the risk threshold, otherwise null."""
    weight = risk_weight(
        nan_to_null(RISK), policy.threshold, policy.weight_min, policy.weight_max
    )
    return scored_df.withColumns({RISK_WEIGHT: weight, HISTORY_WEIGHT: 1 - weight})


def blended_risk(weighted_df: DataFrame) -> DataFrame:
    """Add the weighted blend of the risk score and the historical rate."""
    return weighted_df.withColumn(
        BLENDED_RISK, blend_risk(col(RISK), col(HISTORICAL_RATE), col(RISK_WEIGHT))
    )


def clip_and_round(
    blended_df: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the collateral by clipping and rounding the blended risk. A null blended risk yields null."""
    clipped_risk = clip(col(BLENDED_RISK), policy.floor, policy.cap)
    return blended_df.withColumn(
        COLLATERAL_PCT, round_to_step(clipped_risk, policy.step)
    )


def apply_policy(
    rated_df: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the recommended collateral from each row's risk score and historical rate. A missing score yields null."""
    collateral_df = clip_and_round(
        blended_risk(
            with_confidence_weights(with_low_risk_collateral(rated_df, policy), policy)
        ),
        policy,
    )
    return collateral_df.select(
        *rated_df.columns,
        coalesce(FLAT_COLLATERAL, COLLATERAL_PCT).alias(COLLATERAL_PCT),
    )


def recommend_collateral(
    scored_df: DataFrame,
    known_categories: KnownLevels | None = None,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add the historical rate and recommended collateral, computing peer rates from ``scored_df`` itself."""
    return apply_policy(
        historical_rate(
            materialize(scored_df), known_categories, policy.min_transactions
        ),
        policy,
    )


def recommend_from_feed(
    vendors: DataFrame,
    accounts: DataFrame,
    scores: DataFrame,
    known_categories: KnownLevels | None = None,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Recommend collateral from each vendor's latest external score instead of a model prediction.

    ``vendors`` has one row per vendor, with at least ``num_transactions`` and ``refund_rate``.
    """
    scored_df = vendors.join(
        get_latest_scores(scores).select(VENDOR_ID, RISK), VENDOR_ID, "left"
    )
    return recommend_collateral(
        join_accounts(scored_df, accounts), known_categories, policy
    )


def max_collateral_percent() -> Column:
    """Return an aggregate expression for the maximum collateral, as a whole percentage."""
    return F.max(to_whole_percent(col(COLLATERAL_PCT))).alias(COLLATERAL_PERCENT)


def get_vendor_collateral(recommendations: DataFrame, *group_cols: str) -> DataFrame:
    """Return the maximum collateral per vendor and ``group_cols``. Vendors with only null collateral are excluded."""
    return (
        recommendations.filter(col(COLLATERAL_PCT).isNotNull())
        .groupBy(VENDOR_ID, *group_cols)
        .agg(max_collateral_percent())
    )


def parse_candidate_policies(
    settings: DataFrame,
) -> tuple[dict[int, CollateralPolicy], dict[int, str]]:
    """Parse a manually entered settings table into valid policies and validation errors, both keyed by policy ID."""
    policies, errors = {}, {}
    for row in collect_small(settings, "candidate policies"):
        try:
            policies[row.policy_id] = CollateralPolicy(
                row.min_prob_threshold, row.weight_pred_min, row.weight_pred_max
            )
        except ValueError as exc:
            errors[row.policy_id] = str(exc)
    return policies, errors


def apply_policies(
    rated_df: DataFrame, policies: Mapping[int, CollateralPolicy]
) -> DataFrame:
    """Expand each row with a risk score into one row per ``policy_id``, adding weight, blended risk and collateral."""
    fields_ddl = ", ".join(f"{name} double" for name in asdict(STANDARD_POLICY))
    policy_records = [
        {"policy_id": policy_id, **asdict(policy)}
        for policy_id, policy in policies.items()
    ]
    exploded_policies = inline(
        literal_array(policy_records, f"struct<policy_id bigint, {fields_ddl}>")
    )
    risk = col(RISK)
    expanded_df = rated_df.filter(nan_to_null(risk).isNotNull()).select(
        "*", exploded_policies
    )

    weight = risk_weight(risk, col("threshold"), col("weight_min"), col("weight_max"))
    blended = blend_risk(risk, col(HISTORICAL_RATE), weight)
    flat_collateral = col("threshold") * col("flat_factor")
    collateral = when(risk < col("threshold"), flat_collateral).otherwise(
        clip(blended, col("floor"), col("cap"))
    )
    output_cols = {
        RISK_WEIGHT: weight,
        BLENDED_RISK: blended,
        COLLATERAL_PCT: round_to_step(collateral, col("step")),
    }
    return expanded_df.withColumns(output_cols).drop(*asdict(STANDARD_POLICY))


def compare_policies(
    rated_df: DataFrame, policies: Mapping[int, CollateralPolicy]
) -> DataFrame:
    """Compute each policy's collateral distribution over rows with a risk score, in a single pass."""
    return (
        apply_policies(rated_df, policies)
        .groupBy(
            "policy_id", to_whole_percent(col(COLLATERAL_PCT)).alias(COLLATERAL_PERCENT)
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col(RISK_WEIGHT).isNull()).alias("flat_rows"),
            avg(RISK_WEIGHT).alias("mean_weight_pred"),
            avg(BLENDED_RISK).alias("mean_blended_risk"),
        )
    )

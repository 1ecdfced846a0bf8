"""Tests for peer refund rates and the collateral policy."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from holdback.config import CollateralPolicy
from holdback.operators import peers, policy
from holdback.operators.encoding import Vocabulary
from holdback.sources.small import create_small_df
from tests.support import assert_same_rows, index_by_key, configured, table

VOCABULARY = Vocabulary(
    {"company_type": ["A", "B"], "member_segment_atv": ["S1", "S2"]}
)
MEMBERS_SCHEMA = (
    "company_id long, has_account boolean, company_type string, member_segment_atv string, "
    "num_transactions long, refund_rate double"
)


def compute_collateral(spark, risk_rate_pairs, collateral_policy=CollateralPolicy()):
    schema = "company_id long, predicted_refund_risk double, historical_rate double"
    rates_df = create_small_df(
        spark, [(i, *pair) for i, pair in enumerate(risk_rate_pairs)], schema
    )
    rows = index_by_key(policy.apply_policy(rates_df, collateral_policy))
    return [rows[i].recommended_collateral_pct for i in range(len(risk_rate_pairs))]


def test_sparse_vendors_fall_back_to_type_then_segment_then_global_rate(spark):
    members = [
        (1, True, "A", "S1", 10, 0.10),
        (2, True, "A", "S2", 4, 0.30),
        (3, True, "B", "S1", 5, 0.00),
        (4, True, "Z", "S1", 1, 0.80),
        (5, True, None, "S2", 2, 0.40),
        (6, False, None, None, 3, 0.05),
        (7, True, "Z", "S9", 1, 0.10),
    ]
    rates_df = peers.historical_rate(
        create_small_df(spark, members, MEMBERS_SCHEMA), VOCABULARY
    )
    expected = [
        (1, "own", None, 1, 0.10),
        (2, "type", "A", 2, 0.20),
        (3, "own", None, 1, 0.00),
        (4, "segment", "S1", 3, 0.30),
        (5, "type", None, 1, 0.40),
        (6, "global", None, 7, 0.25),
        (7, "global", None, 7, 0.25),
    ]
    assert_same_rows(
        rates_df.select(
            "company_id", "rate_source", "peer_value", "peer_count", "historical_rate"
        ),
        expected,
    )


def test_default_policy_returns_expected_collateral(spark):
    cases = {
        (0.39, 0.90): 0.10,
        (0.40, 0.90): 0.50,
        (0.40, 0.00): 0.10,
        (0.40, -0.20): 0.05,
        (0.50, 0.00): 0.20,
        (0.55, 0.10): 0.30,
        (0.70, 0.02): 0.45,
        (1.00, 0.00): 0.50,
    }
    assert compute_collateral(spark, cases) == pytest.approx(list(cases.values()))


def test_null_or_nan_risk_returns_null_collateral(spark):
    assert compute_collateral(spark, [(None, 0.1), (float("nan"), 0.1)]) == [None, None]


def test_rounds_half_to_even_in_double_precision(spark):
    blended_df = create_small_df(
        spark, [(0.125,), (0.175,), (0.225,), (0.275,)], "blended_risk double"
    )
    rounded = dict(policy.clip_and_round(blended_df).collect())
    assert rounded == pytest.approx(
        {0.125: 0.10, 0.175: 0.15, 0.225: 0.20, 0.275: 0.30}
    )


def test_flat_collateral_ignores_lower_bound(spark):
    assert compute_collateral(
        spark, [(0.05, 0.9)], CollateralPolicy(threshold=0.1)
    ) == [0.0]


@settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(st.floats(0, 1), st.floats(-5, 50)), min_size=1, max_size=40
    )
)
def test_collateral_is_quantized_bounded_and_monotonic_in_historical_rate(spark, pairs):
    collateral_pcts = compute_collateral(
        spark, pairs + [(risk, rate + 0.1) for risk, rate in pairs]
    )
    assert {round(pct * 100, 9) for pct in collateral_pcts} <= set(range(5, 55, 5))
    assert all(
        low <= high for low, high in zip(collateral_pcts, collateral_pcts[len(pairs) :])
    )


@pytest.mark.parametrize("threshold", [1.0, -0.1, float("nan"), None])
def test_rejects_threshold_outside_unit_interval(threshold):
    with pytest.raises(ValueError, match="threshold"):
        CollateralPolicy(threshold=threshold)


def test_invalid_candidate_policies_are_skipped_with_reason(spark):
    rows = [
        (1, "fine", 0.0, 1.0, 0.0),
        (2, None, 0.4, None, 0.9),
        (3, None, 0.4, 30.0, 90.0),
    ]
    policies, skipped = policy.parse_candidate_policies(
        table(spark, "policy_settings", rows)
    )
    assert policies == {1: CollateralPolicy(0.0, 1.0, 0.0)}
    assert "weight_min is missing" in skipped[2] and "weights must lie" in skipped[3]


def test_compare_policies_returns_empty_result_without_policies(spark):
    rates_df = create_small_df(
        spark, [(0.5, 0.1)], "predicted_refund_risk double, historical_rate double"
    )
    assert policy.compare_policies(rates_df, {}).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [64 << 20, 1])
def test_handles_high_cardinality_peer_groups(spark, max_broadcast_bytes):
    rows = [(i, True, f"type {i // 2}", "S1", 1, 0.2 * (i % 2)) for i in range(40_000)]
    members_df = create_small_df(spark, rows, MEMBERS_SCHEMA).withColumn(
        "predicted_refund_risk", lit(0.55)
    )
    with configured(spark, {"spark.holdback.maxBroadcastBytes": max_broadcast_bytes}):
        result_df = policy.recommend_collateral(
            members_df, members_df.filter("company_id >= 2")
        )
        counts_df = result_df.groupBy(
            "rate_source", "peer_count", "recommended_collateral_pct"
        ).count()
        assert_same_rows(
            counts_df, [("segment", 40_000, 0.3, 2), ("type", 2, 0.3, 39_998)]
        )

"""DuckDB SQL equivalents of the ``collateral`` queries. Literals such as ``4e-1`` are doubles, not decimals."""

from holdback.plans.accounts_sql import is_known_level, with_accounts
from holdback.plans.evaluation_sql import VALID_SCORE_FILTER
from holdback.plans.features_sql import (
    CURRENT_FEATURES,
    TOTAL_PAID,
    TOTAL_REFUNDED,
    aggregate_by_vendor_sql,
)
from holdback.plans.ledger_sql import (
    POST_CUTOFF_PAYMENTS,
    PAYMENT_HISTORY,
    LATEST_TXN_TIME,
    PRE_CUTOFF_PAYMENTS,
    rate,
)
from holdback.plans.timelines_sql import DATED_VENDOR_PAYMENTS

DEDUPLICATED_SCORES = f"""(
SELECT company_id, scored_at, max(score) AS score FROM score_feed WHERE {VALID_SCORE_FILTER} GROUP BY ALL)
"""

_WEIGHT_EXPR = "if(predicted_refund_risk >= 4e-1, 3e-1 + (predicted_refund_risk - 4e-1) / (1 - 4e-1) * (9e-1 - 3e-1), NULL)"
_BLEND_EXPR = (
    f"({_WEIGHT_EXPR} * predicted_refund_risk + (1 - {_WEIGHT_EXPR}) * historical_rate)"
)
_ROUNDED_EXPR = f"if({_BLEND_EXPR} IS NULL, NULL, round_even(least(greatest({_BLEND_EXPR}, 5e-2), 5e-1) / 5e-2, 0) * 5e-2)"
COLLATERAL_EXPR = f"if(predicted_refund_risk < 4e-1, 1e-1, {_ROUNDED_EXPR})"


def _peer_members(payments_sql: str, accounts_table: str) -> str:
    return with_accounts(
        aggregate_by_vendor_sql(
            payments_sql, f"count(ff_id) AS num_transactions, {rate()} AS refund_rate"
        ),
        accounts_table,
    )


_PEER_WINDOWS = """
WINDOW same_type AS (PARTITION BY has_account, company_type),
       same_segment AS (PARTITION BY has_account, member_segment_atv)
"""


def _with_historical_rate(
    payments_sql: str = PAYMENT_HISTORY, accounts_table: str = "fresh_accounts"
) -> str:
    return f"""(
    SELECT *, CASE rate_source WHEN 'type' THEN company_type WHEN 'segment' THEN member_segment_atv END AS peer_value,
           CASE rate_source WHEN 'own' THEN 1 WHEN 'type' THEN count(*) OVER same_type
                WHEN 'segment' THEN count(*) OVER same_segment ELSE count(*) OVER () END AS peer_count,
           CASE rate_source WHEN 'own' THEN refund_rate WHEN 'type' THEN avg(refund_rate) OVER same_type
                WHEN 'segment' THEN avg(refund_rate) OVER same_segment
                ELSE avg(refund_rate) OVER () END AS historical_rate
    FROM (SELECT *, CASE WHEN num_transactions >= 5 THEN 'own' WHEN NOT has_account THEN 'global'
                         WHEN {is_known_level("company_type")} THEN 'type'
                         WHEN {is_known_level("member_segment_atv")} THEN 'segment' ELSE 'global' END AS rate_source
          FROM {_peer_members(payments_sql, accounts_table)})
    {_PEER_WINDOWS})
    """


def _with_recommendations(rates_sql: str, score_filter: str = "true") -> str:
    return f"""(
    SELECT *, {COLLATERAL_EXPR} AS recommended_collateral_pct, round(recommended_collateral_pct * 100)::INT AS percent
    FROM {rates_sql} LEFT JOIN (
        SELECT company_id, arg_max(score, scored_at) AS predicted_refund_risk
        FROM {DEDUPLICATED_SCORES} WHERE {score_filter} GROUP BY company_id) USING (company_id))
    """


def _max_percent_by_vendor(recommendations_sql: str) -> str:
    return f"""(
    SELECT company_id, max(percent) AS collateral_percent FROM {recommendations_sql} WHERE percent IS NOT NULL GROUP BY 1)
    """


def _apply_policies(recommendations_sql: str) -> str:
    return f"""(
    SELECT policy_id, company_id, predicted_refund_risk < min_prob_threshold AS flat,
           weight_pred_min + (predicted_refund_risk - min_prob_threshold) / (1 - min_prob_threshold)
               * (weight_pred_max - weight_pred_min) AS weight,
           weight * predicted_refund_risk + (1 - weight) * historical_rate AS blend,
           if(flat, min_prob_threshold * 2e-1, least(greatest(blend, 5e-2), 5e-1)) AS share,
           (5 * round_even(share / 5e-2, 0))::INT AS collateral_percent
    FROM {recommendations_sql}, policy_settings
    WHERE predicted_refund_risk IS NOT NULL AND min_prob_threshold >= 0 AND min_prob_threshold < 1
      AND weight_pred_min BETWEEN 0 AND 1 AND weight_pred_max BETWEEN 0 AND 1 AND NOT isnan(weight))
    """


def _backtest_query(collateral_sql: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS vendor_count, sum(paid)::DECIMAL(28,2) AS later_paid,
           sum(refunded)::DECIMAL(28,2) AS later_refunded, sum(held)::DECIMAL(38,4) AS held_amount,
           count(*) FILTER (refunded > held) AS uncovered_vendors,
           coalesce(sum(refunded - held) FILTER (refunded > held), 0)::DECIMAL(38,4) AS shortfall
    FROM (SELECT *, paid * collateral_percent * 0.01 AS held
          FROM {collateral_sql}
          JOIN ({aggregate_by_vendor_sql(POST_CUTOFF_PAYMENTS, f"greatest({TOTAL_PAID}, 0) AS paid, greatest({TOTAL_REFUNDED}, 0) AS refunded")})
          USING (company_id))
    GROUP BY 1
    """


_PEER_MEMBERS = _peer_members(PAYMENT_HISTORY, "fresh_accounts")
_PEER_AGGREGATES = "count(*) AS member_count, avg(refund_rate) AS mean_refund_rate"
_CURRENT_RECOMMENDATIONS = _with_recommendations(_with_historical_rate())
_RECOMMENDATIONS_AT_CUTOFF = _with_recommendations(
    _with_historical_rate(PRE_CUTOFF_PAYMENTS, "vendor_accounts"),
    "scored_at < TIMESTAMP '2024-01-01'",
)
_COLLATERAL_AT_CUTOFF = _max_percent_by_vendor(_RECOMMENDATIONS_AT_CUTOFF)

PEER_RATE_BY_TYPE = f"SELECT company_type, {_PEER_AGGREGATES} FROM {_PEER_MEMBERS} WHERE has_account GROUP BY 1"
PEER_RATE_BY_SEGMENT = f"SELECT member_segment_atv, {_PEER_AGGREGATES} FROM {_PEER_MEMBERS} WHERE has_account GROUP BY 1"
GLOBAL_REFUND_RATE = (
    f"SELECT {_PEER_AGGREGATES} FROM {_PEER_MEMBERS} HAVING count(*) > 0"
)

PEER_REFUND_RATES = f"""
SELECT 'type' AS peer_level, company_type AS peer_value, member_count, mean_refund_rate FROM ({PEER_RATE_BY_TYPE})
UNION ALL SELECT 'segment', * FROM ({PEER_RATE_BY_SEGMENT})
UNION ALL SELECT 'global', NULL, * FROM ({GLOBAL_REFUND_RATE})
"""

HISTORICAL_RATE = f"""
SELECT company_id, num_transactions, rate_source, peer_value, peer_count, historical_rate FROM {_with_historical_rate()}
"""

_POLICY_INPUTS = f"(SELECT company_id, historical_rate, predicted_refund_risk FROM {_CURRENT_RECOMMENDATIONS})"
LOW_RISK_COLLATERAL = f"SELECT *, if(predicted_refund_risk < 4e-1, 1e-1, NULL) AS flat_collateral_pct FROM {_POLICY_INPUTS}"
CONFIDENCE_WEIGHTS = f"SELECT *, {_WEIGHT_EXPR} AS weight_pred, 1 - weight_pred AS weight_hist FROM {_POLICY_INPUTS}"
BLENDED_RISK = f"SELECT *, {_BLEND_EXPR} AS blended_risk FROM ({CONFIDENCE_WEIGHTS})"
CLIP_AND_ROUND = (
    f"SELECT *, {_ROUNDED_EXPR} AS recommended_collateral_pct FROM ({BLENDED_RISK})"
)

RECOMMEND_COLLATERAL = f"""
SELECT company_id, num_transactions, refund_rate, historical_rate, predicted_refund_risk, recommended_collateral_pct
FROM {_CURRENT_RECOMMENDATIONS}
"""
PREVIEW = f"{RECOMMEND_COLLATERAL} ORDER BY company_id, historical_rate LIMIT 5"
WRITE_SUMMARY = f"SELECT company_id, predicted_refund_risk, recommended_collateral_pct FROM {_CURRENT_RECOMMENDATIONS}"
WRITE_RECOMMENDATIONS = (
    f"SELECT * FROM ({CURRENT_FEATURES}) JOIN ({WRITE_SUMMARY}) USING (company_id)"
)

POLICY_COMPARISON = f"""
SELECT policy_id, collateral_percent, count(*) AS row_count, count(*) FILTER (flat) AS flat_rows,
       avg(weight) FILTER (NOT flat) AS mean_weight_pred, avg(blend) FILTER (NOT flat) AS mean_blended_risk
FROM {_apply_policies(_CURRENT_RECOMMENDATIONS)} GROUP BY 1, 2
"""

_WITH_VOLUME = f"""(
SELECT company_id, company_type, member_segment_atv, percent, greatest(coalesce(paid, 0), 0) AS volume
FROM {_CURRENT_RECOMMENDATIONS}
LEFT JOIN ({aggregate_by_vendor_sql(PAYMENT_HISTORY, f"{TOTAL_PAID} AS paid", f"transaction_on >= {LATEST_TXN_TIME} - INTERVAL 90 DAY")})
USING (company_id) WHERE percent IS NOT NULL)
"""

COLLATERAL_EXPOSURE_ROLLUP = f"""
SELECT rollup_level, company_type, member_segment_atv, count(*) AS vendor_count,
       count(*) FILTER (highest = 50) AS capped_vendors, sum(volume)::DECIMAL(28,2) AS recent_volume,
       sum(volume * highest * 0.01)::DECIMAL(38,4) AS collateral_amount
FROM (SELECT CASE grouping(company_type, member_segment_atv)
                  WHEN 0 THEN 'type_segment' WHEN 1 THEN 'type' ELSE 'all' END AS rollup_level,
             company_type, member_segment_atv, volume, max(percent) AS highest
      FROM {_WITH_VOLUME} GROUP BY company_id, volume, ROLLUP (company_type, member_segment_atv))
GROUP BY 1, 2, 3
"""

TOP_EXPOSURE_BY_TYPE = f"""
SELECT company_type, (row_number() OVER (PARTITION BY company_type ORDER BY amount DESC, company_id))::INT AS place,
       company_id, collateral_percent, volume::DECIMAL(28,2) AS recent_volume, amount AS collateral_amount
FROM (SELECT company_type, company_id, volume, max(percent) AS collateral_percent,
             (volume * max(percent) * 0.01)::DECIMAL(38,4) AS amount
      FROM {_WITH_VOLUME} GROUP BY 1, 2, 3)
WHERE amount > 0 QUALIFY place <= 10
"""

_PERCENT_BY_POLICY = f"""(
SELECT policy_id, company_id, max(collateral_percent) AS collateral_percent
FROM {_apply_policies(_RECOMMENDATIONS_AT_CUTOFF)} GROUP BY 1, 2)
"""

COLLATERAL_BACKTEST = _backtest_query(_COLLATERAL_AT_CUTOFF, "collateral_percent")
POLICY_BACKTEST = _backtest_query(_PERCENT_BY_POLICY, "policy_id")

COLLATERAL_BOOK_UPSERT = f"""
SELECT company_id, earlier.collateral_percent AS previous_percent,
       coalesce(later.collateral_percent, earlier.collateral_percent) AS collateral_percent,
       CASE WHEN earlier.collateral_percent IS NULL THEN 'new'
            WHEN later.collateral_percent IS NULL THEN 'carried'
            WHEN later.collateral_percent > earlier.collateral_percent THEN 'raised'
            WHEN later.collateral_percent < earlier.collateral_percent THEN 'lowered'
            ELSE 'same' END AS change_kind
FROM {_COLLATERAL_AT_CUTOFF} earlier
FULL JOIN {_max_percent_by_vendor(_with_recommendations(_with_historical_rate(), "scored_at >= TIMESTAMP '2024-01-01'"))} later USING (company_id)
"""

PEER_FALLBACK_BACKTEST = f"""
WITH estimates AS (
    SELECT *, [refund_rate, avg(refund_rate) OVER same_type, avg(refund_rate) OVER same_segment,
               avg(refund_rate) OVER ()] AS rates
    FROM {_peer_members(PRE_CUTOFF_PAYMENTS, "vendor_accounts")} {_PEER_WINDOWS})
SELECT estimator, num_transactions::INT AS past_transactions, count(*) AS member_count,
       avg(estimate) AS mean_estimate, avg(later_rate) AS mean_later_rate,
       avg(abs(estimate - later_rate)) AS mean_abs_error
FROM (SELECT *, unnest(['own', 'type', 'segment', 'global']) AS estimator, unnest(rates) AS estimate FROM estimates)
JOIN ({aggregate_by_vendor_sql(POST_CUTOFF_PAYMENTS, f"{rate()} AS later_rate")}) USING (company_id)
WHERE has_account AND num_transactions < 5 GROUP BY 1, 2
"""

REFUNDS_BY_RISK_IN_FORCE = f"""
SELECT date_trunc('month', transaction_on)::DATE AS month_start,
       CASE WHEN score IS NULL THEN 'unscored' WHEN score < 4e-1 THEN 'low' ELSE 'high' END AS risk_band,
       count(*) AS payment_rows, count(DISTINCT p.company_id) AS vendor_count, {TOTAL_PAID} AS total_paid,
       {TOTAL_REFUNDED} AS total_refunded, {rate()} AS refund_rate, avg(score) AS mean_score
FROM {DATED_VENDOR_PAYMENTS} p
ASOF LEFT JOIN {DEDUPLICATED_SCORES} s ON p.company_id = s.company_id AND p.transaction_on >= s.scored_at
GROUP BY 1, 2
"""

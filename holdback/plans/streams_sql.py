"""DuckDB SQL for the final results of the ``streams`` queries after all input is processed."""

from holdback.plans.collateral_sql import (
    COLLATERAL_EXPR,
    DEDUPLICATED_SCORES,
    HISTORICAL_RATE,
)
from holdback.plans.evaluation_sql import VALID_SCORE_FILTER
from holdback.plans.features_sql import (
    TOTAL_PAID,
    TOTAL_REFUNDED,
    left_join_sql,
    aggregate_by_vendor_sql,
    trailing,
)
from holdback.plans.ledger_sql import rate
from holdback.plans.timelines_sql import DATED_VENDOR_PAYMENTS, DATED_PAYMENTS

_LIFETIME_AGGREGATES = f"count(ff_id) AS num_transactions, max(transaction_on) AS last_txn_date, {rate()} AS refund_rate"
STREAM_VENDOR_FEATURES = left_join_sql(
    aggregate_by_vendor_sql(DATED_PAYMENTS, _LIFETIME_AGGREGATES),
    trailing(DATED_PAYMENTS, 30, "last_30_days_"),
)

STREAM_DAILY_REFUNDS_BY_TYPE = f"""
SELECT txn_date, company_type, count(*) FILTER (in_time) AS payment_rows,
       coalesce(sum(payment_amount) FILTER (in_time), 0)::DECIMAL(28,2) AS total_paid,
       coalesce(sum(amount_refunded) FILTER (in_time), 0)::DECIMAL(28,2) AS total_refunded,
       count(*) FILTER (in_time AND is_dispute) AS disputes, count(*) FILTER (NOT in_time) AS too_late_rows
FROM (SELECT *, transaction_on::DATE AS txn_date, loaded_on - txn_date <= 30 AS in_time,
             (SELECT min(company_type) FROM fresh_accounts a WHERE a.company_id = p.company_id) AS company_type
      FROM {DATED_PAYMENTS} p)
GROUP BY 1, 2
"""

STREAM_REFUND_ALERTS = f"""
SELECT company_id,
       DATE '1970-01-01' + (10 * (floor((transaction_on::DATE - DATE '1970-01-01') / 10) - back))::INT AS window_start,
       count(ff_id) AS txn_count, {TOTAL_PAID} AS total_paid, {TOTAL_REFUNDED} AS total_refunded, {rate()} AS refund_ratio
FROM {DATED_VENDOR_PAYMENTS}, range(3) slides(back)
GROUP BY 1, 2 HAVING txn_count >= 5 AND refund_ratio > 0.5
"""

STREAM_COLLATERAL_UPDATES = f"""
SELECT *, {COLLATERAL_EXPR} AS recommended_collateral_pct
FROM (SELECT company_id, max(scored_at) AS scored_at, count(*) AS scores_seen,
             last(score ORDER BY scored_at, score) AS predicted_refund_risk
      FROM score_feed WHERE {VALID_SCORE_FILTER} GROUP BY 1)
JOIN (SELECT company_id, max(historical_rate) AS historical_rate FROM ({HISTORICAL_RATE}) GROUP BY 1)
USING (company_id)
"""

STREAM_SCORE_OUTCOMES = f"""
SELECT company_id, scored_at, score, count(*) AS payment_rows, {TOTAL_PAID} AS total_paid, {TOTAL_REFUNDED} AS total_refunded,
       (total_refunded > 0)::INT AS refund_flag
FROM {DEDUPLICATED_SCORES} JOIN payments USING (company_id)
WHERE transaction_on >= scored_at AND transaction_on < scored_at + INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""

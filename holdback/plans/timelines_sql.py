"""DuckDB SQL equivalents of the ``timelines`` queries, joining each date to all relevant payments."""

from holdback.plans.features_sql import (
    TXN_DATE_AGGREGATES,
    DISPUTE_COUNT,
    LIFETIME_AGGREGATES,
    TOTAL_PAID,
    TOTAL_REFUNDED,
    aggregate_by_vendor_sql,
    days_between_sql,
)
from holdback.plans.ledger_sql import rate

DATED_PAYMENTS = "(SELECT * FROM payments WHERE transaction_on IS NOT NULL)"
DATED_VENDOR_PAYMENTS = "(SELECT * FROM payments WHERE transaction_on IS NOT NULL AND company_id IS NOT NULL)"

MONTHLY_FEATURE_BACKFILL = f"""
SELECT snapshot::DATE AS snapshot_date, company_id, count(ff_id) AS num_transactions,
       {TOTAL_PAID} AS total_payment_usd, {TOTAL_REFUNDED} AS total_refunded_usd, {rate()} AS refund_rate,
       {DISPUTE_COUNT} AS num_disputes, {days_between_sql("max(transaction_on)", "snapshot")} AS days_since_last_txn,
       sum((ff_id IS NOT NULL)::INT) FILTER (recent)::BIGINT AS recent_txns,
       sum(coalesce(payment_amount, 0)) FILTER (recent)::DECIMAL(28,2) AS recent_total_paid,
       sum(coalesce(amount_refunded, 0)) FILTER (recent)::DECIMAL(28,2) AS recent_refunds
FROM (SELECT *, transaction_on >= snapshot - INTERVAL 90 DAY AS recent
      FROM {DATED_VENDOR_PAYMENTS}
      JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) months(snapshot)
        ON transaction_on < snapshot AND loaded_on <= snapshot)
GROUP BY snapshot, company_id
"""

_ROLLING_AMOUNT_AGGREGATES = ", ".join(
    f"coalesce(sum({column}) FILTER (age < {days}), 0)::DECIMAL(28,2) AS {prefix}_{days}d"
    for days in (7, 30, 90, 120)
    for prefix, column in (("paid", "payment_amount"), ("refunded", "amount_refunded"))
)

ROLLING_DAILY_WINDOWS = f"""
SELECT company_id, txn_date, {_ROLLING_AMOUNT_AGGREGATES},
       count(payment_amount) FILTER (age < 30) AS txn_count_30d,
       count(*) FILTER (is_dispute AND age < 30) AS disputes_30d
FROM (SELECT *, txn_date - transaction_on::DATE AS age
      FROM (SELECT DISTINCT company_id, transaction_on::DATE AS txn_date FROM {DATED_VENDOR_PAYMENTS})
      JOIN {DATED_VENDOR_PAYMENTS} USING (company_id))
WHERE age BETWEEN 0 AND 119 GROUP BY company_id, txn_date
"""

WALK_FORWARD_LABELS = f"""
SELECT cutoff::DATE AS cutoff_date, company_id,
       count(ff_id) FILTER (transaction_on < cutoff) AS past_transactions,
       coalesce(sum(payment_amount) FILTER (transaction_on >= cutoff), 0)::DECIMAL(28,2) AS horizon_paid,
       coalesce(sum(amount_refunded) FILTER (transaction_on >= cutoff), 0)::DECIMAL(28,2) AS horizon_refunded,
       (horizon_refunded > 0)::INT AS refund_flag
FROM {DATED_VENDOR_PAYMENTS}
JOIN generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-07-01', INTERVAL 3 MONTH) quarters(cutoff)
  ON transaction_on < cutoff + INTERVAL 120 DAY
GROUP BY cutoff, company_id HAVING min(transaction_on) < cutoff AND max(transaction_on) >= cutoff
"""

INCREMENTAL_FEATURE_UPSERT = aggregate_by_vendor_sql(
    DATED_PAYMENTS, f"{LIFETIME_AGGREGATES}, {TXN_DATE_AGGREGATES}"
)

COHORT_REFUND_CURVES = f"""
WITH cohorts AS ({aggregate_by_vendor_sql(DATED_PAYMENTS, "date_trunc('month', min(transaction_on))::DATE AS cohort_month")}),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
     vendor_months AS (
        SELECT cohort_month, date_diff('month', cohort_month, transaction_on)::INT AS months_since, company_id,
               {TOTAL_PAID} AS paid, {TOTAL_REFUNDED} AS refunded
        FROM {DATED_PAYMENTS} JOIN cohorts USING (company_id) GROUP BY ALL),
     curves AS (
        SELECT cohort_month, months_since, cohort_size, count(*) AS active_vendors,
               count(*) FILTER (refunded > 0) AS refunding_vendors,
               sum(paid)::DECIMAL(28,2) AS total_paid, sum(refunded)::DECIMAL(28,2) AS total_refunded
        FROM vendor_months JOIN sizes USING (cohort_month) GROUP BY ALL)
SELECT *, (sum(total_refunded) OVER so_far)::DOUBLE / coalesce(nullif(sum(total_paid) OVER so_far, 0), 1)::DOUBLE
          AS cumulative_refund_rate
FROM curves WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since)
"""

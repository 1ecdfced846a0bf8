"""DuckDB SQL equivalents of the ``features`` queries, with one aggregation per feature group."""

from holdback.plans.accounts_sql import INDICATOR_COLUMNS, with_accounts
from holdback.plans.ledger_sql import (
    POST_CUTOFF_PAYMENTS,
    PAYMENT_HISTORY,
    LATEST_TXN_TIME,
    PRE_CUTOFF_PAYMENTS,
    rate,
)

TOTAL_PAID = "coalesce(sum(payment_amount), 0)::DECIMAL(28,2)"
TOTAL_REFUNDED = "coalesce(sum(amount_refunded), 0)::DECIMAL(28,2)"
DISPUTE_COUNT = "count(*) FILTER (is_dispute)"

_REFERENCE_DATE = "TIMESTAMP '2024-12-01'"
_STANDARD_WINDOW_DAYS = {30: 30, 90: 90, 120: 120, 7: 30}


def days_between_sql(start: str, end: str) -> str:
    """Build an expression for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def aggregate_by_vendor_sql(
    payments_sql: str, aggregates: str, condition: str = "true"
) -> str:
    """Build a query that aggregates the payments matching ``condition`` by vendor."""
    return f"""
    SELECT company_id, {aggregates} FROM {payments_sql} WHERE company_id IS NOT NULL AND {condition} GROUP BY company_id
    """


LIFETIME_AGGREGATES = f"""
    count(ff_id) AS num_transactions, {TOTAL_PAID} AS total_payment_usd, {TOTAL_REFUNDED} AS total_refunded_usd,
    avg(payment_amount) AS avg_payment, max(payment_amount) AS max_payment,
    count(*) FILTER (amount_refunded > 0) AS num_refunds, {DISPUTE_COUNT} AS num_disputes, {rate()} AS refund_rate
"""
TXN_DATE_AGGREGATES = (
    "min(transaction_on) AS first_txn_date, max(transaction_on) AS last_txn_date"
)

_ACTIVE_DAYS = days_between_sql("min(transaction_on)", "max(transaction_on)")
_FREQUENCY_AGGREGATES = f"""
    count(ff_id) AS total_txns, {_ACTIVE_DAYS} + 1 AS txn_period_days,
    total_txns / (txn_period_days / 30) AS txns_per_month
"""


def _recency_aggregates_sql(reference_date: str) -> str:
    return f"{days_between_sql('max(transaction_on)', reference_date)} AS days_since_last_txn, {_ACTIVE_DAYS} AS active_days"


def _recent_activity_sql(payments_sql: str, reference_date: str) -> str:
    aggregates = f"""count(ff_id) AS recent_txns, {TOTAL_PAID} AS recent_total_paid, {TOTAL_REFUNDED} AS recent_refunds,
                     {rate()} AS recent_refund_ratio"""
    return aggregate_by_vendor_sql(
        payments_sql,
        aggregates,
        f"transaction_on >= {reference_date} - INTERVAL 90 DAY",
    )


def trailing(payments_sql: str, days: int, prefix: str) -> str:
    """Build a query for per-vendor totals over the trailing ``days`` days, ending at the latest payment in the input."""
    aggregates = f"""count(payment_amount) AS {prefix}txn_count, {TOTAL_PAID} AS {prefix}total_paid,
                     {TOTAL_REFUNDED} AS {prefix}total_refunds, {DISPUTE_COUNT} AS {prefix}total_disputes"""
    window_start = (
        f"(SELECT max(transaction_on) FROM {payments_sql}) - INTERVAL {days} DAY"
    )
    return aggregate_by_vendor_sql(
        payments_sql, aggregates, f"transaction_on >= {window_start}"
    )


def left_join_sql(base_query: str, *subqueries: str) -> str:
    """Build a query that left joins ``base_query`` to each per-vendor subquery on ``company_id``."""
    return f"SELECT * FROM ({base_query})" + "".join(
        f" LEFT JOIN ({subquery}) USING (company_id)" for subquery in subqueries
    )


def _join_feature_blocks_sql(
    payments_sql: str, reference_date: str, window_days: dict[int, int]
) -> str:
    lifetime_query = aggregate_by_vendor_sql(
        payments_sql,
        f"{LIFETIME_AGGREGATES}, {TXN_DATE_AGGREGATES}, {_recency_aggregates_sql(reference_date)}, {_FREQUENCY_AGGREGATES}",
    )
    window_queries = [
        trailing(payments_sql, days, f"last_{label}_days_")
        for label, days in window_days.items()
    ]
    return left_join_sql(
        lifetime_query,
        _recent_activity_sql(payments_sql, reference_date),
        *window_queries,
    )


def _vendor_features_sql(
    payments_sql: str, reference_date: str, window_days: dict[int, int]
) -> str:
    return f"SELECT * EXCLUDE (first_txn_date, last_txn_date) FROM ({_join_feature_blocks_sql(payments_sql, reference_date, window_days)})"


def _encode_features_sql(features_sql: str, accounts_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (company_type, member_segment_atv, has_account), {INDICATOR_COLUMNS}
    FROM {with_accounts(features_sql, accounts_table)}
    """


REFUND_LABELS = aggregate_by_vendor_sql(
    POST_CUTOFF_PAYMENTS,
    f"{TOTAL_REFUNDED} AS future_refunded, (future_refunded > 0)::INT AS refund_flag",
)


def _training_table_sql(reference_date: str, window_days: dict[int, int]) -> str:
    return f"""
    SELECT * EXCLUDE (future_refunded)
    FROM ({_encode_features_sql(_vendor_features_sql(PRE_CUTOFF_PAYMENTS, reference_date, window_days), "vendor_accounts")})
    JOIN ({REFUND_LABELS}) USING (company_id)
    """


LIFETIME_TOTALS = aggregate_by_vendor_sql(PRE_CUTOFF_PAYMENTS, LIFETIME_AGGREGATES)
REFUND_RATE = aggregate_by_vendor_sql(
    PAYMENT_HISTORY, f"count(ff_id) AS num_transactions, {rate()} AS refund_rate"
)
RECENCY = aggregate_by_vendor_sql(
    PRE_CUTOFF_PAYMENTS, _recency_aggregates_sql(_REFERENCE_DATE)
)
FREQUENCY = aggregate_by_vendor_sql(PRE_CUTOFF_PAYMENTS, _FREQUENCY_AGGREGATES)
RECENCY_FREQUENCY = aggregate_by_vendor_sql(
    PRE_CUTOFF_PAYMENTS,
    f"{TXN_DATE_AGGREGATES}, {_recency_aggregates_sql(_REFERENCE_DATE)}, {_FREQUENCY_AGGREGATES}",
)
RECENT_ACTIVITY = left_join_sql(
    f"SELECT company_id FROM ({REFUND_RATE})",
    _recent_activity_sql(PAYMENT_HISTORY, LATEST_TXN_TIME),
)

TRAILING_WINDOWS = " UNION ALL ".join(
    f"SELECT company_id, {days} AS window_days, * EXCLUDE (company_id) FROM ({trailing(PAYMENT_HISTORY, days, '')})"
    for days in (7, 30, 90, 120)
)
TRAILING_7D = trailing(PRE_CUTOFF_PAYMENTS, 30, "last_7_days_")
TRAILING_30D = trailing(PRE_CUTOFF_PAYMENTS, 30, "last_30_days_")
TRAILING_90D = trailing(PRE_CUTOFF_PAYMENTS, 90, "last_90_days_")
TRAILING_120D = trailing(PRE_CUTOFF_PAYMENTS, 120, "last_120_days_")

JOIN_FEATURE_BLOCKS = _join_feature_blocks_sql(
    PRE_CUTOFF_PAYMENTS, _REFERENCE_DATE, _STANDARD_WINDOW_DAYS
)
DROP_NON_FEATURES = _vendor_features_sql(
    PRE_CUTOFF_PAYMENTS, _REFERENCE_DATE, _STANDARD_WINDOW_DAYS
)
JOIN_ACCOUNTS = f"SELECT * FROM {with_accounts(LIFETIME_TOTALS, 'vendor_accounts')}"
JOIN_LABELS = left_join_sql(
    LIFETIME_TOTALS, f"SELECT company_id, refund_flag FROM ({REFUND_LABELS})"
)
KEEP_LABELLED = f"{JOIN_LABELS} WHERE refund_flag IS NOT NULL"

TRAINING_TABLE = _training_table_sql(_REFERENCE_DATE, _STANDARD_WINDOW_DAYS)
TRAINING_TABLE_AS_OF = _training_table_sql(
    "TIMESTAMP '2024-01-01'", _STANDARD_WINDOW_DAYS | {7: 7}
)
BASIC_TRAINING_TABLE = _training_table_sql(_REFERENCE_DATE, {})

CURRENT_FEATURES = _vendor_features_sql(
    PAYMENT_HISTORY, LATEST_TXN_TIME, _STANDARD_WINDOW_DAYS
)
SCORING_TABLE = _encode_features_sql(CURRENT_FEATURES, "fresh_accounts")

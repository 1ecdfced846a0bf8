"""DuckDB SQL equivalents of the ``ledger`` queries."""

from collections.abc import Callable

# Subqueries for the three time-based subsets of the ledger.
PRE_CUTOFF_PAYMENTS = (
    "(SELECT * FROM payments WHERE transaction_on < TIMESTAMP '2024-01-01')"
)
POST_CUTOFF_PAYMENTS = (
    "(SELECT * FROM payments WHERE transaction_on >= TIMESTAMP '2024-01-01')"
)
LATEST_TXN_TIME = "(SELECT max(transaction_on) FROM payments)"
PAYMENT_HISTORY = f"(SELECT * FROM payments WHERE transaction_on < {LATEST_TXN_TIME})"


def explode_csv_fields_sql(table: str) -> str:
    """Build SQL that explodes CSV records into one row per field, with its header name and raw value (null if missing)."""
    return f"""
    SELECT record_id, file_name, malformed, upper(trim(names[place], ' "')) AS name,
           CASE WHEN trim(text, ' ') NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN text END AS text
    FROM (
        SELECT *, NOT closed OR len(fields) > len(names) AS malformed,
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
        FROM (
            SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
            FROM (
                SELECT record_id, file_name, string_split(header_line, ',') AS names,
                       regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
                       regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') AS closed
                FROM {table})))
    """


def csv_field_sql(field_name: str, trimmed: bool = True) -> str:
    """Build an aggregate expression that extracts one field's value from ``explode_csv_fields_sql`` rows."""
    value_expr = "trim(text, ' ')" if trimmed else "text"
    return f"max({value_expr}) FILTER (name = '{field_name.upper()}')"


def parse_id_sql(text: str) -> str:
    """Build an expression that parses a string as a BIGINT ID, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.]0)?') THEN TRY_CAST({text} AS BIGINT) END"


def _parse_amount_sql(text: str) -> str:
    is_decimal = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({text} AS DECIMAL(18,2)) END"


def _parse_timestamp_sql(text: str) -> str:
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{time_pattern})?')"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({text} AS TIMESTAMP) END"


def _parse_relaxed_amount_sql(text: str) -> str:
    is_currency = f"regexp_full_match({text}, '[+-]?[$]?([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]*)([.][0-9]*)?')"
    is_scientific = (
        f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+')"
    )
    amount_expr = _parse_amount_sql(f"translate({text}, '$,', '')")
    return f"CASE WHEN {is_currency} THEN {amount_expr} WHEN {is_scientific} THEN TRY_CAST({text} AS DECIMAL(18,2)) END"


def _parse_relaxed_timestamp_sql(text: str) -> str:
    date_expr = f"""CASE WHEN NOT regexp_matches({text}, '^[0-9]{{2}}/[0-9]{{2}}/') THEN ({text})[1:10]
                   WHEN ({text})[1:2] > '12' THEN concat_ws('-', ({text})[7:10], ({text})[4:5], ({text})[1:2])
                   ELSE concat_ws('-', ({text})[7:10], ({text})[1:2], ({text})[4:5]) END"""
    time_expr = f"regexp_replace(({text})[11:], '(.)Z$', '\\1')"
    return _parse_timestamp_sql(
        f"({date_expr} || {time_expr} || CASE WHEN len({time_expr}) = 6 THEN ':00' ELSE '' END)"
    )


def _payment_records_sql(
    parse_timestamp: Callable[[str], str], parse_amount: Callable[[str], str]
) -> str:
    return f"""
SELECT record_id, file_name, {csv_field_sql("transaction_on")} AS time_text,
       {parse_id_sql(csv_field_sql("ff_id"))} AS ff_id,
       {parse_id_sql(csv_field_sql("company_id"))} AS company_id,
       {parse_timestamp(csv_field_sql("transaction_on"))} AS transaction_on,
       {parse_amount(csv_field_sql("payment_amount"))} AS payment_amount,
       {parse_amount(csv_field_sql("amount_refunded"))} AS amount_refunded,
       CASE WHEN lower({csv_field_sql("is_dispute")}) IN ('true', '1', '1.0') THEN true
            WHEN lower({csv_field_sql("is_dispute")}) IN ('false', '0', '0.0') THEN false END AS is_dispute,
       malformed
           OR ({csv_field_sql("ff_id")} IS NOT NULL AND ff_id IS NULL)
           OR ({csv_field_sql("company_id")} IS NOT NULL AND company_id IS NULL)
           OR ({csv_field_sql("payment_amount")} IS NOT NULL AND payment_amount IS NULL)
           OR ({csv_field_sql("amount_refunded")} IS NOT NULL AND amount_refunded IS NULL)
           OR ({csv_field_sql("is_dispute")} IS NOT NULL AND is_dispute IS NULL) AS rejected
FROM ({explode_csv_fields_sql("payment_csv")}) GROUP BY record_id, file_name, malformed
"""


PAYMENT_RECORDS = _payment_records_sql(_parse_timestamp_sql, _parse_amount_sql)
RELAXED_PAYMENT_RECORDS = _payment_records_sql(
    _parse_relaxed_timestamp_sql, _parse_relaxed_amount_sql
)

VALIDATE_PAYMENT_FILES = f"""
SELECT file_name, count(*) AS record_count,
       count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (NOT rejected AND time_text IS NULL) AS missing_time_count,
       count(*) FILTER (NOT rejected AND time_text IS NOT NULL AND transaction_on IS NULL) AS bad_time_count,
       count(transaction_on) FILTER (NOT rejected) AS dated_count,
       min(transaction_on) FILTER (NOT rejected) AS first_time,
       max(transaction_on) FILTER (NOT rejected) AS last_time,
       rejected_count = 0 AND bad_time_count = 0 AS passes_strict
FROM ({PAYMENT_RECORDS}) GROUP BY file_name
"""

PARSE_EVENT_TIME = f"""
SELECT record_id, {csv_field_sql("transaction_on", trimmed=False)} AS time_text,
       {_parse_timestamp_sql(csv_field_sql("transaction_on"))} AS transaction_on
FROM ({explode_csv_fields_sql("payment_csv")}) GROUP BY record_id
"""

UNION_BATCHES = f"""
SELECT date_trunc('month', transaction_on)::DATE AS month_start,
       count(*) FILTER (origin = 'ledger') AS ledger_rows,
       count(*) FILTER (origin = 'csv') AS csv_rows,
       count(DISTINCT company_id) AS vendor_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(28,2) AS total_paid,
       coalesce(sum(amount_refunded), 0)::DECIMAL(28,2) AS total_refunded
FROM (SELECT 'ledger' AS origin, * FROM payments
      UNION ALL BY NAME SELECT 'csv' AS origin, * FROM ({PAYMENT_RECORDS}) WHERE NOT rejected)
GROUP BY 1
"""

DROP_UNDATED = "SELECT * FROM payments WHERE transaction_on IS NOT NULL"

SPLIT_AT_CUTOFF = f"""
SELECT * EXCLUDE (loaded_on), 'past' AS period_name FROM {PRE_CUTOFF_PAYMENTS}
UNION ALL SELECT * EXCLUDE (loaded_on), 'future' FROM {POST_CUTOFF_PAYMENTS}
"""

HISTORY_BEFORE_LATEST = f"SELECT * FROM {PAYMENT_HISTORY}"

LOOKBACK_FILTER = f"SELECT * FROM payments WHERE transaction_on >= {LATEST_TXN_TIME} - INTERVAL 90 DAY"

TIME_BOUNDS = f"""
SELECT min(transaction_on) AS earliest_time, max(transaction_on) AS latest_time,
       count(*) FILTER (transaction_on = {LATEST_TXN_TIME}) AS rows_at_latest,
       (SELECT max(transaction_on) FROM {PAYMENT_HISTORY}) AS scoring_anchor,
       (SELECT max(transaction_on) FROM {PRE_CUTOFF_PAYMENTS}) AS training_anchor,
       count(*) - count(transaction_on) AS undated_rows
FROM payments
"""

PAYMENT_QUALITY_AUDIT = """
SELECT date_trunc('month', loaded_on)::DATE AS load_month, count(*) AS row_count,
       count(*) - count(ff_id) AS null_ff_id,
       count(*) - count(company_id) AS null_company_id,
       count(*) - count(transaction_on) AS null_time,
       count(*) - count(payment_amount) AS null_payment,
       count(*) - count(amount_refunded) AS null_refund,
       count(*) - count(is_dispute) AS null_dispute,
       count(*) FILTER (payment_amount <= 0) AS nonpositive_payments,
       count(*) FILTER (amount_refunded < 0) AS negative_refunds,
       count(*) FILTER (amount_refunded > 0 AND amount_refunded > payment_amount) AS excess_refunds,
       count(*) FILTER (loaded_on > transaction_on::DATE + 1) AS late_rows
FROM payments GROUP BY 1
"""

REPEATED_PAYMENT_IDS = """
SELECT ff_id, count(*) AS copies,
       count(DISTINCT (company_id, transaction_on, payment_amount, amount_refunded, is_dispute)) AS version_count,
       min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on,
       coalesce(sum(payment_amount) FILTER (place > 1), 0)::DECIMAL(28,2) AS excess_paid,
       coalesce(sum(amount_refunded) FILTER (place > 1), 0)::DECIMAL(28,2) AS excess_refunded
FROM (SELECT *, row_number() OVER (
          PARTITION BY ff_id
          ORDER BY loaded_on DESC, coalesce(payment_amount, 0) DESC, coalesce(amount_refunded, 0) DESC) AS place
      FROM payments WHERE ff_id IS NOT NULL)
GROUP BY ff_id HAVING count(*) > 1
"""


def rate(condition: str = "true") -> str:
    """Build the refund rate aggregate (refunded / paid) for payments matching ``condition``; null if none match."""
    total_paid = f"sum(coalesce(payment_amount, 0)) FILTER ({condition})"
    return f"sum(coalesce(amount_refunded, 0)) FILTER ({condition})::DOUBLE / if({total_paid} = 0, 1, {total_paid})::DOUBLE"


LATE_PAYMENT_RESTATEMENT = f"""
SELECT company_id, count(*) FILTER (loaded_on > DATE '2024-01-01') AS late_rows,
       count(ff_id) FILTER (loaded_on <= DATE '2024-01-01') AS transactions_then,
       count(ff_id) AS transactions_now,
       {rate("loaded_on <= DATE '2024-01-01'")} AS refund_rate_then, {rate()} AS refund_rate_now,
       transactions_then < 5 AND transactions_now >= 5 AS leaves_fallback
FROM {PRE_CUTOFF_PAYMENTS} WHERE company_id IS NOT NULL GROUP BY company_id HAVING late_rows > 0
"""

VENDOR_COVERAGE = f"""
WITH vendors AS (
    SELECT company_id,
           EXISTS (FROM {PRE_CUTOFF_PAYMENTS} p WHERE p.company_id = v.company_id) AS has_past,
           EXISTS (FROM {POST_CUTOFF_PAYMENTS} p WHERE p.company_id = v.company_id) AS has_future,
           EXISTS (FROM {PAYMENT_HISTORY} p WHERE p.company_id = v.company_id) AS has_history,
           (SELECT count(*) FROM vendor_accounts a WHERE a.company_id = v.company_id) AS training_accounts,
           (SELECT count(*) FROM fresh_accounts a WHERE a.company_id = v.company_id) AS scoring_accounts
    FROM (SELECT company_id FROM payments UNION SELECT company_id FROM vendor_accounts
          UNION SELECT company_id FROM fresh_accounts) v
    WHERE company_id IS NOT NULL)
SELECT company_id,
       CASE WHEN has_past AND has_future THEN 'labelled' WHEN has_past THEN 'no_label'
            WHEN has_future THEN 'no_history' ELSE 'no_dated_payments' END AS training_status,
       CASE WHEN has_history THEN 'scored' WHEN has_past OR has_future THEN 'only_at_latest'
            ELSE 'no_dated_payments' END AS scoring_status,
       training_accounts, scoring_accounts,
       if(has_past AND has_future, greatest(1, training_accounts), 0) AS training_rows,
       if(has_history, greatest(1, scoring_accounts), 0) AS scoring_rows
FROM vendors
"""

"""Column names and data types shared across modules."""

VENDOR_ID = "company_id"

PAYMENT_ID = "ff_id"
TRANSACTION_TIME = "transaction_on"
TRANSACTION_MONTH = "txn_month"
PAYMENT_AMOUNT = "payment_amount"
REFUND_AMOUNT = "amount_refunded"
IS_DISPUTE = "is_dispute"
LOADED_ON = "loaded_on"
PAYMENT_COLUMNS = (
    PAYMENT_ID,
    VENDOR_ID,
    TRANSACTION_TIME,
    PAYMENT_AMOUNT,
    REFUND_AMOUNT,
    IS_DISPUTE,
)

COMPANY_TYPE = "company_type"
SEGMENT = "member_segment_atv"
CATEGORICAL_COLUMNS = (COMPANY_TYPE, SEGMENT)
ACCOUNT_NUMERIC_COLUMNS = (
    "months_age",
    "gpv_2years",
    "projects_2years",
    "payments_not_manual",
)
HAS_ACCOUNT = "has_account"

SCORE = "score"
SCORED_AT = "scored_at"
MODEL_NAME = "model_name"

LABEL = "refund_flag"
SPLIT = "split_name"
CLASS_WEIGHT = "class_weight"
RISK = "predicted_refund_risk"
HISTORICAL_RATE = "historical_rate"
COLLATERAL_PCT = "recommended_collateral_pct"

# Monetary amounts use decimal types so that totals do not depend on how rows are partitioned.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
HELD_AMOUNT_TYPE = "decimal(38,4)"

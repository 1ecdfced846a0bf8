"""Schemas and readers for the warehouse tables used by the named queries: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdback.sources.files import join_path

_ACCOUNTS_SCHEMA = (
    "account_id bigint, company_id bigint, company_type string, member_segment_atv string, "
    "months_age double, no_of_employees string, gpv_2years double, projects_2years double, "
    "payments_not_manual double, address string, website_url string"
)
_CSV_RECORDS_SCHEMA = (
    "record_id bigint, file_name string, header_line string, record_text string"
)

SCHEMAS = {
    "payments": (
        "ff_id bigint, company_id bigint, transaction_on timestamp_ntz, payment_amount decimal(18,2), "
        "amount_refunded decimal(18,2), is_dispute boolean, loaded_on date"
    ),
    "vendor_accounts": _ACCOUNTS_SCHEMA,
    "fresh_accounts": _ACCOUNTS_SCHEMA,
    "payment_csv": _CSV_RECORDS_SCHEMA,
    "account_csv": _CSV_RECORDS_SCHEMA,
    "score_feed": "company_id bigint, scored_at timestamp_ntz, score double",
    "trial_scores": "company_id bigint, model_name string, score double",
    "policy_settings": (
        "policy_id bigint, policy_name string, min_prob_threshold double, "
        "weight_pred_min double, weight_pred_max double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several warehouse tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]

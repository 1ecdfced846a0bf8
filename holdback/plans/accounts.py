"""Queries over the account snapshots and their categorical encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from holdback.columns import (
    ACCOUNT_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    COMPANY_TYPE,
    SEGMENT,
    VENDOR_ID,
)
from holdback.jobs.upkeep import AccountTable
from holdback.operators import accounts, drift, encoding
from holdback.operators.contract import FeatureContract
from holdback.operators.encoding import Vocabulary
from holdback.operators.feature_tables import encode_for_scoring
from holdback.operators.payments import drop_null_vendors, filter_before_latest
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.sinks import write_table
from holdback.sources.tables import read_table, read_tables

_SHORT_NAMES = {COMPANY_TYPE: "type", SEGMENT: "segment"}


def account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric attributes, categorical attributes and employee counts of the training accounts."""
    return accounts.select_account_attributes(
        read_table(spark, data_dir, "vendor_accounts"), "no_of_employees"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and write the training accounts, then return them with the indicators as arrays."""
    attributes = accounts.select_account_attributes(
        read_table(spark, data_dir, "vendor_accounts")
    )
    vocabulary = Vocabulary.fit(attributes)
    encoded = encoding.one_hot_encode(attributes, vocabulary.indicators).drop(
        *CATEGORICAL_COLUMNS
    )
    stored = write_table(encoded, create_scratch_folder(spark, "encoding"), "accounts")
    return stored.select(
        VENDOR_ID, *ACCOUNT_NUMERIC_COLUMNS, *flag_array_columns(vocabulary)
    )


def feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered training columns, as loaded from the saved contract at scoring time."""
    return round_trip_contract(spark, data_dir).describe(spark)


def align_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendors being scored, with flags for exactly the category levels that training saw."""
    contract = round_trip_contract(spark, data_dir)
    return _build_aligned_vendors(spark, data_dir, contract).select(
        VENDOR_ID, *flag_array_columns(contract.vocabulary)
    )


def active_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active type and segment indicators in the model input for each vendor being scored."""
    contract = round_trip_contract(spark, data_dir)
    return _build_aligned_vendors(spark, data_dir, contract).select(
        VENDOR_ID, *active_indicator_columns(contract.vocabulary)
    )


def account_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fresh snapshot into the stored training accounts and tag each row with its change type."""
    account_table = AccountTable(spark, create_scratch_folder(spark, "account-book"))
    for table_name in ("vendor_accounts", "fresh_accounts"):
        account_table.merge(read_table(spark, data_dir, table_name), table_name)
    return account_table.table.read()


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category levels between the training and fresh accounts, flagging levels unseen in training."""
    return drift.category_drift(
        *read_tables(spark, data_dir, "vendor_accounts", "fresh_accounts")
    )


def round_trip_contract(spark: SparkSession, data_dir: str) -> FeatureContract:
    """Fit a contract on the training accounts, then save and reload it as the training and scoring jobs do."""
    contract_dir = create_scratch_folder(spark, "contract")
    FeatureContract.fit(read_table(spark, data_dir, "vendor_accounts")).save(
        spark, contract_dir
    )
    return FeatureContract.load(spark, contract_dir)


def flag_array_columns(vocabulary: Vocabulary) -> list[Column]:
    """Return the indicators as ``type_flags`` and ``segment_flags`` arrays, so the schema is independent of the levels."""
    return [
        encoding.indicator_array(vocabulary.indicators_of(source_column)).alias(
            f"{prefix}_flags"
        )
        for source_column, prefix in _SHORT_NAMES.items()
    ]


def active_indicator_columns(vocabulary: Vocabulary) -> list[Column]:
    """Return the names of the active indicators as ``type_indicator`` and ``segment_indicator``."""
    return [
        encoding.active_indicator_name(vocabulary.indicators_of(source_column)).alias(
            f"{prefix}_indicator"
        )
        for source_column, prefix in _SHORT_NAMES.items()
    ]


def _build_aligned_vendors(
    spark: SparkSession, data_dir: str, contract: FeatureContract
) -> DataFrame:
    payments, fresh_accounts = read_tables(
        spark, data_dir, "payments", "fresh_accounts"
    )
    vendors = (
        drop_null_vendors(filter_before_latest(payments)).select(VENDOR_ID).distinct()
    )
    return encode_for_scoring(
        accounts.join_accounts(vendors, fresh_accounts), fresh_accounts, contract
    )

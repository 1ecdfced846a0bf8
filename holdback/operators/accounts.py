"""Select vendor account attributes, join them to vendor features and upsert account snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from holdback.columns import (
    ACCOUNT_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    COMPANY_TYPE,
    HAS_ACCOUNT,
    VENDOR_ID,
)
from holdback.functions.numbers import nan_to_null
from holdback.operators.payments import drop_null_vendors
from holdback.operators.skew import salted_join


def clean_numeric_attributes(accounts: DataFrame) -> DataFrame:
    """Cast the numeric attributes to double and replace NaN with null."""
    return accounts.withColumns(
        {
            name: nan_to_null(col(name).cast("double"))
            for name in ACCOUNT_NUMERIC_COLUMNS
        }
    )


def select_account_attributes(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the vendor id and the model's numeric and categorical attributes, followed by any ``extra_cols``."""
    categorical_cols = [
        col(name).cast("string").alias(name) for name in CATEGORICAL_COLUMNS
    ]
    return clean_numeric_attributes(accounts).select(
        VENDOR_ID, *ACCOUNT_NUMERIC_COLUMNS, *categorical_cols, *extra_cols
    )


def join_accounts(
    features: DataFrame,
    accounts: DataFrame,
    hot_keys: Mapping[object, int] | None = None,
) -> DataFrame:
    """Join account attributes to per-vendor rows.

    A vendor gets one row per account. A vendor with no account keeps a single row with null attributes;
    ``has_account`` distinguishes this from an account whose attributes are all null. Pass ``hot_keys`` if the
    skewed vendor ids in ``accounts`` are already known.
    """
    attributes = drop_null_vendors(select_account_attributes(accounts)).withColumn(
        HAS_ACCOUNT, lit(True)
    )
    return salted_join(attributes, features, VENDOR_ID, "right", hot=hot_keys).select(
        *features.columns,
        *ACCOUNT_NUMERIC_COLUMNS,
        *CATEGORICAL_COLUMNS,
        col(HAS_ACCOUNT).isNotNull().alias(HAS_ACCOUNT),
    )


def get_vendor_types(accounts: DataFrame) -> DataFrame:
    """Return each vendor's distinct company types, counting null as a type."""
    return drop_null_vendors(accounts).select(VENDOR_ID, COMPANY_TYPE).distinct()


def upsert_snapshot(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Replace all stored rows of each vendor in ``snapshot`` with its snapshot rows, and add ``change_kind``.

    ``change_kind`` is 'inserted' for a new vendor, 'absent' for one missing from the snapshot, 'unchanged' if both
    sides have the same distinct rows for it, and 'updated' otherwise. Rows with a null vendor id are dropped.
    """
    columns = stored.columns
    is_fresh = col("is_fresh")
    in_stored = col("in_stored")
    in_fresh = col("in_fresh")
    combined = stored.withColumn("is_fresh", lit(False)).unionByName(
        snapshot.withColumn("is_fresh", lit(True))
    )
    combined = drop_null_vendors(clean_numeric_attributes(combined))

    versions = combined.groupBy(*columns).agg(
        bool_or(~is_fresh).alias("in_stored"), bool_or(is_fresh).alias("in_fresh")
    )
    change_kind = (
        when(~bool_or(in_stored), "inserted")
        .when(~bool_or(in_fresh), "absent")
        .when(bool_and(in_stored & in_fresh), "unchanged")
        .otherwise("updated")
    )
    changes = versions.groupBy(VENDOR_ID).agg(change_kind.alias("change_kind"))
    merged = salted_join(combined, changes, VENDOR_ID).filter(
        is_fresh | (col("change_kind") == "absent")
    )
    return merged.select(*columns, "change_kind")

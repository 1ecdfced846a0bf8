"""Load a job's payment and account inputs from CSV exports or tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdback.columns import AMOUNT_TYPE, IS_DISPUTE, PAYMENT_AMOUNT, REFUND_AMOUNT
from holdback.operators.payments import parse_event_time, union_batches
from holdback.sources import exports
from holdback.sources.csv_records import read_records
from holdback.sources.exports import (
    BAD_TIME,
    REASON,
    STANDARD_FORMAT,
    ExportFormat,
    Layout,
    UnreadableInput,
)
from holdback.sources.files import join_path
from holdback.sources.sinks import write_table
from holdback.sources.stored_table import StoredTable

CATALOG_PREFIX = "table:"

Locations = str | Sequence[str]


class RunInputs(NamedTuple):
    """A run's accepted rows, its rejected record counts, and whether any input was CSV."""

    payments: DataFrame
    accounts: DataFrame
    rejected_payments: int
    rejected_accounts: int
    from_files: bool


def read_transactions(
    spark: SparkSession,
    paths: Locations,
    folder: str,
    strict: bool = False,
    export_format: ExportFormat = STANDARD_FORMAT,
    with_path: bool = False,
) -> DataFrame:
    """Import payment CSV files into ``<folder>/payments`` and return the accepted rows.

    Rejected records are kept in that table's ``status=rejected`` partition. An unparseable timestamp becomes
    null or, with ``strict``, raises ``UnreadableInput``. ``with_path`` adds each row's ``file_path``.
    """
    return _filter_accepted(
        _import_payments(spark, paths, folder, strict, export_format), with_path
    )


def read_accounts(
    spark: SparkSession,
    paths: Locations,
    folder: str,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Import account CSV files into ``<folder>/accounts`` and return the accepted rows.

    Rejected records are kept in that table's ``status=rejected`` partition.
    """
    return _filter_accepted(_import_accounts(spark, paths, folder, export_format))


def load_payments(
    spark: SparkSession,
    locations: Locations,
    folder: str,
    strict: bool = False,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load payments from any mix of tables and CSV files. CSV files are imported into ``folder``."""
    return _union_sources(
        *_load_payment_sources(spark, locations, folder, strict, export_format)
    )


def load_accounts(
    spark: SparkSession,
    locations: Locations,
    folder: str,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Load accounts from any mix of tables and CSV files. CSV files are imported into ``folder``."""
    return _union_sources(
        *_load_account_sources(spark, locations, folder, export_format)
    )


def load_run_inputs(
    spark: SparkSession,
    payments: Locations,
    accounts: Locations,
    folder: str,
    strict: bool = False,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> RunInputs:
    """Load payments and accounts and count rejected records. CSV files are imported into ``<folder>/inputs``."""
    sources = (
        _load_payment_sources(
            spark, payments, join_path(folder, "inputs"), strict, export_format
        ),
        _load_account_sources(
            spark, accounts, join_path(folder, "inputs"), export_format
        ),
    )
    rejected_counts = [
        sum(df.filter("status = 'rejected'").count() for df in imports)
        for _, imports in sources
    ]
    return RunInputs(
        *(_union_sources(*source) for source in sources),
        *rejected_counts,
        any(imports for _, imports in sources),
    )


def load_table(spark: SparkSession, location: str) -> DataFrame:
    """Load a table and lowercase its column names. Raise ``ValueError`` if the location is not a table."""
    tables, _ = _resolve_locations(spark, location)
    if not tables:
        raise ValueError(f"{location} is neither Parquet data nor a stored table")
    return tables[0]


def try_load_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Load a catalog table (``table:<name>``), stored table or Parquet dataset. Return ``None`` for other files."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if (stored_table := StoredTable(spark, location)).exists():
        return stored_table.read()
    file_reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return (
        None
        if file_reader.load(location).select("path").isEmpty()
        else spark.read.parquet(location)
    )


def _resolve_locations(
    spark: SparkSession, locations: Locations
) -> tuple[list[DataFrame], list[str]]:
    """Split locations into loaded tables, with lowercase column names, and non-table paths."""
    tables, other_paths = [], []
    for location in [locations] if isinstance(locations, str) else locations:
        table = try_load_table(spark, location)
        if table is None:
            other_paths.append(location)
        else:
            tables.append(table.toDF(*[name.lower() for name in table.columns]))
    return tables, other_paths


def _load_payment_sources(
    spark: SparkSession,
    locations: Locations,
    folder: str,
    strict: bool,
    export_format: ExportFormat,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the table inputs cast to the payment column types, and the imported CSV records, if any."""
    tables, paths = _resolve_locations(spark, locations)
    column_types = {
        PAYMENT_AMOUNT: AMOUNT_TYPE,
        REFUND_AMOUNT: AMOUNT_TYPE,
        IS_DISPUTE: "boolean",
    }
    cast_exprs = {
        name: col(name).cast(data_type) for name, data_type in column_types.items()
    }
    tables = [
        parse_event_time(table, strict, export_format.time_format).withColumns(
            cast_exprs
        )
        for table in tables
    ]
    return tables, (
        [_import_payments(spark, paths, folder, strict, export_format)] if paths else []
    )


def _load_account_sources(
    spark: SparkSession, locations: Locations, folder: str, export_format: ExportFormat
) -> tuple[list[DataFrame], list[DataFrame]]:
    tables, paths = _resolve_locations(spark, locations)
    return tables, (
        [_import_accounts(spark, paths, folder, export_format)] if paths else []
    )


def _union_sources(tables: list[DataFrame], imports: list[DataFrame]) -> DataFrame:
    return union_batches(*tables, *map(_filter_accepted, imports))


def _import_payments(
    spark: SparkSession,
    paths: Locations,
    folder: str,
    strict: bool,
    export_format: ExportFormat,
) -> DataFrame:
    imported_df = _import_records(
        read_records(spark, paths, export_format.multiline),
        export_format.payments,
        folder,
    )
    if strict and (invalid_row := imported_df.filter(BAD_TIME).first()):
        raise UnreadableInput(
            f"unreadable time in {invalid_row.file_name}: {invalid_row.record_text}"
        )
    return imported_df


def _import_accounts(
    spark: SparkSession, paths: Locations, folder: str, export_format: ExportFormat
) -> DataFrame:
    records = read_records(spark, paths, export_format.multiline)
    return _import_records(records, export_format.accounts, folder).drop("file_name")


def _import_records(records: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Parse the records once and write accepted and rejected rows to one table, partitioned by status."""
    parsed_df = exports.drop_accepted_text(exports.parse_records(records, layout))
    status = when(col(REASON).isNull(), "accepted").otherwise("rejected")
    return write_table(
        parsed_df.withColumn("status", status),
        folder,
        layout.name,
        partition_by=["status"],
    )


def _filter_accepted(stored: DataFrame, with_path: bool = False) -> DataFrame:
    return exports.accepted_rows(
        stored.filter(col("status") == "accepted").drop("status"), with_path
    )

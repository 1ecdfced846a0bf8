"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from holdback.cli import main
from holdback.sources.small import create_small_df
from holdback.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    """Return the directory of the warehouse tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def to_money(value: object) -> Decimal | None:
    """Convert a value to a Decimal with two decimal places, passing None through."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def payment(
    vendor_id,
    event_time,
    paid=100,
    refunded=0,
    dispute=False,
    ff_id=1,
    loaded="2024-12-31",
) -> tuple:
    """Build a row for the payments table."""
    return (
        ff_id,
        vendor_id,
        at(event_time),
        to_money(paid),
        to_money(refunded),
        dispute,
        date.fromisoformat(loaded),
    )


def account(
    vendor_id, company_type="A", segment="S1", months_age=1.0, account_id=1
) -> tuple:
    """Build a row for an account table."""
    return (
        account_id,
        vendor_id,
        company_type,
        segment,
        months_age,
        "2-5",
        10.0,
        2.0,
        3.0,
        None,
        None,
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows using a warehouse table's schema."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def index_by_key(df: DataFrame, key: str = "company_id") -> dict:
    """Collect the rows into a dict by key column, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run(*args: object) -> int:
    """Run a CLI command in-process and return its exit code."""
    return main([str(arg) for arg in args])


def read_csv_output(path: Path) -> list[dict]:
    """Read the records from all CSV part files in a job's output directory."""
    return [
        row
        for part in sorted(path.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def run_sql(sql: str, warehouse_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of warehouse tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{warehouse_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, counting duplicates. Doubles use a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, warehouse_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query."""
    columns, rows = run_sql(sql, warehouse_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and count the rows output by its scan nodes, before any filter."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        values = [
            item
            for value in row
            for item in (value if isinstance(value, list) else [value])
        ]
        exact_values = [
            "" if isinstance(value, float) else str(value) for value in values
        ]
        doubles = [
            value
            for value in values
            if isinstance(value, float) and math.isfinite(value)
        ]
        return exact_values, [float(f"{value:.7g}") for value in doubles]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

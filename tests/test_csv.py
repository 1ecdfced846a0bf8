"""Tests for reading CSV exports. All addresses are fictitious, and malformed records are intentional."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException

from holdback.sources import inputs
from holdback.sources.sinks import read_summary, write_csv, write_summary
from tests.support import assert_same_rows, at, index_by_key, to_money, payment, table

HEADER = "COMPANY_ID,FF_ID,TRANSACTION_ON,PAYMENT_AMOUNT,AMOUNT_REFUNDED,IS_DISPUTE"
REJECTED = object()


def file_split_conf(split_bytes):
    """Return Spark settings that split files at the given size and pack several splits into each task."""
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 12,
    }


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a b+c.csv").write_bytes(
        f"\ufeff{HEADER}\r\n1,10,2023-01-01,5,0,0\r\n\r\n1,10,2023-01-01,5,0,0".encode()
    )
    (input_dir / "b.csv").write_text(
        "FF_ID,TRANSACTION_ON,COMPANY_ID\n20,not set,2\n21,2023-01-02,unknown\n22,,2\n"
    )
    (input_dir / "c.csv.gz").write_bytes(gzip.compress(b"company_id,ff_id\n3,30\n"))
    (input_dir / "empty.csv").write_text("")
    (input_dir / "header only.csv").write_text(HEADER)
    return input_dir


def test_parses_headers_per_file_and_quarantines_rejected_records(
    spark, inbox, tmp_path
):
    transactions_df = inputs.read_transactions(spark, str(inbox), str(tmp_path / "out"))
    expected = [
        ("a b+c.csv", 1, 10),
        ("a b+c.csv", 1, 10),
        ("b.csv", 2, 20),
        ("b.csv", 2, 22),
        ("c.csv.gz", 3, 30),
    ]
    assert_same_rows(
        transactions_df.select("file_name", "company_id", "ff_id"), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/payments/status=rejected"))
    assert_same_rows(
        quarantine_df.select("file_name", "record_text", "reject_reason"),
        [("b.csv", "21,2023-01-02,unknown", "unreadable company_id")],
    )


def test_loads_payments_from_mixed_table_and_file_sources(spark, inbox, tmp_path):
    table(spark, "payments", [payment(7, "2023-05-05")]).write.parquet(
        str(tmp_path / "ledger")
    )
    legacy_schema = "COMPANY_ID long, FF_ID long, TRANSACTION_ON string, PAYMENT_AMOUNT double, AMOUNT_REFUNDED double"
    legacy_df = spark.createDataFrame(
        [(8, 1, "2023-06-06", 1.5, float("nan"), 1)], f"{legacy_schema}, IS_DISPUTE int"
    )
    legacy_df.createOrReplaceTempView("legacy_payments")

    locations = [str(tmp_path / "ledger"), "table:legacy_payments", str(inbox / "c.*")]
    rows = index_by_key(inputs.load_payments(spark, locations, str(tmp_path / "out")))
    assert set(rows) == {3, 7, 8}
    assert rows[8][2:6] == (at("2023-06-06"), to_money(1.5), None, True)


def test_write_csv_round_trips_and_overwrites_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    write_csv(spark.range(50), str(tmp_path), "out")
    df = spark.createDataFrame(
        [(1, ' a,"b"\nc ', 0.1 + 0.2), (None, None, None)],
        "id long, text string, x double",
    )
    assert_same_rows(write_csv(df, str(tmp_path), "out"), df)
    assert (tmp_path / "notes.txt").exists()


def test_summary_from_failed_write_is_not_read_but_can_be_overwritten(spark, tmp_path):
    df = spark.range(3).selectExpr(
        "id company_id", "0.2D predicted_refund_risk", "0.1D recommended_collateral_pct"
    )
    write_summary(df, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        write_summary(
            df.filter("assert_true(company_id < 2, 'stopped') IS NULL"), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError, match="no job has finished"):
        read_summary(spark, str(tmp_path))
    write_summary(df, str(tmp_path))
    assert_same_rows(read_summary(spark, str(tmp_path)), df)


def test_write_csv_does_not_overwrite_unrelated_directory(spark, inbox, tmp_path):
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write_csv(spark.range(1), str(tmp_path), inbox.name)
    assert (inbox / "b.csv").exists()

"""Check that streaming jobs are up to date after each micro-batch and recover from mid-batch failures."""

import os
import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from holdback.jobs.training import fit_with_holdout
from holdback.operators.feature_tables import scoring_table
from holdback.sources.small import create_small_df
from holdback.sources.stored_table import StoredTable
from holdback.sources.tables import SCHEMAS
from holdback.streaming import refunds, scores, vendors
from tests.support import (
    account,
    assert_same_rows,
    at,
    index_by_key,
    data_dir,
    to_money,
    payment,
    run,
    table,
)


class StreamingHarness:
    """Manage the input and output directories of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")

    def stream(self, table_name):
        (self.root / table_name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(self.root / table_name)
        )

    def deliver(self, table_name, data):
        data = table(self.spark, table_name, data) if isinstance(data, list) else data
        data.coalesce(1).write.mode("append").parquet(str(self.root / table_name))

    def run(self, start_query, *inputs):
        """Process available input, then delete the last checkpoint commit so the next run replays that batch."""
        start_query(*inputs, self.folder).awaitTermination()
        commits_dir = self.root / "job/checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def read(self, table_name):
        return StoredTable(self.spark, f"{self.folder}/{table_name}").read()


@pytest.fixture
def job(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_window_advances_for_vendors_absent_from_batch(job):
    def process_batch(*rows):
        job.deliver("payments", list(rows))
        job.run(vendors.start_vendor_features, job.stream("payments"))
        row = index_by_key(job.read(vendors.FEATURES_TABLE))[1]
        return row.num_transactions, row.last_30_days_total_paid

    assert process_batch(
        payment(1, "2024-01-01", 10),
        payment(1, "2024-01-10 12:00", 5),
        payment(1, None),
    ) == (2, 15)
    assert process_batch(payment(None, "2024-02-09 12:00")) == (2, 5)
    assert process_batch(
        payment(1, "2021-01-01"), payment(2, "2024-02-09 12:00:01")
    ) == (3, None)


def test_daily_totals_count_very_late_rows_separately(spark, job):
    accounts_df = table(
        spark, "fresh_accounts", [account(1, "b"), account(1, "B"), account(1, None)]
    )
    batches = [
        [
            payment(1, "2024-01-01", 10, loaded="2024-01-02"),
            payment(None, "2024-01-01", 1, loaded="2024-01-02"),
        ],
        [
            payment(1, "2024-01-01", 5, 2, True, loaded="2024-01-31"),
            payment(2, "2024-01-01", loaded="2024-02-01"),
        ],
    ]
    for rows in batches:
        job.deliver("payments", rows)
        job.run(refunds.start_daily_refunds, job.stream("payments"), accounts_df)
    totals = index_by_key(job.read(refunds.DAILY_TOTALS_TABLE), "company_type")
    assert {company_type: row[2:] for company_type, row in totals.items()} == {
        "B": (2, 15, 2, 1, 0),
        None: (1, 1, 0, 0, 1),
    }


def test_alert_is_retracted_when_late_rows_invalidate_it(job):
    def process_batch(rows):
        job.deliver("payments", rows)
        job.run(refunds.start_refund_alerts, job.stream("payments"))
        return sorted(
            (row.company_id, row.txn_count)
            for row in job.read(refunds.ALERTS_TABLE).collect()
        )

    high_refund_rows = [
        payment(vendor, "2022-03-03", 10, 6) for vendor in (1, 2) for _ in range(5)
    ]
    assert (
        process_batch([*high_refund_rows, payment(3, "2024-11-11", 1, 1)])
        == [(1, 5)] * 3 + [(2, 5)] * 3
    )
    assert process_batch([payment(1, "2022-03-03", 10, 0)]) == [(2, 5)] * 3


def test_alerts_use_no_stateful_operators(job):
    job.deliver(
        "payments",
        [
            payment(vendor, "2022-03-03", 10, 6)
            for vendor in range(20)
            for _ in range(5)
        ],
    )
    query = refunds.start_refund_alerts(job.stream("payments"), job.folder)
    query.awaitTermination()
    assert job.read(refunds.ALERTS_TABLE).count() == 60
    assert not any(progress.stateOperators for progress in query.recentProgress)


def test_alerts_span_batches_and_months_and_recover_from_failure(job, monkeypatch):
    def process_batch(*rows):
        job.deliver("payments", list(rows))
        refunds.start_refund_alerts(
            job.stream("payments"), job.folder
        ).awaitTermination()
        return sorted(row[:5] for row in job.read(refunds.ALERTS_TABLE).collect())

    def failing_append(*_):
        raise RuntimeError("stopped")

    window_start = date(1969, 12, 22)
    assert (
        process_batch(
            payment(1, "1970-01-20 23:59", 10, 40),
            *[payment(2, "1969-12-22", -10, 0)] * 4,
        )
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "append", failing_append)
        process_batch(*[payment(1, "1969-12-22", 10, None)] * 4)
    assert process_batch(payment(2, "1970-01-20", -10, -40)) == [
        (1, window_start, 5, 50, 40),
        (2, window_start, 5, -50, -40),
    ]
    assert process_batch(
        payment(1, "1969-12-23", 1), payment(2, "1970-01-20", 0, 40)
    ) == [(1, window_start, 6, 51, 40)]
    assert process_batch(payment(1, None)) == [(1, window_start, 6, 51, 40)]


def test_out_of_order_score_does_not_overwrite_newer_score(spark, job):
    rates_df = create_small_df(
        spark, [(1, 0.0), (1, 0.1), (2, 0.0)], "company_id long, historical_rate double"
    )
    batches = [
        [
            (1, at("2024-05-01"), 0.5),
            (2, at("2024-05-01"), 0.9),
            (9, at("2024-05-01"), 0.9),
        ],
        [
            (1, at("2024-04-01"), 0.99),
            (1, at("2024-05-01"), 0.55),
            (1, at("2024-06-01"), 1.2),
        ],
        [(2, at("2024-06-01"), 0.1), (2, at("2024-07-01"), None)],
    ]
    for rows in batches:
        job.deliver("score_feed", rows)
        job.run(scores.start_collateral_updates, job.stream("score_feed"), rates_df)
    expected = [
        (1, at("2024-05-01"), 3, 0.55, 0.1, 0.3),
        (2, at("2024-06-01"), 2, 0.1, 0.0, 0.1),
    ]
    assert_same_rows(job.read(scores.COLLATERAL_TABLE), expected)
    assert job.read(scores.INVALID_SCORES_TABLE).count() == 2


def test_scores_join_payments_regardless_of_arrival_order(job):
    def process_batch(table_name, rows):
        job.deliver(table_name, rows)
        job.run(
            scores.start_score_outcomes,
            job.stream("score_feed"),
            job.stream("payments"),
        )
        return sorted(
            (row.score, row.payment_rows, row.refund_flag)
            for row in job.read(scores.OUTCOMES_TABLE).collect()
        )

    assert (
        process_batch("payments", [payment(1, "2024-01-20"), payment(1, "2024-01-31")])
        == []
    )
    score_rows = [(1, at("2024-01-01"), 0.2), (1, at("2024-01-20"), 0.3)]
    assert process_batch("score_feed", score_rows) == [(0.2, 1, 0), (0.3, 2, 0)]
    assert process_batch("payments", [payment(1, "2024-01-02", 5, 5)]) == [
        (0.2, 2, 1),
        (0.3, 2, 0),
    ]
    assert process_batch("score_feed", [(1, at("2024-01-20"), 0.8)]) == [
        (0.2, 2, 1),
        (0.8, 2, 0),
    ]


def test_failure_between_table_writes_does_not_double_count(job, monkeypatch):
    def run_both_jobs():
        vendors.start_vendor_features(
            job.stream("payments"), f"{job.folder}/a"
        ).awaitTermination()
        score_stream = job.stream("score_feed")
        payment_stream = job.stream("payments")
        scores.start_score_outcomes(
            score_stream, payment_stream, f"{job.folder}/b"
        ).awaitTermination()

    job.deliver("payments", [payment(1, "2024-01-01", 10), payment(1, "2024-01-25", 5)])
    job.deliver("score_feed", [(1, at("2024-01-20"), 0.2)])
    run_both_jobs()
    job.deliver("payments", [payment(1, "2024-02-10", 1)])
    job.deliver("score_feed", [(1, at("2024-01-15"), 0.3)])
    fail_once_before_each_upsert(monkeypatch)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_both_jobs()
    run_both_jobs()

    features = job.read(f"a/{vendors.FEATURES_TABLE}").first()
    assert (features.num_transactions, features.last_30_days_total_paid) == (3, 6)
    assert_same_rows(
        job.read(f"b/{scores.OUTCOMES_TABLE}").select("score", "total_paid"),
        [(0.2, to_money(6)), (0.3, to_money(6))],
    )


def fail_once_before_each_upsert(monkeypatch):
    original_upsert = StoredTable.upsert
    failed_schemas = set()

    def flaky_upsert(stored_table, df, *args, **kwargs):
        if tuple(df.columns) not in failed_schemas:
            failed_schemas.add(tuple(df.columns))
            raise RuntimeError("stopped")
        original_upsert(stored_table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "upsert", flaky_upsert)

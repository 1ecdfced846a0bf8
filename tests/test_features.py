"""Tests for payment features and labels against hand-computed values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from holdback.config import (
    DEFAULT_REFERENCE_DATE,
    STANDARD_WINDOWS,
    TRUE_WINDOWS,
    TrainingPeriod,
)
from holdback.functions.numbers import money_sum
from holdback.functions.times import elapsed_days, timestamp_ntz_literal
from holdback.jobs.upkeep import CombinedLedger
from holdback.operators import feature_tables, features, labels, payments, timelines
from holdback.operators.activity import to_payment_activity
from holdback.operators.contract import FeatureContract, drop_non_features
from holdback.sources.small import create_small_df
from holdback.sources.tables import read_tables
from tests.support import (
    account,
    assert_same_rows,
    at,
    index_by_key,
    data_dir,
    to_money,
    payment,
    get_physical_plan,
    count_scanned_rows,
    table,
)

LEDGER = [
    payment(1, "2023-01-01 23:00", 100, 0),
    payment(1, "2023-12-01 01:00", 200, 50, dispute=True),
    payment(1, "2023-12-31 01:00", 300, None, ff_id=None),
    payment(1, "2024-01-01 00:00", 100, 10),
    payment(1, None, 999, 999, dispute=True),
    payment(2, "2023-06-01", 0, 20),
    payment(2, "2024-02-01", 50, None),
    payment(3, "2023-12-20", None, None, dispute=None),
    payment(4, "2024-03-01", 80, 80),
    payment(None, "2023-05-05", 10, 0),
]

# Expected feature values for vendors 1, 2 and 3 before the default cutoff.
EXPECTED_FEATURES = {
    "num_transactions": (2, 1, 1),
    "total_payment_usd": (600, 0, 0),
    "total_refunded_usd": (50, 20, 0),
    "avg_payment": (200, 0, None),
    "max_payment": (300, 0, None),
    "num_refunds": (1, 1, 0),
    "num_disputes": (1, 0, 0),
    "refund_rate": (50 / 600, 20, 0),
    "days_since_last_txn": (335, 549, 347),
    "active_days": (363, 0, 0),
    "txn_period_days": (364, 1, 1),
    "txns_per_month": (2 / (364 / 30), 30, 30),
    "recent_txns": (None, None, None),
    "last_30_days_txn_count": (2, None, 0),
    "last_30_days_total_paid": (500, None, 0),
    "last_30_days_total_refunds": (50, None, 0),
    "last_30_days_total_disputes": (1, None, 0),
    "last_7_days_total_paid": (500, None, 0),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return table(spark, "payments", LEDGER)


def build_pre_cutoff_features(payments_df, windows=STANDARD_WINDOWS):
    history_df, _ = payments.split_at_cutoff(payments_df)
    return features.build_vendor_features(
        to_payment_activity(history_df, "company_id"), DEFAULT_REFERENCE_DATE, windows
    )


def test_features_distinguish_empty_window_from_null_amounts(ledger):
    features_df = build_pre_cutoff_features(ledger)
    rows = index_by_key(features_df)
    assert features_df.columns == ["company_id", *features.get_payment_feature_names()]
    assert set(rows) == {1, 2, 3}
    assert {
        name: tuple(rows[vendor][name] for vendor in (1, 2, 3))
        for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


def test_true_windows_use_seven_day_lookback(ledger):
    rows = index_by_key(build_pre_cutoff_features(ledger, TRUE_WINDOWS))
    assert (rows[1].last_7_days_txn_count, rows[1].last_7_days_total_paid) == (1, 300)
    assert rows[3].last_7_days_txn_count is None


def test_single_aggregation_matches_joined_feature_groups(ledger):
    history_df, _ = payments.split_at_cutoff(ledger)
    joined_df = features.join_feature_groups(
        features.compute_lifetime_totals(history_df),
        features.recency(history_df),
        features.frequency(history_df),
        features.compute_recent_activity(history_df, DEFAULT_REFERENCE_DATE),
        features.trailing_windows(history_df, STANDARD_WINDOWS.trailing),
    )
    assert_same_rows(joined_df, build_pre_cutoff_features(ledger.repartition(5)))


def test_post_cutoff_payments_do_not_leak_into_features(spark, ledger):
    extended_df = ledger.unionByName(
        table(
            spark,
            "payments",
            [payment(vendor, "2024-01-01", 5, 5) for vendor in (1, 2, 9)],
        )
    )
    assert_same_rows(
        build_pre_cutoff_features(extended_df), build_pre_cutoff_features(ledger)
    )


def test_null_vendor_rows_still_set_window_anchor(spark):
    payments_df = table(
        spark, "payments", [payment(1, "2023-11-01"), payment(None, "2023-12-31")]
    )
    assert (
        index_by_key(build_pre_cutoff_features(payments_df))[1].last_30_days_txn_count
        is None
    )


def test_training_rows_require_payments_before_and_after_cutoff(spark, ledger):
    accounts_df = table(
        spark,
        "vendor_accounts",
        [account(1, "A"), account(1, "B"), account(None), account(3)],
    )
    training_df = feature_tables.training_rows(ledger, accounts_df)
    expected = [(1, "A", True, 1), (1, "B", True, 1), (2, None, False, 0)]
    assert_same_rows(
        training_df.select("company_id", "company_type", "has_account", "refund_flag"),
        expected,
    )


def test_reversal_cancels_refund_only_within_label_period(spark):
    payments_df = table(
        spark,
        "payments",
        [payment(1, "2024-02-01", 9, 5), payment(1, "2024-06-01", 9, -5)],
    )
    assert labels.build_period_labels(payments_df).first().refund_flag == 0
    period = TrainingPeriod.as_of(at("2024-01-01"), at("2024-06-01"))
    assert labels.build_period_labels(payments_df, period).first().refund_flag == 1


def test_scoring_features_exclude_latest_timestamp(ledger):
    rows = index_by_key(
        feature_tables.build_current_features(to_payment_activity(ledger, "company_id"))
    )
    assert set(rows) == {1, 2, 3}
    assert (
        rows[2].days_since_last_txn,
        rows[2].recent_txns,
        rows[2].last_30_days_txn_count,
    ) == (29, 1, 1)
    assert rows[1].last_30_days_txn_count is None


def test_time_bounds(spark, ledger):
    expected = (
        at("2023-01-01 23:00"),
        at("2024-03-01"),
        1,
        at("2024-02-01"),
        at("2023-12-31 01:00"),
        1,
    )
    assert tuple(payments.time_bounds(ledger).first()) == expected
    assert tuple(payments.time_bounds(table(spark, "payments", [])).first()) == (
        None,
        None,
        0,
        None,
        None,
        0,
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2023-01-01 23:00", "2023-01-02 01:00", 0),
        ("2023-01-02 01:00", "2023-01-01 23:00", -1),
        ("2023-01-03 00:00", "2023-01-01 00:00", -2),
        ("2023-03-11 12:00", "2023-03-12 12:00", 1),
        ("2023-11-04 12:00", "2023-11-05 11:59:59.999999", 0),
    ],
)
def test_elapsed_days_rounds_down_and_ignores_dst(spark, start, end, expected):
    assert (
        spark.range(1)
        .select(elapsed_days(timestamp_ntz_literal(start), timestamp_ntz_literal(end)))
        .first()[0]
        == expected
    )


def test_money_sum_is_exact_at_any_magnitude(spark):
    max_amount = "9999999999999999.99"
    groups = {
        "around a million": [
            "999999.99",
            "1000000",
            "-1000000",
            "-999999.99",
            "1000000.01",
            "-2500000.55",
            "0.01",
        ],
        "largest amounts": [max_amount] * 2_000 + [f"-{max_amount}", None],
        "no amounts": [None],
    }
    rows = [
        (name, to_money(amount))
        for name, amounts in groups.items()
        for amount in amounts
    ]
    sums_df = (
        create_small_df(spark, rows, "name string, amount decimal(18,2)")
        .groupBy("name")
        .agg(money_sum("amount"))
    )
    expected = {
        "around a million": to_money("-1500000.53"),
        "largest amounts": 1_999 * to_money(max_amount),
        "no amounts": None,
    }
    assert dict(sums_df.collect()) == expected


def test_parse_event_time_in_lenient_and_strict_modes(spark):
    raw_df = spark.createDataFrame(
        [("2024-01-02",), ("NA",), (None,), ("not-a-date",)], "transaction_on string"
    )
    assert_same_rows(
        payments.drop_undated(payments.parse_event_time(raw_df)), [(at("2024-01-02"),)]
    )
    assert (
        len(
            payments.parse_event_time(
                raw_df.filter("transaction_on <> 'not-a-date'"), strict=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(PySparkException, match="not-a-date"):
        payments.parse_event_time(raw_df, strict=True).collect()


def test_drop_non_features_keeps_first_duplicate_column(spark):
    names = ["a", "NO_OF_EMPLOYEES", "a", "last_txn_date", "b"]
    features_df = drop_non_features(
        spark.range(1).select(
            [lit(value).alias(name) for value, name in enumerate(names)]
        )
    )
    assert features_df.first().asDict() == {"a": 0, "b": 4}


def test_snapshot_excludes_records_loaded_after_snapshot_date(spark):
    rows = [
        payment(1, "2023-01-15", 10, loaded="2023-02-01"),
        payment(1, "2023-01-20", 5, loaded="2023-05-02"),
    ]
    snapshots_df = timelines.build_monthly_snapshots(
        table(spark, "payments", rows), date(2023, 1, 1), date(2023, 6, 1)
    )
    actual = snapshots_df.select(
        F.month("snapshot_date"), "total_payment_usd", "recent_txns"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (2, 10, 1),
        (3, 10, 1),
        (4, 10, 1),
        (5, 10, None),
        (6, 15, None),
    ]


def test_scoring_table_shuffles_payments_once_without_python_udfs(spark):
    payments_df, accounts_df = read_tables(
        spark, data_dir("sf0.001"), "payments", "fresh_accounts"
    )
    plan = get_physical_plan(
        feature_tables.scoring_table(
            payments_df, accounts_df, FeatureContract.fit(accounts_df)
        )
    )
    assert plan.count("payments.parquet") == 1
    assert plan.count("partial_sum") > 0 and plan.count("HashAggregate") == 2
    assert "Python" not in plan and "loaded_on" not in plan and "address" not in plan


def test_features_and_labels_use_single_scan(spark):
    (payments_df,) = read_tables(spark, data_dir("sf0.001"), "payments")
    plan = get_physical_plan(feature_tables.build_labelled_features(payments_df))
    assert (
        plan.count("payments.parquet") == 1
        and plan.count("Exchange") == 1
        and "Join" not in plan
    )


def test_lookback_window_prunes_month_partitions(spark, tmp_path):
    combined_ledger = CombinedLedger(spark, str(tmp_path))
    combined_ledger.add_ledger(
        table(
            spark,
            "payments",
            [payment(1, f"2024-{month:02}-20") for month in range(1, 13)] * 10,
        )
    )
    payments_df = combined_ledger.table.read()
    window_df = payments.filter_lookback_window(
        payments.filter_before(payments_df, "2024-09-25"), "2024-09-25", 90
    )
    assert (window_df.count(), count_scanned_rows(window_df)) == (30, 40)
    union_df = payments.union_batches(
        payments_df, table(spark, "payments", [payment(2, "2024-12-24")])
    )
    assert payments.filter_lookback_window(union_df, "2024-12-31", 30).count() == 11


@pytest.mark.parametrize("distinct_times", [0, 1, 2, 5_000])
def test_get_two_latest_times_ignores_duplicates_and_nulls(spark, distinct_times):
    timestamps = [
        at(f"2023-03-12 02:30:00.{microsecond:06}")
        for microsecond in range(distinct_times)
    ]
    df = create_small_df(
        spark,
        [(ts,) for ts in [None, *timestamps, *timestamps]],
        "transaction_on timestamp_ntz",
    )
    assert payments.get_two_latest_times(df) == (*reversed(timestamps), None, None)[:2]

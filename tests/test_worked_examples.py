"""Test named queries on small inputs against hand-calculated results."""

from datetime import date

from holdback.plans.catalog import discover_queries
from tests.odd_tables import write_empty_tables, write_rows
from tests.support import account, assert_same_rows, at, payment

QUERIES = discover_queries()

# The trailing 90-day window starts at midnight on 1 April. Vendors 1 to 4 have current refund rates of 0.1, 0.3, 0.2
# and 0, and historical rates of 0.1 (own), 0.2 (type A), 0.2 (type null) and 0.15 (global). Their collateral is 10%,
# 50%, 30% and 35%. Before the cutoff, the rates of the first three were 0.1, 0.3 and 0.8.
ACCOUNTS = [account(1, "A", "S1"), account(2, "A", None), account(3, None, "S1")]
POLICY_TABLES = {
    "payments": [
        *[payment(1, "2023-06-01", 100, 10)] * 5,
        payment(1, "2024-04-01", 500, 50),
        payment(2, "2023-06-01", 100, 30),
        payment(2, "2024-03-31 23:59", 100, 0),
        payment(2, "2024-05-01", 100, 60),
        payment(3, "2023-06-01", 100, 80),
        payment(3, "2024-01-01", 100, None),
        payment(3, "2024-05-01", 500, 60),
        payment(4, "2024-05-01", -10, 0),
        payment(1, "2024-06-30", 0, 0),
    ],
    "vendor_accounts": ACCOUNTS,
    "fresh_accounts": ACCOUNTS,
    "score_feed": [
        (vendor, at("2023-12-01"), score)
        for vendor, score in [(1, 0.39), (2, 1.0), (3, 0.5), (4, 0.55)]
    ],
    "policy_settings": [
        (1, None, 0.4, 0.3, 0.9),
        (2, "history only", 0.75, 0.0, 0.0),
        (3, "unusable", 1.0, 0.3, 0.9),
    ],
}

# Vendors 1 and 3 have refunds after the cutoff. Vendor 2's refund is reversed, and vendor 5 has no later payment.
SCORER_TABLES = {
    "payments": [
        *[
            payment(vendor, "2024-01-01", 100, refunded)
            for vendor, refunded in [(1, 30), (2, 5), (2, -5), (3, 10)]
        ],
        payment(4, "2024-02-01", 100, None),
        payment(5, "2023-12-31", 100, 100),
    ],
    "trial_scores": [
        (1, "m", 1.0),
        (2, "m", 0.4),
        (3, "m", 0.4),
        (4, "m", 0.25),
        (4, "m", 1.5),
        (5, "m", 0.9),
    ],
    "vendor_accounts": [
        account(1, "A"),
        account(1, "A"),
        account(2, "A"),
        account(3, "A"),
        account(3, None),
    ],
}


def result(spark, folder, name, **tables):
    write_empty_tables(folder)
    for table_name, rows in tables.items():
        write_rows(folder, table_name, rows)
    return QUERIES[name](spark, str(folder))


def test_exposure_rollup(spark, tmp_path):
    expected = [
        ("type_segment", "A", "S1", 1, 0, 500, 50),
        ("type_segment", "A", None, 1, 1, 100, 50),
        ("type_segment", None, "S1", 1, 0, 500, 150),
        ("type_segment", None, None, 1, 0, 0, 0),
        ("type", "A", None, 2, 1, 600, 100),
        ("type", None, None, 2, 0, 500, 150),
        ("all", None, None, 4, 1, 1100, 250),
    ]
    assert_same_rows(
        result(spark, tmp_path, "collateral_exposure_rollup", **POLICY_TABLES), expected
    )


def test_top_exposure_breaks_ties_by_vendor_id(spark, tmp_path):
    expected = [
        ("A", 1, 1, 10, 500, 50),
        ("A", 2, 2, 50, 100, 50),
        (None, 1, 3, 30, 500, 150),
    ]
    assert_same_rows(
        result(spark, tmp_path, "top_exposure_by_type", **POLICY_TABLES), expected
    )


def test_policy_comparison(spark, tmp_path):
    expected = [
        (1, 10, 1, 1, None, None),
        (1, 30, 1, 0, 0.4, 0.32),
        (1, 35, 1, 0, 0.45, 0.33),
        (1, 50, 1, 0, 0.9, 0.92),
        (2, 15, 3, 3, None, None),
        (2, 20, 1, 0, 0.0, 0.2),
    ]
    assert_same_rows(
        result(spark, tmp_path, "policy_comparison", **POLICY_TABLES), expected
    )


def test_policy_backtest_treats_refund_equal_to_holdback_as_covered(spark, tmp_path):
    expected = [
        (1, 3, 1300, 170, 50 + 100 + 300, 0, 0),
        (2, 3, 1300, 170, 75 + 40 + 90, 1, 20),
    ]
    assert_same_rows(
        result(spark, tmp_path, "policy_backtest", **POLICY_TABLES), expected
    )


def test_peer_fallback_backtest(spark, tmp_path):
    expected = [
        ("own", 1, 2, 0.55, 0.2, 0.35),
        ("type", 1, 2, 0.5, 0.2, 0.4),
        ("segment", 1, 2, 0.375, 0.2, 0.175),
        ("global", 1, 2, 0.4, 0.2, 0.2),
    ]
    assert_same_rows(
        result(spark, tmp_path, "peer_fallback_backtest", **POLICY_TABLES), expected
    )


def test_data_dictionary_counts_match_published_results(spark, tmp_path):
    tables = POLICY_TABLES | {
        "vendor_accounts": [*ACCOUNTS, account(9, "a"), account(9, 'b, "c"\n ')]
    }
    expected = [
        (38, "payments_not_manual", None, None, 4, 1, None),
        (39, "COMPANY_TYPE_A", "company_type", "A", 4, 1, 2),
        (40, "COMPANY_TYPE_a", "company_type", "a", 4, 0, 0),
        (41, 'COMPANY_TYPE_b, "c"\n ', "company_type", 'b, "c"\n ', 4, 0, 0),
        (42, "COMPANY_TYPE_nan", "company_type", None, 4, 1, 1),
        (43, "MEMBER_SEGMENT_ATV_S1", "member_segment_atv", "S1", 4, 1, 2),
        (44, "MEMBER_SEGMENT_ATV_nan", "member_segment_atv", None, 4, 1, 1),
        (45, "predicted_refund_risk", None, None, 4, 0, None),
        (46, "recommended_collateral_pct", None, None, 4, 0, None),
    ]
    assert_same_rows(
        result(spark, tmp_path, "results_data_dictionary", **tables).filter(
            "ordinal >= 38"
        ),
        expected,
    )


def test_tied_scores_share_a_decile(spark, tmp_path):
    expected = [
        ("m", 1, 1, 1, 30, 0.5, 0.75, 2.0),
        ("m", 3, 2, 1, 10, 1.0, 1.0, 1.0),
        ("m", 8, 1, 0, 0, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(
        result(spark, tmp_path, "refund_capture_by_decile", **SCORER_TABLES), expected
    )


def test_metrics_by_company_type(spark, tmp_path):
    expected = [
        ("m", "A", 3, 2, 1.0, 1.0, 1.0, 0.75),
        ("m", None, 1, 1, 1.0, 1.0, None, None),
    ]
    assert_same_rows(
        result(spark, tmp_path, "metrics_by_company_type", **SCORER_TABLES), expected
    )


def test_calibration_assigns_score_of_one_to_last_bin(spark, tmp_path):
    expected = [
        ("m", 2, 1, 0, 0.25, 0.0, 0.0625),
        ("m", 4, 2, 1, 0.4, 0.5, 0.26),
        ("m", 9, 1, 1, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(
        result(spark, tmp_path, "score_calibration", **SCORER_TABLES), expected
    )


def test_cohort_age_uses_calendar_months(spark, tmp_path):
    payments = [
        payment(1, "2023-12-31 23:59", 0, 5),
        payment(1, "2024-01-01", 100, 15),
        payment(2, "2023-12-01", None, 0),
        *[payment(2, "2024-03-01", 50, refunded) for refunded in (7, -7)],
        payment(None, "2023-12-01"),
        payment(3, None),
    ]
    cohort = date(2023, 12, 1)
    expected = [
        (cohort, 0, 2, 2, 1, 0, 5, 5.0),
        (cohort, 1, 2, 1, 1, 100, 15, 0.2),
        (cohort, 3, 2, 1, 0, 100, 0, 0.1),
    ]
    assert_same_rows(
        result(spark, tmp_path, "cohort_refund_curves", payments=payments), expected
    )


def test_walk_forward_horizons_overlap_and_exclude_end_date(spark, tmp_path):
    payments = [
        payment(1, "2021-12-31"),
        payment(1, "2022-01-01", 10, 0, ff_id=None),
        payment(1, "2022-04-30 23:59", 20, 5),
        payment(1, "2022-05-01", 40, -5),
        payment(2, "2022-01-01"),
    ]
    expected = [(date(2022, 1, 1), 1, 1, 30, 5, 1), (date(2022, 4, 1), 1, 1, 60, 0, 0)]
    assert_same_rows(
        result(spark, tmp_path, "walk_forward_labels", payments=payments), expected
    )


def test_rolling_windows_use_calendar_days(spark, tmp_path):
    payments = [
        payment(1, "2024-01-01 23:00", 1, 1, dispute=True),
        payment(1, "2024-01-07", 10, None),
        payment(1, "2024-01-08", None, 2),
        payment(1, "2024-01-31", 100, 0),
    ]
    expected = [
        (1, date(2024, 1, 1), 1, 1, 1, 1, 1, 1, 1, 1, 1, 1),
        (1, date(2024, 1, 7), 11, 1, 11, 1, 11, 1, 11, 1, 2, 1),
        (1, date(2024, 1, 8), 10, 2, 11, 3, 11, 3, 11, 3, 2, 1),
        (1, date(2024, 1, 31), 100, 0, 110, 2, 111, 3, 111, 3, 2, 0),
    ]
    assert_same_rows(
        result(spark, tmp_path, "rolling_daily_windows", payments=payments), expected
    )


def test_quality_audit(spark, tmp_path):
    payments = [
        payment(None, None, None, None, None, ff_id=None, loaded="2024-01-31"),
        payment(1, "2024-01-31 00:01", 0, 5, loaded="2024-02-01"),
        payment(1, "2024-01-30 23:59", -9, -5, loaded="2024-02-01"),
        payment(1, "2024-02-01", 5, 5, loaded="2024-02-01"),
    ]
    expected = [
        (date(2024, 1, 1), 1, *[1] * 6, 0, 0, 0, 0),
        (date(2024, 2, 1), 3, *[0] * 6, 2, 1, 1, 1),
    ]
    assert_same_rows(
        result(spark, tmp_path, "payment_quality_audit", payments=payments), expected
    )


def test_duplicate_payments_resolve_to_latest_load_then_highest_amount(spark, tmp_path):
    duplicates = [
        (50, 1, "2024-01-01"),
        (50, 1, "2024-01-02"),
        (30, 4, "2024-01-09"),
        (None, 8, "2024-01-09"),
    ]
    payments = [
        payment(1, None, paid, refunded, ff_id=7, loaded=load_date)
        for paid, refunded, load_date in duplicates
    ]
    payments += [payment(1, None, ff_id=ff_id) for ff_id in (8, None, None)]
    expected = [(7, 4, 3, date(2024, 1, 1), date(2024, 1, 9), 100, 10)]
    assert_same_rows(
        result(spark, tmp_path, "repeated_payment_ids", payments=payments), expected
    )


def test_payment_loaded_on_cutoff_date_is_not_late(spark, tmp_path):
    payments = [
        *[payment(1, "2023-12-31", 25, 5, loaded="2024-01-01")] * 4,
        payment(1, "2023-12-31", 100, 0, loaded="2024-01-02"),
        payment(2, "2023-01-01", 0, 3, loaded="2024-06-01"),
        payment(3, "2024-01-01", loaded="2024-06-01"),
    ]
    expected = [(1, 1, 4, 5, 0.2, 0.1, True), (2, 1, 0, 1, None, 3.0, False)]
    assert_same_rows(
        result(spark, tmp_path, "late_payment_restatement", payments=payments), expected
    )


def test_vendor_coverage(spark, tmp_path):
    vendor_dates = [
        (1, "2023-12-31"),
        (1, "2024-01-01"),
        (2, "2023-12-31"),
        (3, "2024-02-02"),
        (4, None),
    ]
    tables = {
        "payments": [payment(*row) for row in vendor_dates],
        "vendor_accounts": [account(1), account(1), account(5), account(None)],
        "fresh_accounts": [account(3)],
    }
    expected = [
        (1, "labelled", "scored", 2, 0, 2, 1),
        (2, "no_label", "scored", 0, 0, 0, 1),
        (3, "no_history", "only_at_latest", 0, 1, 0, 0),
        (4, "no_dated_payments", "no_dated_payments", 0, 0, 0, 0),
        (5, "no_dated_payments", "no_dated_payments", 1, 0, 0, 0),
    ]
    assert_same_rows(result(spark, tmp_path, "vendor_coverage", **tables), expected)


def test_category_drift_treats_null_as_known_category(spark, tmp_path):
    tables = {
        "vendor_accounts": [
            account(1, "A"),
            account(None, "A"),
            account(2, "A"),
            account(3, "B"),
        ],
        "fresh_accounts": [account(1, "a"), account(2, None)],
    }
    expected = [
        ("company_type", "A", 3, 0, 0.75, 0.0, "vanished"),
        ("company_type", "B", 1, 0, 0.25, 0.0, "vanished"),
        ("company_type", "a", 0, 1, 0.0, 0.5, "unseen"),
        ("company_type", None, 0, 1, 0.0, 0.5, "known"),
        ("member_segment_atv", "S1", 4, 2, 1.0, 1.0, "known"),
    ]
    assert_same_rows(result(spark, tmp_path, "category_drift", **tables), expected)


def test_feature_profile_handles_varying_constant_single_value_and_all_null_features(
    spark, tmp_path
):
    payments = [payment(vendor, "2023-05-05") for vendor in (1, 2, 2, 3, 3, 3)]
    payments += [
        payment(vendor, "2024-05-05", 100, refunded)
        for vendor, refunded in [(1, 0), (2, 0), (3, 1)]
    ]
    accounts = [account(1, months_age=7.0), account(2, months_age=float("nan"))]
    expected = [
        ("num_transactions", 3, 0, 1.0, 3.0, 2.0, 1.0, 3**0.5 / 2),
        ("num_disputes", 3, 0, 0.0, 0.0, 0.0, 0.0, None),
        ("months_age", 1, 2, 7.0, 7.0, 7.0, None, None),
        ("recent_txns", 0, 3, None, None, None, None, None),
    ]
    rows = result(
        spark, tmp_path, "feature_profile", payments=payments, vendor_accounts=accounts
    ).collect()
    assert len(rows) == 37
    assert_same_rows(
        [row for row in rows if row.feature_name in {name for name, *_ in expected}],
        expected,
    )

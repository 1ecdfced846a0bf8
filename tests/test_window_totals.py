"""Check that aggregations and activity compaction skip rows that cannot affect the result. All data is synthetic."""

import re

import pytest

from holdback.operators import features
from holdback.operators.activity import to_payment_activity
from holdback.operators.feature_tables import build_current_features
from holdback.streaming.vendors import _compact_activity
from tests.support import (
    assert_same_rows,
    index_by_key,
    payment,
    get_physical_plan,
    table,
)


def test_window_totals_filter_out_rows_before_window(spark):
    rows = [
        payment(1, "2024-01-01", 10, 2),
        payment(1, "2023-12-31 23:59:59", 5),
        payment(2, "2020-01-01"),
    ]
    recent_df = features.compute_recent_activity(
        table(spark, "payments", rows), "2024-01-31", 30
    )
    assert (
        len(
            re.findall(
                r"partial_sum\(\S+\) FILTER \(WHERE", get_physical_plan(recent_df)
            )
        )
        == 3
    )
    assert sorted(map(tuple, recent_df.collect())) == [
        (1, 1, 10, 2, 0.2),
        (2, None, None, None, None),
    ]


def test_lifetime_refund_total_filters_out_rows_without_refund(spark):
    rows = [
        payment(1, "2024-01-01", 10, 5),
        payment(1, "2024-01-02", 10, -2),
        payment(2, "2024-01-01", 10, None),
    ]
    totals_df = features.compute_lifetime_totals(table(spark, "payments", rows))
    assert "FILTER (WHERE" in get_physical_plan(totals_df)
    assert {
        vendor: row.total_refunded_usd
        for vendor, row in index_by_key(totals_df).items()
    } == {1: 3, 2: 0}


@pytest.mark.parametrize("old_payments", [0, 1, 3])
def test_compaction_merges_only_activity_older_than_all_windows(spark, old_payments):
    old_rows = [payment(1, f"2020-01-0{day + 1}") for day in range(old_payments)]
    recent_rows = [
        payment(1, "2024-06-01"),
        payment(1, "2024-06-01"),
        payment(None, "2024-06-02"),
    ]
    activity_df = to_payment_activity(
        table(spark, "payments", old_rows + recent_rows), "company_id"
    )
    compacted_df = _compact_activity(activity_df, 120)
    assert compacted_df.count() == len(recent_rows) + bool(old_rows)
    assert_same_rows(
        build_current_features(compacted_df), build_current_features(activity_df)
    )


def test_compaction_preserves_activity_with_single_timestamp(spark):
    activity_df = to_payment_activity(
        table(spark, "payments", [payment(1, "2024-06-01")]), "company_id"
    )
    assert _compact_activity(activity_df, 120).collect() == activity_df.collect()

"""Check that skew handling redistributes hot keys without changing results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from holdback.operators import scores
from holdback.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    with_running_aggregates,
)
from holdback.operators.skew import (
    salted_join,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
)
from holdback.sources.small import create_small_df
from tests.support import (
    account,
    assert_same_rows,
    at,
    configured,
    payment,
    get_physical_plan,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return 900 rows in nine partitions. Key 0 fills the first three partitions, and some keys are null."""
    key = when(col("id") < 300, 0).when(col("id") % 50 != 0, col("id") % 50)
    return spark.range(900, numPartitions=9).select(key.alias("key"), "id")


def test_finds_only_keys_above_hot_key_threshold(skewed):
    assert find_hot_keys(skewed, "key", hot_rows=50) == {0: 6}
    assert find_hot_keys(skewed, "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    small_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (77, "unmatched"), (None, "no key")],
        "key long, v string",
    )
    assert_same_rows(
        salted_join(skewed, small_df, "key", how, hot_rows=50),
        skewed.join(small_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, many_slices):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_join(skewed, spark.range(50).toDF("key"), "key", hot_rows=50)
        rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_hot_key_detection_accounts_for_company_type_fan_out(
    spark, skewed, many_slices
):
    scores_df = skewed.selectExpr("key AS company_id", "id / 900 AS score")
    labels_df = spark.range(50).selectExpr("id AS company_id", "1 AS refund_flag")
    accounts_df = table(
        spark,
        "vendor_accounts",
        [account(0, f"type {i}") for i in range(10)] + [account(1)],
    )
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.holdback.hotKeyRows": 400},
    ):
        labeled_df = scores.label_scores_by_type(scores_df, labels_df, accounts_df)
        rows = labeled_df.select(
            "company_id", spark_partition_id().alias("task")
        ).collect()
    assert len(rows) == 300 * 10 + 12
    assert len({row.task for row in rows if row.company_id == 0}) > 1


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, skewed, max_bytes, is_broadcast
):
    counts_df = skewed.groupBy("key").count()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = lookup_join(skewed, counts_df, "key", max_bytes=max_bytes)
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, skewed.join(counts_df, "key"))


def test_prefilter_applies_only_to_large_table_with_broadcastable_keys(spark, skewed):
    batch_df = create_small_df(spark, [(3,), (3,), (None,), (77,)], "key long")
    filtered_df = prefilter_by_keys(skewed, batch_df, ["key"], max_bytes=100)
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, skewed.filter("key = 3 OR key IS NULL"))
    assert prefilter_by_keys(skewed, skewed, ["key"], max_bytes=100) is skewed
    assert prefilter_by_keys(skewed, batch_df, ["key"]) is skewed


def test_running_totals_over_slices_match_single_window(skewed, many_slices):
    df = skewed.withColumn("amount", when(col("id") % 7 != 0, col("id") % 13 - 5))
    sliced_df = assign_range_slices(df, "key", desc("id"))
    assert sliced_df.filter("key = 0").select(SLICE_COL).distinct().count() > 1

    window = Window.partitionBy("key")
    expected_df = df.select(
        "id",
        F.sum("amount").over(window.orderBy(desc("id"))),
        F.sum("amount").over(window),
    )
    totals_df = with_running_aggregates(sliced_df, ["key"], [desc("id")], ["amount"])
    assert_same_rows(
        totals_df.select("id", "running_amount", "overall_amount"), expected_df
    )


@pytest.fixture(scope="module")
def events():
    """Generate payments and scores with many tied timestamps. Vendor 1 has about half of each."""
    rng = random.Random(11)

    def random_vendor_and_time():
        event_time = at("2023-01-01") + timedelta(
            days=5 * rng.randrange(20), minutes=rng.choice([0, 0, 30])
        )
        return rng.choice([1, 1, 1, 2, 3, 4]), event_time

    payment_rows = [
        (*random_vendor_and_time(), rng.randrange(100), rng.choice([0, 5, -5]))
        for _ in range(300)
    ]
    score_rows = [
        (*random_vendor_and_time(), rng.choice([None, 1.5, 0.1, 0.4, 0.9]))
        for _ in range(80)
    ]
    valid_scores = sorted(
        row for row in score_rows if row[2] is not None and row[2] <= 1
    )
    return (
        payment_rows,
        score_rows,
        {(vendor, scored_at): score for vendor, scored_at, score in valid_scores},
    )


def make_event_tables(spark, payment_rows, score_rows):
    payments_df = table(
        spark,
        "payments",
        [
            payment(vendor, str(paid_at), *amounts)
            for vendor, paid_at, *amounts in payment_rows
        ],
    )
    return payments_df, table(spark, "score_feed", score_rows)


@pytest.mark.parametrize("hot_rows", [100, 10**9])
def test_as_of_join_picks_latest_score(spark, events, hot_rows):
    payment_rows, score_rows, max_scores = events
    expected = []
    for vendor, paid_at, *_ in payment_rows:
        prior_scores = [
            score
            for (score_vendor, scored_at), score in max_scores.items()
            if score_vendor == vendor and scored_at <= paid_at
        ]
        expected.append((vendor, paid_at, prior_scores[-1] if prior_scores else None))
    joined_rows = scores.join_scores_as_of(
        *make_event_tables(spark, payment_rows, score_rows), hot_rows
    ).collect()
    assert_same_rows(
        [(*row[:2], row.score) for row in joined_rows for _ in range(row.rows)],
        expected,
    )


@pytest.mark.parametrize("hot_rows", [100, 10**9])
def test_score_outcomes_match_range_join(spark, events, hot_rows):
    payment_rows, score_rows, max_scores = events
    expected = {}
    for (vendor, scored_at), score in max_scores.items():
        window_rows = [
            row
            for row in payment_rows
            if row[0] == vendor and scored_at <= row[1] < scored_at + timedelta(30)
        ]
        if window_rows:
            refunded = sum(row[3] for row in window_rows)
            expected[vendor, scored_at] = (
                score,
                len(window_rows),
                sum(row[2] for row in window_rows),
                refunded,
                int(refunded > 0),
            )
    payments_df, scores_df = make_event_tables(spark, payment_rows, score_rows)
    outcomes = scores.compute_score_outcomes(
        scores_df, payments_df, hot_rows=hot_rows
    ).collect()
    assert (
        len(outcomes) == len(expected)
        and {row[:2]: row[2:] for row in outcomes} == expected
    )

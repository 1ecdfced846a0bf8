"""Tests for the stratified train/test split, class weights and fold assignment."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, lit, nullif

from holdback.operators.sampling import (
    with_class_weights,
    fold_number,
    allocate_test_quotas,
    stratified_split,
    vendor_hash,
)
from tests.support import assert_same_rows


@pytest.fixture
def vendors(spark):
    return spark.range(503).selectExpr(
        "id AS company_id", "int(id % 4 = 0) AS refund_flag"
    )


def count_by_label_and_split(split_df):
    return {
        (label, split): count
        for label, split, count in split_df.groupBy("refund_flag", "split_name")
        .count()
        .collect()
    }


@pytest.mark.parametrize(
    ("negatives", "positives", "expected"),
    [
        (8, 2, (2, 0)),
        (7, 3, (1, 1)),
        (1, 1, (1, 0)),
        (10, 5, (2, 1)),
        (6, 0, (2, 0)),
        (0, 1, (0, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_quotas_are_allocated_by_largest_remainder(negatives, positives, expected):
    assert allocate_test_quotas({0: negatives, 1: positives}, 0.2) == dict(
        enumerate(expected)
    )


def test_split_has_exact_proportions_and_ignores_row_order(vendors, many_slices):
    split_df = stratified_split(vendors)
    assert count_by_label_and_split(split_df) == {
        (0, "test"): 76,
        (0, "train"): 301,
        (1, "test"): 25,
        (1, "train"): 101,
    }
    assert_same_rows(
        stratified_split(vendors.orderBy(desc("company_id")).repartition(3)), split_df
    )

    holdout_ids = {
        row.company_id for row in split_df.filter("split_name = 'test'").collect()
    }
    assert {company_id // 100 for company_id in holdout_ids} >= set(range(5))
    reseeded_df = stratified_split(vendors, seed=1).filter("split_name = 'test'")
    assert {row.company_id for row in reseeded_df.collect()} != holdout_ids


def test_split_proportions_stay_exact_when_most_rows_are_duplicates(
    spark, vendors, many_slices
):
    duplicates_df = spark.range(997).select(
        lit(8).cast("long").alias("company_id"), lit(1).alias("refund_flag")
    )
    counts = count_by_label_and_split(
        stratified_split(vendors.unionByName(duplicates_df))
    )
    assert (counts[0, "test"], counts[1, "test"]) == (75, 225)


def test_vendor_rows_stay_in_one_split_except_at_boundary(vendors):
    split_df = stratified_split(vendors.unionByName(vendors))
    split_counts_df = split_df.groupBy("company_id").agg(
        count_distinct("split_name").alias("sides")
    )
    assert split_counts_df.filter("sides > 1").count() <= 2


def test_split_rejects_null_labels(vendors):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        stratified_split(
            vendors.withColumn("refund_flag", nullif("refund_flag", lit(1)))
        )


def test_rows_with_lowest_hashes_are_held_out(spark):
    df = spark.range(30_000).selectExpr(
        "id AS company_id", "int(id % 3 = 0) AS refund_flag"
    )
    pivoted = (
        stratified_split(df)
        .groupBy("refund_flag")
        .pivot("split_name", ["test", "train"])
    )
    for row in pivoted.agg(
        F.min(vendor_hash(42)).alias("low"), F.max(vendor_hash(42)).alias("high")
    ).collect():
        assert row.test_high < row.train_low


def test_positive_class_weight_is_computed_from_train_split(vendors):
    weights = dict(
        with_class_weights(stratified_split(vendors))
        .select("refund_flag", "class_weight")
        .distinct()
        .collect()
    )
    assert weights == {0: 1.0, 1: 0.8 * 301 / 101}


def test_class_weight_is_null_without_train_positives(vendors):
    assert (
        with_class_weights(stratified_split(vendors.filter("company_id = 0")))
        .first()
        .class_weight
        is None
    )


def test_folds_are_balanced(spark):
    fold_sizes = (
        spark.range(3000).toDF("company_id").groupBy(fold_number(3)).count().collect()
    )
    assert {fold for fold, _ in fold_sizes} == {1, 2, 3} and all(
        900 < size < 1100 for _, size in fold_sizes
    )

"""Deterministic train/test splitting of labelled rows, independent of row order and partitioning."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from holdback.columns import LABEL, SPLIT, VENDOR_ID, CLASS_WEIGHT
from holdback.config import STANDARD_MODEL
from holdback.operators.metrics import CLASSES
from holdback.operators.ordered import assign_range_slices, with_running_aggregates
from holdback.sources.scratch import materialize
from holdback.sources.small import collect_small

TRAIN, TEST = "train", "test"

# Vendor hashes are counted in 2^12 equal-width buckets to locate each class's train/test boundary.
_BUCKET_BITS = 12


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label."""
    counts = df.agg(*[count_if(col(LABEL) == label) for label in CLASSES]).first()
    return dict(zip(CLASSES, counts, strict=True))


def allocate_test_quotas(
    class_counts: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate ``ceil(test_size * total)`` test rows across classes by largest remainder. Ties go to the lower label."""
    if not 0 <= test_size < 1:
        raise ValueError(f"test_size must lie in [0, 1), got {test_size}")
    total = sum(class_counts.values())
    test_count = math.ceil(Fraction(str(test_size)) * total)
    allocations = {
        label: divmod(test_count * count, total or 1)
        for label, count in class_counts.items()
    }
    unallocated = test_count - sum(base_quota for base_quota, _ in allocations.values())
    rounded_up_labels = sorted(
        allocations, key=lambda label: (-allocations[label][1], label)
    )[:unallocated]
    return {
        label: base_quota + (label in rounded_up_labels)
        for label, (base_quota, _) in allocations.items()
    }


def vendor_hash(seed: int) -> Column:
    """Return a pseudo-random hash that depends only on the vendor ID and the seed."""
    return xxhash64(VENDOR_ID, lit(seed))


def stratified_split(
    df: DataFrame,
    test_size: float = STANDARD_MODEL.test_size,
    seed: int = STANDARD_MODEL.seed,
) -> DataFrame:
    """Add ``split_name``, with exact class proportions in the test set. The result is materialized.

    Each class is ordered by vendor hash and split at its test quota, so a vendor's repeated rows stay in the
    same split unless the boundary falls among them. Row counts per hash bucket identify the bucket containing
    the boundary, and only that bucket is sorted.
    """
    # Identical rows are interchangeable. A unique ID lets even exact duplicates spread across slices.
    tiebreakers = {
        "_content": xxhash64(*df.columns),
        "_copy": monotonically_increasing_id(),
    }
    sort_keys = {"_draw": vendor_hash(seed), **tiebreakers}
    hashed_df = materialize(df.withColumns(sort_keys))
    bucket = _hash_bucket(col("_draw"), _BUCKET_BITS)
    bucket_counts = {label: [0] * 2**_BUCKET_BITS for label in CLASSES}
    for label, bucket_index, count in collect_small(
        hashed_df.groupBy(LABEL, bucket).count(), "bands of labelled rows"
    ):
        if label not in bucket_counts:
            raise ValueError(f"{LABEL} must be 0 or 1 on every row, got {label}")
        bucket_counts[label][bucket_index] = count

    quotas = allocate_test_quotas(
        {label: sum(counts) for label, counts in bucket_counts.items()}, test_size
    )
    boundaries = [
        _find_boundary_bucket(bucket_counts[label], quotas[label]) for label in CLASSES
    ]
    boundary_bucket, remaining_quota = (
        when(col(LABEL) == 0, negative_value).otherwise(positive_value)
        for negative_value, positive_value in zip(*boundaries)
    )

    def assign_split(subset_df: DataFrame, is_test: Column) -> DataFrame:
        return subset_df.select(
            *df.columns, when(is_test, TEST).otherwise(TRAIN).alias(SPLIT)
        )

    boundary_df = assign_range_slices(
        hashed_df.filter(bucket == boundary_bucket).withColumn("rank", lit(1)),
        LABEL,
        *sort_keys,
    )
    boundary_df = assign_split(
        with_running_aggregates(boundary_df, [LABEL], list(sort_keys), ["rank"]),
        col("running_rank") <= remaining_quota,
    )
    return assign_split(
        hashed_df.filter(bucket != boundary_bucket), bucket < boundary_bucket
    ).unionByName(materialize(boundary_df))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return df.filter(col(SPLIT) == split_name)


def fold_number(num_folds: int, seed: int = STANDARD_MODEL.seed) -> Column:
    """Return a deterministic fold number from 1 to ``num_folds``, shared by all of a vendor's rows.

    Fold 1 contains the lowest hashes, which are also the ones that ``stratified_split`` holds out.
    """
    return (shiftright(_hash_bucket(vendor_hash(seed), 32) * num_folds, 32) + 1).cast(
        "int"
    )


def class_weight(
    class_counts: Mapping[int, int], damping: float = STANDARD_MODEL.damping
) -> Column:
    """Return 1 for negative rows and ``damping * negatives / positives`` for positive rows (null if positives is 0)."""
    positive_weight = (
        damping * class_counts[0] / class_counts[1] if class_counts[1] else None
    )
    return when(col(LABEL) == 1, positive_weight).otherwise(1.0)


def with_class_weights(
    split_df: DataFrame, damping: float = STANDARD_MODEL.damping
) -> DataFrame:
    """Add ``class_weight`` to all rows, based on the class counts of the train split."""
    return split_df.withColumn(
        CLASS_WEIGHT,
        class_weight(count_by_class(filter_split(split_df, TRAIN)), damping),
    )


def _hash_bucket(hash_value: Column, bits: int) -> Column:
    """Map a 64-bit hash to one of ``2**bits`` equal-width buckets, numbered from 0 in ascending order."""
    return shiftright(hash_value, 64 - bits) + 2 ** (bits - 1)


def _find_boundary_bucket(bucket_counts: Sequence[int], quota: int) -> tuple[int, int]:
    """Return the first bucket that does not fit entirely within the quota, and the quota remaining for it."""
    offsets = [0, *accumulate(bucket_counts)]
    bucket_index = bisect_right(offsets, quota) - 1
    return bucket_index, quota - offsets[bucket_index]

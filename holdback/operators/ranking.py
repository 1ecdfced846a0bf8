"""Ranking metrics that measure, across all thresholds, how well scores separate positives from negatives.

All metrics are exact. ``build_score_curve`` groups tied scores and ranks the distinct scores in parallel range
slices. The metric functions aggregate over that curve, using the same ``group_cols``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdback.columns import LABEL, RISK
from holdback.functions.numbers import clip, money_sum
from holdback.operators.metrics import METRIC_NAMES, precision_recall_f1
from holdback.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    with_running_aggregates,
)
from holdback.operators.skew import null_safe_join

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96
PROBABILITY_BANDS = 256
CASES_PER_TASK = 1_000_000


def count_by_score(
    predictions: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, and compute any ``extra_aggs``."""
    return (
        predictions.filter(col(RISK).isNotNull())
        .groupBy(*group_cols, RISK)
        .agg(
            count_if(col(LABEL) == 1).alias("positives"),
            count_if(col(LABEL) == 0).alias("negatives"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def build_score_curve(
    predictions: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Extend ``count_by_score`` with counts at or above each score (``running_*``) and group totals (``overall_*``)."""
    sliced_df = assign_range_slices(
        count_by_score(predictions, group_cols, **extra_aggs), *group_cols, desc(RISK)
    )
    return with_running_aggregates(
        sliced_df, group_cols, [desc(RISK)], ["positives", "negatives"]
    )


def build_probability_curve(
    predictions: DataFrame, group_cols: Sequence[str], case_count: int
) -> DataFrame:
    """Build the score curve for about ``case_count`` probabilities in many groups, shuffling the predictions once.

    Equal-width buckets over [0, 1] serve as slices, so no sampling or materialization is needed. The buckets only
    affect parallelism: the curve is exact for any scores. ``predictions`` is read twice and must be deterministic.
    """
    bucket = floor(least(greatest(RISK, lit(0.0)), lit(1.0)) * PROBABILITY_BANDS)
    bucketed_df = predictions.filter(col(RISK).isNotNull()).select(
        *group_cols, RISK, LABEL, bucket.alias(SLICE_COL)
    )
    bucket_keys = [*group_cols, SLICE_COL]
    class_labels = {"positives": 1, "negatives": 0}
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing

    cross_bucket_window = Window.partitionBy(*group_cols).orderBy(desc(SLICE_COL))
    bucket_counts = bucketed_df.groupBy(*bucket_keys).agg(
        *[
            count_if(col(LABEL) == label).alias(name)
            for name, label in class_labels.items()
        ]
    )
    bucket_offsets = bucket_counts.select(
        *bucket_keys,
        *[
            (F.sum(name).over(cross_bucket_window) - col(name)).alias(f"opening_{name}")
            for name in class_labels
        ],
        *[
            F.sum(name)
            .over(cross_bucket_window.rowsBetween(frame_start, frame_end))
            .alias(f"overall_{name}")
            for name in class_labels
        ],
    )

    num_partitions = max(
        math.ceil(case_count / CASES_PER_TASK),
        predictions.sparkSession.sparkContext.defaultParallelism,
    )
    running_window = (
        Window.partitionBy(SLICE_COL, *group_cols)
        .orderBy(desc(RISK))
        .rowsBetween(frame_start, 0)
    )
    score_counts = count_by_score(
        bucketed_df.repartition(num_partitions, *bucket_keys), bucket_keys
    )
    within_bucket_counts = score_counts.withColumns(
        {f"within_{name}": F.sum(name).over(running_window) for name in class_labels}
    )
    return null_safe_join(
        within_bucket_counts, broadcast(bucket_offsets), bucket_keys, "inner"
    ).select(
        *group_cols,
        RISK,
        *class_labels,
        *[
            (col(f"opening_{name}") + col(f"within_{name}")).alias(f"running_{name}")
            for name in class_labels
        ],
        *[f"overall_{name}" for name in class_labels],
    )


def compute_auc_metrics(
    curve: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute case counts, ``roc_auc``, ``pr_auc``, ``average_precision`` and any ``extra_aggs``.

    ROC AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as one half.
    ``pr_auc`` uses the trapezoidal rule, extending the first point's precision to zero recall. A metric is null
    when a class it requires is absent.
    """
    positives = col("positives")
    negatives = col("negatives")
    true_positives = col("running_positives")
    predicted_positives = _flagged_count()
    precision = true_positives / predicted_positives
    previous_precision = coalesce(
        try_divide(true_positives - positives, predicted_positives - _tied_count()),
        precision,
    )
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    return curve.groupBy(*group_cols).agg(
        F.sum(_tied_count()).alias("case_count"),
        total_positives.alias("positives"),
        total_negatives.alias("negatives"),
        try_divide(
            concordant_pairs, total_positives.cast("double") * total_negatives
        ).alias("roc_auc"),
        try_divide(
            F.sum(positives * (precision + previous_precision) / 2), total_positives
        ).alias("pr_auc"),
        try_divide(F.sum(positives * precision), total_positives).alias(
            "average_precision"
        ),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def roc_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return compute_auc_metrics(
        build_score_curve(predictions, group_cols), group_cols
    ).select(*group_cols, "positives", "negatives", "roc_auc")


def pr_auc(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    case_count: int | None = None,
) -> DataFrame:
    """Compute the exact area under the precision-recall curve and the average precision.

    For probabilities in many groups, pass ``case_count`` to use the cheaper ``build_probability_curve``.
    """
    curve = (
        build_score_curve(predictions, group_cols)
        if case_count is None
        else build_probability_curve(predictions, group_cols, case_count)
    )
    metrics_df = compute_auc_metrics(curve, group_cols)
    return metrics_df.select(
        *group_cols, "case_count", "positives", "pr_auc", "average_precision"
    )


def compute_flag_rates(
    predictions: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ROC AUC with the flag rate, recall and false positive rate for scores at or above ``threshold``."""

    def flagged_fraction(count: Column) -> Column:
        return try_divide(
            F.sum(when(col(RISK) >= threshold, count).otherwise(0)), F.sum(count)
        )

    rate_aggs = {
        "flagged_share": flagged_fraction(_tied_count()),
        "recall_score": flagged_fraction(col("positives")),
        "false_positive_rate": flagged_fraction(col("negatives")),
    }
    metrics_df = compute_auc_metrics(
        build_score_curve(predictions, group_cols), group_cols, **rate_aggs
    )
    return metrics_df.select(
        *group_cols, "case_count", "positives", *rate_aggs, "roc_auc"
    )


def compute_auc_standard_error(
    predictions: DataFrame, group_cols: Sequence[str] = (), min_per_class: int = 20
) -> DataFrame:
    """Compute ROC AUC with its standard error (DeLong et al., 1988) and 95% confidence interval, skipping small groups."""
    positives = col("positives")
    negatives = col("negatives")
    auc = col("roc_auc")
    negative_fraction_below = 1 - try_divide(
        col("running_negatives") - negatives / 2, "overall_negatives"
    )
    positive_fraction_above = try_divide(
        col("running_positives") - positives / 2, "overall_positives"
    )
    metrics_df = compute_auc_metrics(
        build_score_curve(predictions, group_cols),
        group_cols,
        positive_squares=F.sum(
            positives * negative_fraction_below * negative_fraction_below
        ),
        negative_squares=F.sum(
            negatives * positive_fraction_above * positive_fraction_above
        ),
    ).filter(least(positives, negatives) >= max(min_per_class, 2))

    def variance_of_mean(sum_squares_col: str, count: Column) -> Column:
        return greatest(col(sum_squares_col) / count - auc * auc, lit(0.0)) / (
            count - 1
        )

    std_error = sqrt(
        variance_of_mean("positive_squares", positives)
        + variance_of_mean("negative_squares", negatives)
    )
    return metrics_df.select(
        *group_cols,
        positives,
        negatives,
        auc,
        std_error.alias("std_error"),
        clip(auc - CONFIDENCE_Z * std_error, 0.0, 1.0).alias("lower_bound"),
        clip(auc + CONFIDENCE_Z * std_error, 0.0, 1.0).alias("upper_bound"),
    )


def find_best_f1_threshold(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find the threshold that maximizes F1, breaking ties by highest score. Requires at least one positive case."""
    candidates = (
        build_score_curve(predictions, group_cols)
        .filter(col("overall_positives") > 0)
        .withColumns(
            precision_recall_f1(
                col("running_positives"), _flagged_count(), col("overall_positives")
            )
        )
        .withColumns({"best_threshold": col(RISK), "flagged": _flagged_count()})
    )
    best_candidate = max_by(
        struct("best_threshold", "flagged", *METRIC_NAMES), struct("f1_score", RISK)
    )
    return (
        candidates.groupBy(*group_cols)
        .agg(best_candidate.alias("best"))
        .select(*group_cols, "best.*")
    )


def compute_roc_points(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC curve points at the 1st to 99th score percentiles."""
    total = _total_count()

    def to_percentile(count: Column) -> Column:
        return call_function("div", 100 * count, total).cast("int")

    first_percentile = to_percentile(total - _flagged_count()) + 1
    last_percentile = least(
        to_percentile(total - _flagged_count() + _tied_count()), lit(99)
    )
    return (
        build_score_curve(predictions, group_cols)
        .filter(first_percentile <= last_percentile)
        .select(
            *group_cols,
            explode(sequence(first_percentile, last_percentile)).alias(
                "score_percentile"
            ),
            total.alias("case_count"),
            col(RISK).alias("threshold"),
            try_divide("running_positives", "overall_positives").alias(
                "true_positive_rate"
            ),
            try_divide("running_negatives", "overall_negatives").alias(
                "false_positive_rate"
            ),
        )
    )


def refund_capture_by_decile(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate positives and their ``future_refunded`` amounts by score decile, where decile 1 is the highest risk.

    Tied scores share a decile, so a decile may be missing.
    """
    refunded = F.sum(when(col(LABEL) == 1, col("future_refunded")).otherwise(0))
    decile = 1 + call_function(
        "div", 10 * (_flagged_count() - _tied_count()), _total_count()
    ).cast("int")
    deciles = (
        build_score_curve(predictions, group_cols, refunded=refunded)
        .groupBy(*group_cols, decile.alias("decile"))
        .agg(
            F.sum(_tied_count()).alias("case_count"),
            F.sum("positives").alias("positives"),
            money_sum("refunded").alias("refunded"),
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("decile")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(col_name: str) -> Column:
        return try_divide(
            F.sum(col_name).over(running_window).cast("double"),
            F.sum(col_name).over(group_window).cast("double"),
        )

    base_rate = F.sum("positives").over(group_window) / F.sum("case_count").over(
        group_window
    )
    return deciles.withColumns(
        {
            "cumulative_recall": cumulative_share("positives"),
            "cumulative_refund_share": cumulative_share("refunded"),
            "lift": try_divide(col("positives") / col("case_count"), base_rate),
        }
    )


def _tied_count() -> Column:
    return col("positives") + col("negatives")


def _flagged_count() -> Column:
    return col("running_positives") + col("running_negatives")


def _total_count() -> Column:
    return col("overall_positives") + col("overall_negatives")

"""Calibrate model scores into probabilities that the collateral policy can use directly."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, struct

from holdback.columns import RISK
from holdback.functions.numbers import sigmoid
from holdback.operators.logistic import (
    INTERCEPT,
    fit_logistic,
    log_loss_sum,
    with_log_odds,
)
from holdback.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    with_running_aggregates,
)
from holdback.operators.ranking import count_by_score
from holdback.sources.scratch import materialize

CALIBRATED_RISK = "calibrated_risk"
# Number of adjacent slices merged in each round of the isotonic fit.
MERGE_FAN_IN = 64


def fit_sigmoid(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit ``sigmoid(intercept + slope * score)`` for each group with both classes (Platt scaling).

    The result also includes the log loss and the Brier score before and after calibration.
    """
    counts = materialize(count_by_score(cases, by))
    coefficients = fit_logistic(counts, [RISK], by)
    positives = col("positives")
    negatives = col("negatives")
    case_count = F.sum(positives + negatives)

    def brier_score(risk: Column) -> Column:
        return (
            F.sum(positives * (1 - risk) * (1 - risk) + negatives * risk * risk)
            / case_count
        )

    metrics = (
        with_log_odds(counts, coefficients, by)
        .groupBy(struct(*by).alias("group"))
        .agg(
            case_count.alias("case_count"),
            (log_loss_sum() / case_count).alias("log_loss"),
            brier_score(col(RISK)).alias("brier_before"),
            brier_score(sigmoid(col("log_odds"))).alias("brier_after"),
        )
    )
    fitted = coefficients.withColumn("group", struct(*by)).join(metrics, "group")
    slope = col(RISK).alias("slope")
    return fitted.select(
        *by, "case_count", INTERCEPT, slope, "log_loss", "brier_before", "brier_after"
    )


def apply_sigmoid(
    scored: DataFrame, corrections: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_risk`` using the fitted coefficients in ``corrections``. Groups without any get null."""
    coefficients = corrections.select(*by, INTERCEPT, col("slope").alias(RISK))
    calibrated = sigmoid(col("log_odds")).alias(CALIBRATED_RISK)
    return with_log_odds(scored, coefficients, by).select(*scored.columns, calibrated)


def fit_isotonic(
    cases: DataFrame, by: Sequence[str] = (), fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Fit a least-squares isotonic regression of label on score, returning its value at every distinct score.

    Adjacent violators can be pooled in any order, so each slice of the score range is first pooled independently.
    The few remaining blocks are then pooled again over progressively wider ranges.
    """
    case_count = (col("positives") + col("negatives")).alias("case_count")
    points = assign_range_slices(
        count_by_score(cases, by).select(*by, RISK, case_count, "positives"), *by, RISK
    )
    slice_count = points.rdd.getNumPartitions()

    blocks = _pool_adjacent_violators(points, by, 1)
    width = 1
    while width < slice_count:
        width *= fan_in
        blocks = _pool_adjacent_violators(blocks, by, width)

    # Each block is keyed by its lowest score and sorts immediately before the point with that score.
    steps = blocks.select(
        *by, SLICE_COL, RISK, (col("positives") / col("case_count")).alias("level")
    )
    combined = points.unionByName(steps, allowMissingColumns=True)
    filled = with_running_aggregates(
        combined, by, [RISK, "case_count"], ["level"], F.max
    ).where(col("case_count").isNotNull())
    return filled.select(
        *by,
        RISK,
        "case_count",
        "positives",
        col("running_level").alias(CALIBRATED_RISK),
    )


def apply_isotonic(
    scored: DataFrame, fitted: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``calibrated_risk``: the isotonic fit's value at the nearest fitted score at or below each row's score.

    A score below the fitted range gets the lowest fitted value. A null score or a group without a fit gets null.
    """
    breakpoints = fitted.groupBy(*by, col(CALIBRATED_RISK).alias("level")).agg(
        F.min(RISK).alias(RISK)
    )
    lower_bounds = fitted.groupBy(*by).agg(
        F.min(CALIBRATED_RISK).alias("level"), lit(float("-inf")).alias(RISK)
    )
    # Salt rows with their partition id so that a very frequent score is spread across several slices.
    salted = scored.withColumn("_origin", spark_partition_id())
    combined = materialize(
        salted.unionByName(
            breakpoints.unionByName(lower_bounds), allowMissingColumns=True
        )
    )
    sort_cols = [RISK, "_origin"]
    filled = with_running_aggregates(
        assign_range_slices(combined, *by, *sort_cols), by, sort_cols, ["level"], F.max
    )
    return filled.where(col("_origin").isNotNull()).select(
        *scored.columns, col("running_level").alias(CALIBRATED_RISK)
    )


def _pool_adjacent_violators(
    blocks: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Within each run of ``width`` slices, merge adjacent blocks until their positive rates are strictly increasing."""

    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(RISK)
        pooled: list[tuple[int, int, int]] = []
        for start, (count, positives) in enumerate(
            zip(pdf["case_count"].tolist(), pdf["positives"].tolist())
        ):
            while pooled and pooled[-1][2] * count >= positives * pooled[-1][1]:
                start, prev_count, prev_positives = pooled.pop()
                count = count + prev_count
                positives = positives + prev_positives
            pooled.append((start, count, positives))
        starts, counts, positive_counts = map(list, zip(*pooled))
        return pdf.iloc[starts].assign(case_count=counts, positives=positive_counts)

    return blocks.groupBy(*by, floor(col(SLICE_COL) / width)).applyInPandas(
        pool_blocks, blocks.schema
    )

"""Classification metrics at fixed thresholds. Each metric is computed in a single aggregation.

Input rows have a risk score and a label. ``by`` lists the grouping columns, such as the scorer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
)

from holdback.columns import LABEL, RISK
from holdback.functions.numbers import divide_or_zero

CLASS_THRESHOLD = 0.5
SWEEP_THRESHOLDS = tuple(tenths / 10 for tenths in range(1, 10))
CLASSES = (0, 1)
METRIC_NAMES = ("precision_score", "recall_score", "f1_score")


def predict_class(scored: DataFrame, threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """Add ``predicted_class``: 1 where the risk is strictly above the threshold."""
    return scored.withColumn("predicted_class", (col(RISK) > threshold).cast("int"))


def precision_recall_f1(
    true_pos: Column, predicted_pos: Column, actual_pos: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from true, predicted and actual positive counts. Undefined ratios are 0."""
    ratios = (
        divide_or_zero(true_pos, predicted_pos),
        divide_or_zero(true_pos, actual_pos),
        divide_or_zero(2 * true_pos, predicted_pos + actual_pos),
    )
    return dict(zip(METRIC_NAMES, ratios, strict=True))


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Count the rows for each pair of actual and predicted class, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual_class"),
            lit(predicted).alias("predicted_class"),
            _confusion_cell(actual, predicted).alias("case_count"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _compute_confusion_counts(scored, by, threshold).select(
        *by, inline(array(*cells))
    )


def classification_report(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = CLASS_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    support = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in CLASSES
    ]
    total = support[0] + support[1]
    neg_metrics, pos_metrics = (
        precision_recall_f1(
            _confusion_cell(label, label),
            _confusion_cell(0, label) + _confusion_cell(1, label),
            support[label],
        )
        for label in CLASSES
    )
    report_rows = [
        ("0", neg_metrics, support[0]),
        ("1", pos_metrics, support[1]),
        (
            "accuracy",
            dict.fromkeys(
                METRIC_NAMES,
                divide_or_zero(_confusion_cell(0, 0) + _confusion_cell(1, 1), total),
            ),
            total,
        ),
        (
            "macro avg",
            {
                name: (neg_metrics[name] + pos_metrics[name]) / 2
                for name in METRIC_NAMES
            },
            total,
        ),
        (
            "weighted avg",
            {
                name: divide_or_zero(
                    neg_metrics[name] * support[0] + pos_metrics[name] * support[1],
                    total,
                )
                for name in METRIC_NAMES
            },
            total,
        ),
    ]
    row_structs = [
        struct(
            lit(row_name).alias("line_name"),
            *[score.alias(name) for name, score in scores.items()],
            row_support.alias("support"),
        )
        for row_name, scores, row_support in report_rows
    ]
    return _compute_confusion_counts(scored, by, threshold).select(
        *by, inline(array(*row_structs))
    )


def threshold_sweep(
    scored: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision, recall and F1 for each threshold, predicting positive when the risk is at or above it."""
    risk, is_positive = col(RISK), col(LABEL) == 1
    threshold_structs = [
        struct(
            lit(float(threshold)).alias("threshold"),
            count_if(risk >= threshold).alias("flagged"),
            count_if(is_positive & (risk >= threshold)).alias("hits"),
        )
        for threshold in thresholds
    ]
    counts = scored.groupBy(*by).agg(
        count_if(is_positive).alias("positives"),
        array(*threshold_structs).alias("points"),
    )
    return (
        counts.select(*by, "positives", inline("points"))
        .withColumns(precision_recall_f1(col("hits"), col("flagged"), col("positives")))
        .drop("positives", "hits")
    )


def score_calibration(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare the mean predicted risk with the observed positive rate in equal-width score bins."""
    risk, label = col(RISK), col(LABEL)
    bin_index = least(floor(risk * num_bins), lit(num_bins - 1)).cast("int")
    return scored.groupBy(*by, bin_index.alias("score_band")).agg(
        count("*").alias("case_count"),
        F.sum(label).alias("positives"),
        avg(risk).alias("mean_score"),
        avg(label).alias("positive_rate"),
        avg((risk - label) * (risk - label)).alias("brier_score"),
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}_{predicted}")


def _compute_confusion_counts(
    scored: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    counts = [
        count_if((col(LABEL) == actual) & (col("predicted_class") == predicted)).alias(
            f"cell_{actual}_{predicted}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return predict_class(scored, threshold).groupBy(*by).agg(*counts)

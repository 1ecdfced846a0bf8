"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from holdback.plans.features_sql import REFUND_LABELS

# Parquet statistics exclude NaN, so DuckDB may evaluate a range filter from them alone and fail to drop NaN rows.
VALID_SCORE_FILTER = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

LABELLED_SCORES = f"""(
SELECT model_name, company_id, score, refund_flag AS label, future_refunded, (score > 0.5)::INT AS prediction
FROM trial_scores JOIN ({REFUND_LABELS}) USING (company_id) WHERE {VALID_SCORE_FILTER})
"""

_F1_EXPR = "coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)"

PREDICT_CLASS = f"""
SELECT model_name, company_id, score AS predicted_refund_risk, label AS refund_flag, prediction AS predicted_class
FROM {LABELLED_SCORES}
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual_class, predicted_class,
       count(*) FILTER (label = actual_class AND prediction = predicted_class) AS case_count
FROM {LABELLED_SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual_class, predicted_class)
GROUP BY model_name, actual_class, predicted_class
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class::VARCHAR AS line_name,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision_score,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall_score,
           {_F1_EXPR} AS f1_score, count(*) FILTER (label = class) AS support
    FROM {LABELLED_SCORES}, (VALUES (0), (1)) labels(class) GROUP BY model_name, class)
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', avg((label = prediction)::INT) AS accuracy, accuracy, accuracy, count(*)
FROM {LABELLED_SCORES} GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, tenths::INT AS threshold_tenths, count(*) FILTER (score >= tenths / 10) AS flagged,
       coalesce(avg(label) FILTER (score >= tenths / 10), 0) AS precision_score,
       coalesce(avg((score >= tenths / 10)::INT) FILTER (label = 1), 0) AS recall_score, {_F1_EXPR} AS f1_score
FROM {LABELLED_SCORES}, range(1, 10) thresholds(tenths) GROUP BY model_name, tenths
"""

SCORE_CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::INT AS score_band, count(*) AS case_count,
       sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS positive_rate,
       avg((score - label) ** 2) AS brier_score
FROM {LABELLED_SCORES} GROUP BY 1, 2
"""


def _midrank(partition_keys: str) -> str:
    return f"rank() OVER (PARTITION BY {partition_keys} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_keys}, score) - 1) / 2"


# ROC AUC via the Mann-Whitney U statistic, using each sample's midrank within its group.
_AUC_EXPR = """(sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"""

ROC_AUC = f"""
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {_AUC_EXPR} AS roc_auc
FROM (SELECT *, {_midrank("model_name")} AS midrank FROM {LABELLED_SCORES}) GROUP BY model_name
"""

AUC_STANDARD_ERROR = f"""
SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {_AUC_EXPR} AS roc_auc,
       sqrt(var_samp(midrank - class_rank) FILTER (label = 1) / negatives ** 2 / positives
            + var_samp(midrank - class_rank) FILTER (label = 0) / positives ** 2 / negatives) AS std_error,
       greatest(roc_auc - 1.96 * std_error, 0) AS lower_bound, least(roc_auc + 1.96 * std_error, 1) AS upper_bound
FROM (SELECT *, {_midrank("model_name")} AS midrank, {_midrank("model_name, label")} AS class_rank FROM {LABELLED_SCORES})
GROUP BY model_name HAVING positives >= 20 AND negatives >= 20
"""

METRICS_BY_COMPANY_TYPE = f"""
SELECT model_name, company_type, count(*) AS case_count, sum(label)::BIGINT AS positives,
       avg(flagged) AS flagged_share, avg(flagged) FILTER (label = 1) AS recall_score,
       avg(flagged) FILTER (label = 0) AS false_positive_rate, {_AUC_EXPR} AS roc_auc
FROM (SELECT *, (score >= 0.4)::INT AS flagged, {_midrank("model_name, company_type")} AS midrank
      FROM {LABELLED_SCORES} JOIN (SELECT DISTINCT company_id, company_type FROM vendor_accounts) USING (company_id))
GROUP BY model_name, company_type
"""

_CURVE_POINTS = f"""(
SELECT model_name, score, count(*) AS tied, sum(label) AS gained,
       (sum(count(*)) OVER downwards)::BIGINT AS flagged, sum(sum(label)) OVER downwards AS hits,
       (sum(count(*)) OVER whole)::BIGINT AS all_cases, nullif(sum(sum(label)) OVER whole, 0) AS all_positives
FROM {LABELLED_SCORES} GROUP BY model_name, score
WINDOW whole AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC))
"""

PR_AUC = f"""
SELECT model_name, sum(tied)::BIGINT AS case_count, sum(gained)::BIGINT AS positives,
       sum(gained / all_positives * (hits / flagged + earlier_precision) / 2) AS pr_auc,
       sum(gained / all_positives * hits / flagged) AS average_precision
FROM (SELECT *, lag(hits / flagged, 1, hits / flagged) OVER (PARTITION BY model_name ORDER BY score DESC)
                AS earlier_precision
      FROM {_CURVE_POINTS})
GROUP BY model_name
"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, score AS best_threshold, flagged, hits / flagged AS precision_score,
       hits / all_positives AS recall_score, 2 * hits / (flagged + all_positives) AS f1_score
FROM {_CURVE_POINTS} WHERE all_positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, score DESC) = 1
"""

APPROX_ROC_CURVE = f"""
SELECT model_name, percent::INT AS score_percentile, all_cases AS case_count, score AS threshold,
       hits / all_positives AS true_positive_rate,
       (flagged - hits) / nullif(all_cases - coalesce(all_positives, 0), 0) AS false_positive_rate
FROM {_CURVE_POINTS} JOIN range(1, 100) percents(percent) ON 100 * (all_cases - flagged + tied) >= percent * all_cases
QUALIFY row_number() OVER (PARTITION BY model_name, percent ORDER BY score) = 1
"""

REFUND_CAPTURE_BY_DECILE = f"""
WITH deciles AS (
    SELECT model_name, decile::INT AS decile, count(*) AS case_count, sum(label)::BIGINT AS positives,
           sum(if(label = 1, future_refunded, 0))::DECIMAL(28,2) AS refunded
    FROM (SELECT *, 1 + (10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1))
                        // count(*) OVER (PARTITION BY model_name) AS decile
          FROM {LABELLED_SCORES})
    GROUP BY 1, 2)
SELECT *, sum(positives) OVER so_far / nullif(sum(positives) OVER whole, 0) AS cumulative_recall,
       sum(refunded) OVER so_far / nullif(sum(refunded) OVER whole, 0) AS cumulative_refund_share,
       (positives / case_count) / nullif(sum(positives) OVER whole / sum(case_count) OVER whole, 0) AS lift
FROM deciles WINDOW whole AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY decile)
"""

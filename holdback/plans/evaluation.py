"""Queries that evaluate and calibrate the candidate models against post-cutoff vendor refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from holdback.columns import COMPANY_TYPE, LABEL, RISK, SCORE, MODEL_NAME, VENDOR_ID
from holdback.config import STANDARD_POLICY
from holdback.jobs.scorers import SCORER_GROUP_KEYS, save_calibration
from holdback.operators import metrics, ranking
from holdback.operators.scores import label_scores, label_scores_by_type
from holdback.plans.features import refund_labels
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.tables import read_table, read_tables


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and true label for each sample."""
    return metrics.predict_class(
        _load_labelled_scores(spark, data_dir).select(
            MODEL_NAME, VENDOR_ID, RISK, LABEL
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by actual and predicted class for each model."""
    return metrics.confusion_matrix(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds from 0.1 to 0.9."""
    sweep_df = metrics.threshold_sweep(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )
    threshold_tenths = rint(col("threshold") * 10).cast("int")
    return sweep_df.select(
        MODEL_NAME,
        threshold_tenths.alias("threshold_tenths"),
        "flagged",
        *metrics.METRIC_NAMES,
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted risk with the observed refund frequency in ten score bins."""
    return metrics.score_calibration(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return ranking.roc_auc(_load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve and its average precision."""
    return ranking.pr_auc(_load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each model."""
    return ranking.find_best_f1_threshold(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def auc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC with its standard error and 95% confidence interval."""
    return ranking.compute_auc_standard_error(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 99 points, one per score percentile."""
    return ranking.compute_roc_points(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def refund_capture_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of the post-cutoff refund amount by decile, highest risk first."""
    return ranking.refund_capture_by_decile(
        _load_labelled_scores(spark, data_dir), SCORER_GROUP_KEYS
    )


def metrics_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and flag rates at the policy threshold for each model and company type."""
    scores_df, accounts_df = read_tables(
        spark, data_dir, "trial_scores", "vendor_accounts"
    )
    labelled_scores_df = label_scores_by_type(
        scores_df, refund_labels(spark, data_dir), accounts_df
    )
    return ranking.compute_flag_rates(
        labelled_scores_df, [MODEL_NAME, COMPANY_TYPE], STANDARD_POLICY.threshold
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sigmoid (logistic) calibration of each model's scores."""
    return save_calibration(
        _load_labelled_scores(spark, data_dir),
        create_scratch_folder(spark, "calibration"),
        "sigmoid",
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic regression from each model's scores to refund frequency."""
    calibration_df = save_calibration(
        _load_labelled_scores(spark, data_dir),
        create_scratch_folder(spark, "calibration"),
        "isotonic",
    )
    return calibration_df.withColumnRenamed(RISK, SCORE)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_scores(
        read_table(spark, data_dir, "trial_scores"), refund_labels(spark, data_dir)
    )

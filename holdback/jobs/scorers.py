"""Jobs that evaluate and calibrate external scorers and derive collateral recommendations from their scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdback.columns import HISTORICAL_RATE, RISK, SCORE, MODEL_NAME, VENDOR_ID
from holdback.config import STANDARD_POLICY, CollateralPolicy
from holdback.operators import calibration, metrics, ranking
from holdback.operators.accounts import join_accounts
from holdback.operators.calibration import CALIBRATED_RISK
from holdback.operators.features import refund_rate
from holdback.operators.payments import filter_before_latest, union_batches
from holdback.operators.peers import KnownLevels, historical_rate
from holdback.operators.policy import apply_policy, recommend_from_feed
from holdback.operators.scores import filter_valid_scores
from holdback.sources.files import join_path
from holdback.sources.scratch import materialize
from holdback.sources.sinks import (
    Report,
    collect_report,
    write_report,
    write_summary,
    write_table,
)

SCORER_GROUP_KEYS = (MODEL_NAME,)


class CalibrationMethod(NamedTuple):
    """The fit and apply functions of a probability calibration method."""

    fit: Callable[[DataFrame, Sequence[str]], DataFrame]
    apply: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


CALIBRATION_METHODS = {
    "sigmoid": CalibrationMethod(calibration.fit_sigmoid, calibration.apply_sigmoid),
    "isotonic": CalibrationMethod(calibration.fit_isotonic, calibration.apply_isotonic),
}


def evaluate_scorers(labelled_scores: DataFrame, output_dir: str) -> Report:
    """Write all metrics per scorer to ``<output_dir>/report.json``. ``labelled_scores`` should be materialized."""
    sections = {
        "areas": ranking.compute_auc_metrics(
            ranking.build_score_curve(labelled_scores, SCORER_GROUP_KEYS),
            SCORER_GROUP_KEYS,
        ),
        "roc_auc_interval": ranking.compute_auc_standard_error(
            labelled_scores, SCORER_GROUP_KEYS
        ),
        "confusion_matrix": metrics.confusion_matrix(
            labelled_scores, SCORER_GROUP_KEYS
        ),
        "classification_report": metrics.classification_report(
            labelled_scores, SCORER_GROUP_KEYS
        ),
        "threshold_sweep": metrics.threshold_sweep(labelled_scores, SCORER_GROUP_KEYS),
        "best_threshold": ranking.find_best_f1_threshold(
            labelled_scores, SCORER_GROUP_KEYS
        ),
        "calibration": metrics.score_calibration(labelled_scores, SCORER_GROUP_KEYS),
        "refund_capture": ranking.refund_capture_by_decile(
            labelled_scores, SCORER_GROUP_KEYS
        ),
    }
    report = collect_report(
        {title: df.orderBy(*df.columns) for title, df in sections.items()}
    )
    write_report(labelled_scores.sparkSession, report, output_dir)
    return report


def save_calibration(
    labelled_scores: DataFrame, calibration_dir: str, method: str
) -> DataFrame:
    """Fit a calibrator per scorer using one of ``CALIBRATION_METHODS``, and save them to ``<calibration_dir>/<method>``."""
    return write_table(
        CALIBRATION_METHODS[method].fit(labelled_scores, SCORER_GROUP_KEYS),
        calibration_dir,
        method,
    )


def calibrate_feed(
    feed: DataFrame, calibration_dir: str, method: str, scorer: str
) -> DataFrame:
    """Return the valid rows of a scorer's feed, with scores replaced by probabilities from its saved calibrator."""
    calibrator_df = feed.sparkSession.read.parquet(
        join_path(calibration_dir, method)
    ).filter(col(MODEL_NAME) == scorer)
    if calibrator_df.isEmpty():
        raise ValueError(
            f"{calibration_dir} holds no {method} map for the scorer {scorer!r}"
        )
    calibrated_df = CALIBRATION_METHODS[method].apply(
        filter_valid_scores(feed).withColumnRenamed(SCORE, RISK), calibrator_df, ()
    )
    return calibrated_df.withColumnRenamed(CALIBRATED_RISK, SCORE).select(*feed.columns)


def compare_calibrations(
    scored_df: DataFrame,
    labelled_scores: DataFrame,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Apply the policy to each row with a non-null risk, once per ``method``: 'raw' and each calibration method.

    ``labelled_scores`` holds historical scores and outcomes for the same scorer, and should be materialized. A
    method that cannot be fitted on it yields null.
    """
    raw_df = scored_df.filter(col(RISK).isNotNull()).select(
        VENDOR_ID, HISTORICAL_RATE, RISK
    )
    variants = {"raw": raw_df.withColumn(CALIBRATED_RISK, col(RISK))}
    variants |= {
        name: method.apply(raw_df, method.fit(labelled_scores, ()), ())
        for name, method in CALIBRATION_METHODS.items()
    }
    risks = union_batches(
        *[df.withColumn("method", lit(name)) for name, df in variants.items()]
    )
    risks = risks.select(
        VENDOR_ID,
        "method",
        col(RISK).alias(SCORE),
        col(CALIBRATED_RISK).alias(RISK),
        HISTORICAL_RATE,
    )
    return apply_policy(risks, policy)


def compute_current_historical_rates(
    payments: DataFrame, accounts: DataFrame, policy: CollateralPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each vendor's historical rate as of the latest payment, using all account categories as peer groups."""
    vendor_accounts = join_accounts(
        refund_rate(filter_before_latest(payments)), accounts
    )
    return historical_rate(
        materialize(vendor_accounts), min_transactions=policy.min_transactions
    )


def run_feed_policy(
    payments: DataFrame,
    accounts: DataFrame,
    feed: DataFrame,
    results_folder: str,
    policy: CollateralPolicy = STANDARD_POLICY,
    known: KnownLevels | None = None,
) -> DataFrame:
    """Recommend collateral from each vendor's latest score in a feed, and write ``<results_folder>/summary``.

    Peer groups are limited to the ``known`` types and segments, which default to all those in ``accounts``.
    """
    refund_rates = refund_rate(filter_before_latest(payments))
    recommendations = recommend_from_feed(refund_rates, accounts, feed, known, policy)
    write_summary(recommendations, results_folder)
    return recommendations

"""Commands for risk scores produced by external scorers."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from holdback.cli import options
from holdback.cli.options import (
    CUTOFF_OPTION,
    FORMAT_OPTIONS,
    INPUT_OPTIONS,
    PAYMENTS_OPTION,
    POLICY_OPTIONS,
    RESULTS_FOLDER_OPTION,
    SCORES_OPTION,
    command,
    option,
)
from holdback.config import TrainingPeriod
from holdback.jobs import scorers
from holdback.operators.labels import build_period_labels
from holdback.operators.scores import label_scores
from holdback.sources.inputs import load_table
from holdback.sources.scratch import materialize


@command(
    SCORES_OPTION,
    PAYMENTS_OPTION,
    *FORMAT_OPTIONS,
    CUTOFF_OPTION,
    RESULTS_FOLDER_OPTION,
)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report how well each scorer predicted refunds after the cutoff."""
    scorers.evaluate_scorers(_load_labelled_scores(spark, args), args.results_folder)


@command(
    SCORES_OPTION,
    PAYMENTS_OPTION,
    *FORMAT_OPTIONS,
    CUTOFF_OPTION,
    RESULTS_FOLDER_OPTION,
)
def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Fit and save sigmoid and isotonic probability calibrations for each scorer."""
    labelled_scores = _load_labelled_scores(spark, args)
    for method in scorers.CALIBRATION_METHODS:
        scorers.save_calibration(labelled_scores, args.results_folder, method)


@command(
    SCORES_OPTION,
    *INPUT_OPTIONS,
    RESULTS_FOLDER_OPTION,
    *POLICY_OPTIONS,
    option(
        "--calibration",
        "folder in which 'calibrate' saved the maps to apply to the scores first",
    ),
    option("--scorer", "whose map to apply"),
    option(
        "--method",
        "which map to apply",
        choices=scorers.CALIBRATION_METHODS,
        default="sigmoid",
    ),
)
def apply_policy(spark: SparkSession, args: Namespace) -> None:
    """Write recommended collateral based on each vendor's latest external score. No model is required."""
    folder = args.results_folder
    policy = options.policy_from_args(args)
    score_feed = load_table(spark, args.scores)
    if args.calibration:
        score_feed = scorers.calibrate_feed(
            score_feed, args.calibration, args.method, args.scorer
        )
    payments = options.payments(spark, args, folder, strict=True)
    accounts = options.accounts(spark, args, folder)
    scorers.run_feed_policy(payments, accounts, score_feed, folder, policy)


def _load_labelled_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    labels = build_period_labels(
        options.payments(spark, args, args.results_folder),
        TrainingPeriod.as_of(args.cutoff),
    )
    return materialize(label_scores(load_table(spark, args.scores), labels))


COMMANDS = (evaluate, calibrate, apply_policy)

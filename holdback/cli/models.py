"""Commands that train the refund-risk model and use it to recommend collateral."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from holdback.cli import options
from holdback.cli.options import (
    INPUT_OPTIONS,
    MODEL_OPTIONS,
    MODEL_FOLDER_OPTION,
    PERIOD_OPTIONS,
    POLICY_OPTIONS,
    RESULTS_FOLDER_OPTION,
    WINDOWS_OPTION,
    command,
    option,
)
from holdback.jobs import experiments, retraining, scoring
from holdback.jobs.study import run_study
from holdback.jobs.training import run_training, write_training_table


@command(
    *INPUT_OPTIONS, MODEL_FOLDER_OPTION, *PERIOD_OPTIONS, WINDOWS_OPTION, *MODEL_OPTIONS
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a refund-risk model, report its holdout metrics and save it with its feature list."""
    run_training(
        spark,
        args.payments,
        args.accounts,
        args.model_folder,
        period=options.period(args),
        windows=options.WINDOW_SETS[args.windows],
        settings=options.model_settings(spark, args),
        export_format=options.export_format_from_args(args),
    )


@command(
    *INPUT_OPTIONS,
    MODEL_FOLDER_OPTION,
    RESULTS_FOLDER_OPTION,
    *POLICY_OPTIONS,
    option(
        "--reasons",
        "also write up to this many features that raise each vendor's risk",
        type=int,
        default=0,
    ),
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Score every vendor with the saved model and write the recommended collateral."""
    scoring.run_scoring(
        spark,
        args.payments,
        args.accounts,
        args.model_folder,
        args.results_folder,
        policy=options.policy_from_args(args),
        export_format=options.export_format_from_args(args),
        reasons=args.reasons,
    )


@command(
    *INPUT_OPTIONS,
    RESULTS_FOLDER_OPTION,
    *PERIOD_OPTIONS,
    *MODEL_OPTIONS,
    *POLICY_OPTIONS,
)
def study(spark: SparkSession, args: Namespace) -> None:
    """Train on the basic features and write risk and collateral for the labelled vendors, in one run."""
    run_study(
        spark,
        args.payments,
        args.accounts,
        args.results_folder,
        period=options.period(args),
        settings=options.model_settings(spark, args),
        policy=options.policy_from_args(args),
        export_format=options.export_format_from_args(args),
    )


@command(*INPUT_OPTIONS, RESULTS_FOLDER_OPTION, *PERIOD_OPTIONS, WINDOWS_OPTION)
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled training table and its feature list, without fitting a model."""
    folder = args.results_folder
    payments = options.payments(spark, args, folder)
    accounts = options.accounts(spark, args, folder)
    write_training_table(
        payments,
        accounts,
        folder,
        options.period(args),
        options.WINDOW_SETS[args.windows],
    )


@command(
    *INPUT_OPTIONS,
    RESULTS_FOLDER_OPTION,
    *PERIOD_OPTIONS,
    option(
        "--depths",
        "tree depths to try",
        type=int,
        nargs="+",
        default=experiments.GRID_DEPTHS,
    ),
    option(
        "--tree-counts",
        "numbers of trees to try",
        type=int,
        nargs="+",
        default=experiments.GRID_TREE_COUNTS,
    ),
    option("--folds", "number of folds", type=int, default=experiments.CV_FOLDS),
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune tree depth and tree count by cross-validation, and save the best values for 'train --settings'."""
    folder = args.results_folder
    payments = options.payments(spark, args, folder)
    accounts = options.accounts(spark, args, folder)
    experiments.tune_hyperparameters(
        payments,
        accounts,
        folder,
        args.depths,
        args.tree_counts,
        args.folds,
        options.period(args),
    )


@command(
    *INPUT_OPTIONS,
    MODEL_FOLDER_OPTION,
    *MODEL_OPTIONS,
    option(
        "--cutoffs",
        "one version is trained at each",
        type=datetime.fromisoformat,
        nargs="+",
        required=True,
    ),
    option(
        "--label-days",
        "days after a cutoff that set its labels",
        type=int,
        default=retraining.LABEL_WINDOW_DAYS,
    ),
    option(
        "--min-gain", "ROC AUC by which a candidate must win", type=float, default=0.0
    ),
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain at each cutoff and promote the candidate only if it outperforms the serving model."""
    folder = args.model_folder
    payments = options.payments(spark, args, folder)
    accounts = options.accounts(spark, args, folder)
    decisions = retraining.retrain_and_promote(
        payments,
        accounts,
        folder,
        args.cutoffs,
        args.label_days,
        args.min_gain,
        options.model_settings(spark, args),
    )
    options.show(decisions)


COMMANDS = (train, recommend, study, build_features, tune, retrain)

"""End-to-end study job: train on the basic features and recommend collateral for the labelled vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdback.config import (
    BASIC_WINDOWS,
    STANDARD_MODEL,
    STANDARD_PERIOD,
    STANDARD_POLICY,
    CollateralPolicy,
    ModelSettings,
    TrainingPeriod,
)
from holdback.jobs.input_report import build_input_report
from holdback.jobs.training import train_and_evaluate
from holdback.operators.payments import time_bounds
from holdback.operators.peers import historical_rate
from holdback.operators.policy import apply_policy
from holdback.operators.reconciliation import TRAINING
from holdback.sources.exports import STANDARD_FORMAT, ExportFormat
from holdback.sources.inputs import Locations, load_run_inputs
from holdback.sources.sinks import collect_report, write_report, write_summary


def run_study(
    spark: SparkSession,
    payments: Locations,
    accounts: Locations,
    results_folder: str,
    period: TrainingPeriod = STANDARD_PERIOD,
    settings: ModelSettings = STANDARD_MODEL,
    policy: CollateralPolicy = STANDARD_POLICY,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Write risk and collateral for both train and test rows to ``<results_folder>/summary``.

    The model uses no trailing-window features and is not saved. The report contains the ledger's time range and
    the test set metrics. An unparseable timestamp fails the job.
    """
    inputs = load_run_inputs(
        spark,
        payments,
        accounts,
        results_folder,
        strict=True,
        export_format=export_format,
    )
    input_report = build_input_report(inputs, TRAINING, period.cutoff)
    run = train_and_evaluate(
        inputs.payments, inputs.accounts, period, BASIC_WINDOWS, settings
    )

    scores_with_rates = historical_rate(
        run.scores, run.contract.vocabulary, policy.min_transactions
    )
    recommendations = apply_policy(scores_with_rates, policy)
    write_summary(recommendations, results_folder)
    time_range = collect_report(
        {"time_bounds": time_bounds(inputs.payments, period.cutoff)}
    )
    write_report(spark, input_report | time_range | run.report, results_folder)
    return recommendations

"""Train, evaluate and save a refund-risk model from payments and accounts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdback.columns import LABEL
from holdback.config import (
    STANDARD_MODEL,
    STANDARD_PERIOD,
    STANDARD_WINDOWS,
    FeatureWindows,
    ModelSettings,
    TrainingPeriod,
)
from holdback.jobs.input_report import build_input_report
from holdback.operators import metrics, ranking
from holdback.operators.contract import FeatureContract
from holdback.operators.feature_tables import training_table
from holdback.operators.model import RiskModel, fit_risk_model
from holdback.operators.reconciliation import TRAINING
from holdback.operators.sampling import TEST, TRAIN, filter_split, stratified_split
from holdback.sources.exports import STANDARD_FORMAT, ExportFormat
from holdback.sources.inputs import Locations, load_run_inputs
from holdback.sources.model_store import ModelStore
from holdback.sources.scratch import materialize
from holdback.sources.sinks import Report, collect_report, write_report, write_table


class HoldoutFit(NamedTuple):
    """A fitted model and its labelled dataset; ``split_name`` identifies the holdout rows."""

    model: RiskModel
    contract: FeatureContract
    rows: DataFrame


class TrainingRun(NamedTuple):
    """A fitted model, the risk score and predicted class of every labelled row, and the test set metrics."""

    model: RiskModel
    contract: FeatureContract
    scores: DataFrame
    report: Report


def write_training_table(
    payments: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
) -> tuple[DataFrame, FeatureContract]:
    """Write the labelled, encoded table to ``<output_dir>/table``, and save its feature contract alongside it."""
    contract = FeatureContract.fit(accounts, windows)
    labelled_df = training_table(payments, accounts, contract, period)
    written_df = write_table(
        labelled_df.select(*contract.columns, LABEL), output_dir, "table"
    )
    contract.save(payments.sparkSession, output_dir)
    return written_df, contract


def fit_with_holdout(
    payments: DataFrame,
    accounts: DataFrame,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
    settings: ModelSettings = STANDARD_MODEL,
) -> HoldoutFit:
    """Build and split the training table, then fit on the train split. The model is not refitted on the full dataset."""
    contract = FeatureContract.fit(accounts, windows)
    labelled_df = training_table(payments, accounts, contract, period)
    split_df = stratified_split(labelled_df, settings.test_size, settings.seed)
    return HoldoutFit(
        fit_risk_model(filter_split(split_df, TRAIN), contract.inputs, settings),
        contract,
        split_df,
    )


def evaluate(labelled_scores: DataFrame) -> Report:
    """Compute the confusion matrix, classification report, AUC metrics and threshold sweep from materialized scores."""
    return collect_report(
        {
            "confusion_matrix": metrics.confusion_matrix(labelled_scores),
            "classification_report": metrics.classification_report(labelled_scores),
            "areas": ranking.compute_auc_metrics(
                ranking.build_score_curve(labelled_scores)
            ),
            "threshold_sweep": metrics.threshold_sweep(labelled_scores),
        }
    )


def train_and_evaluate(
    payments: DataFrame,
    accounts: DataFrame,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
    settings: ModelSettings = STANDARD_MODEL,
) -> TrainingRun:
    """Fit a model, score all labelled rows and evaluate on the test split."""
    model, contract, split_df = fit_with_holdout(
        payments, accounts, period, windows, settings
    )
    scores = materialize(metrics.predict_class(model.predict(split_df)))
    return TrainingRun(model, contract, scores, evaluate(filter_split(scores, TEST)))


def run_training(
    spark: SparkSession,
    payments: Locations,
    accounts: Locations,
    model_folder: str,
    period: TrainingPeriod = STANDARD_PERIOD,
    windows: FeatureWindows = STANDARD_WINDOWS,
    settings: ModelSettings = STANDARD_MODEL,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> TrainingRun:
    """Train from CSV exports or tables, save the model with its feature contract and report, and register it for serving.

    Input parsing is permissive: rejected records are quarantined in ``<model_folder>/inputs``, and payments without
    a parseable timestamp are dropped. The report includes both counts.
    """
    inputs = load_run_inputs(
        spark, payments, accounts, model_folder, export_format=export_format
    )
    input_report = build_input_report(inputs, TRAINING, period.cutoff)
    run = train_and_evaluate(
        inputs.payments, inputs.accounts, period, windows, settings
    )
    store = ModelStore(spark, model_folder)
    version = store.write(run.model, run.contract)
    write_report(spark, input_report | run.report, store.folder_of(version))
    store.register(version, cutoff=period.cutoff, reference_date=period.reference_date)
    return run

"""Queries for refund-risk model data preparation, training, evaluation and scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from holdback.columns import (
    ACCOUNT_NUMERIC_COLUMNS,
    COLLATERAL_PCT,
    HISTORICAL_RATE,
    LABEL,
    RISK,
    SPLIT,
    VENDOR_ID,
    CLASS_WEIGHT,
)
from holdback.config import BASIC_WINDOWS
from holdback.jobs import experiments, retraining, scoring, training
from holdback.jobs.study import run_study
from holdback.operators import drift, explain, feature_tables, model, sampling
from holdback.operators.contract import FeatureContract
from holdback.operators.features import get_payment_feature_names
from holdback.plans.collateral import RECOMMENDATION_COLUMNS
from holdback.sources.model_store import ModelStore, SavedModel
from holdback.sources.scratch import create_scratch_folder
from holdback.sources.tables import read_table, read_tables, table_path

NUMERIC_FEATURES = (*get_payment_feature_names(), *ACCOUNT_NUMERIC_COLUMNS)
TRAINING_COLUMNS = (VENDOR_ID, LABEL, SPLIT, RISK, "predicted_class")
RETRAINING_CUTOFFS = (datetime(2023, 1, 1), datetime(2023, 7, 1), datetime(2024, 1, 1))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled vendors to an exact stratified 80/20 train/test split and add class weights."""
    labelled_df = feature_tables.build_labelled_features(
        read_table(spark, data_dir, "payments"), windows=BASIC_WINDOWS
    )
    return sampling.with_class_weights(
        sampling.stratified_split(labelled_df.select(VENDOR_ID, LABEL))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and training row count for each class."""
    train_df = sampling.filter_split(stratified_split(spark, data_dir), sampling.TRAIN)
    return train_df.groupBy(LABEL, CLASS_WEIGHT).agg(count("*").alias("train_rows"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor ID, assembled feature array and label for each row of the training table."""
    payments_df, accounts_df = _read_training_inputs(spark, data_dir)
    contract = FeatureContract.fit(accounts_df)
    training_df = feature_tables.training_table(payments_df, accounts_df, contract)
    return training_df.select(
        VENDOR_ID, model.assemble_features(contract.inputs).alias("features"), LABEL
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and label correlation for each numeric training feature."""
    return drift.feature_profile(
        feature_tables.training_rows(*_read_training_inputs(spark, data_dir)),
        NUMERIC_FEATURES,
    )


def train_serve_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training and scoring data for each numeric feature."""
    return drift.compute_train_serve_drift(
        feature_tables.training_rows(*_read_training_inputs(spark, data_dir)),
        feature_tables.scoring_rows(*_read_scoring_inputs(spark, data_dir)),
        NUMERIC_FEATURES,
    )


def fit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return one row per tree node, with each split's feature and threshold."""
    return explain.tree_nodes(spark, _fit_with_holdout(spark, data_dir).model)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job, saving the model and its report, and return a risk score for each labelled row."""
    input_paths = table_path(data_dir, "payments"), table_path(
        data_dir, "vendor_accounts"
    )
    return training.run_training(
        spark, *input_paths, create_scratch_folder(spark, "model")
    ).scores.select(*TRAINING_COLUMNS)


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training table and predict refund risk for each current vendor."""
    fit_result = _fit_with_holdout(spark, data_dir)
    scoring_df = feature_tables.scoring_table(
        *_read_scoring_inputs(spark, data_dir), fit_result.contract
    )
    return fit_result.model.predict(scoring_df).select(VENDOR_ID, "refund_rate", RISK)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's risk score before and after a model save/load round trip."""
    fit_result = _fit_with_holdout(spark, data_dir)
    store = ModelStore(spark, create_scratch_folder(spark, "model"))
    store.save(fit_result.model, fit_result.contract)
    fitted_scores_df = fit_result.model.predict(fit_result.rows).withColumnRenamed(
        RISK, "fitted_risk"
    )
    return (
        store.load()
        .model.predict(fitted_scores_df)
        .select(VENDOR_ID, "fitted_risk", col(RISK).alias("reloaded_risk"))
    )


def score_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then run the scoring job to get each vendor's risk score and collateral."""
    input_paths = table_path(data_dir, "payments"), table_path(
        data_dir, "fresh_accounts"
    )
    folders = create_trained_model_folder(spark, data_dir), create_scratch_folder(
        spark, "results"
    )
    return scoring.run_scoring(spark, *input_paths, *folders).select(
        *RECOMMENDATION_COLUMNS
    )


def basic_collateral_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the basic features and return the risk score and collateral for each labelled row."""
    input_paths = table_path(data_dir, "payments"), table_path(
        data_dir, "vendor_accounts"
    )
    results_df = run_study(spark, *input_paths, create_scratch_folder(spark, "study"))
    return results_df.select(
        VENDOR_ID,
        LABEL,
        "num_transactions",
        "refund_rate",
        HISTORICAL_RATE,
        SPLIT,
        RISK,
        COLLATERAL_PCT,
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled vendors with a small logistic regression model, the baseline for the boosted trees."""
    return experiments.run_logistic_baseline(
        read_table(spark, data_dir, "payments"),
        create_scratch_folder(spark, "baseline"),
    )


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold risk scores for a grid of two depths and two tree counts, flagging the best combination."""
    return experiments.tune_hyperparameters(
        *_read_training_inputs(spark, data_dir), create_scratch_folder(spark, "tuning")
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk at the cutoff using a model trained as of one year earlier."""
    payments_df = read_table(spark, data_dir, "payments")
    return experiments.run_out_of_time_validation(
        payments_df, create_scratch_folder(spark, "validation")
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collateral held and uncovered refunds after the cutoff for the model-based policy and flat rates."""
    return experiments.backtest_model(*_read_training_inputs(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk scores from models trained on the account, basic and full feature sets, using the same split."""
    output_folder = create_scratch_folder(spark, "feature-sets")
    return experiments.compare_feature_sets(
        *_read_training_inputs(spark, data_dir), output_folder
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test PR AUC after each boosting iteration to show where performance plateaus."""
    return experiments.compute_boosting_curve(_fit_with_holdout(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the fitted model."""
    fit_result = _fit_with_holdout(spark, data_dir)
    return explain.feature_importance(spark, fit_result.model, fit_result.contract)


def risk_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored vendor's collateral and the top three features that increase its risk."""
    fit_result = _fit_with_holdout(spark, data_dir)
    saved_model = SavedModel(fit_result.model, fit_result.contract)
    recommendations_df = scoring.score_and_recommend(
        *_read_scoring_inputs(spark, data_dir), saved_model, reasons=3
    )
    return scoring.explain_recommendations(recommendations_df, saved_model)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every six months from 2023 to the cutoff and report which model versions were promoted."""
    model_folder = create_scratch_folder(spark, "model")
    return retraining.retrain_and_promote(
        *_read_training_inputs(spark, data_dir), model_folder, RETRAINING_CUTOFFS
    )


def create_trained_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Fit a model on the training table, save it as the serving model in a new folder and return the path."""
    fit_result = _fit_with_holdout(spark, data_dir)
    model_folder = create_scratch_folder(spark, "model")
    ModelStore(spark, model_folder).save(fit_result.model, fit_result.contract)
    return model_folder


def _read_training_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "payments", "vendor_accounts")


def _read_scoring_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "payments", "fresh_accounts")


def _fit_with_holdout(spark: SparkSession, data_dir: str) -> training.HoldoutFit:
    return training.fit_with_holdout(*_read_training_inputs(spark, data_dir))

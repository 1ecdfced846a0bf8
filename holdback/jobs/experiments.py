"""Experiments for model validation, backtesting and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, first, lit, log1p

from holdback.columns import ACCOUNT_NUMERIC_COLUMNS, LABEL, RISK, SPLIT, VENDOR_ID
from holdback.config import (
    BASIC_WINDOWS,
    DEFAULT_CUTOFF,
    STANDARD_MODEL,
    STANDARD_PERIOD,
    STANDARD_POLICY,
    TRUE_WINDOWS,
    CollateralPolicy,
    ModelSettings,
    TrainingPeriod,
)
from holdback.functions.numbers import sigmoid
from holdback.jobs.training import HoldoutFit, evaluate
from holdback.operators import exposure, ranking
from holdback.operators.accounts import join_accounts
from holdback.operators.activity import to_payment_activity
from holdback.operators.contract import FeatureContract
from holdback.operators.explain import staged_risks
from holdback.operators.feature_tables import build_labelled_features, training_table
from holdback.operators.features import get_payment_feature_names, build_vendor_features
from holdback.operators.logistic import fit_logistic, with_log_odds
from holdback.operators.model import RiskModel, fit_concurrently, fit_risk_model
from holdback.operators.payments import split_at_cutoff, union_batches
from holdback.operators.policy import recommend_collateral, get_vendor_collateral
from holdback.operators.sampling import (
    TEST,
    TRAIN,
    fold_number,
    filter_split,
    stratified_split,
)
from holdback.sources.files import HadoopFolder
from holdback.sources.scratch import materialize
from holdback.sources.sinks import collect_report, write_report, write_table

BASELINE_FEATURES = (
    "num_transactions",
    "num_refunds",
    "num_disputes",
    "active_days",
    "days_since_last_txn",
)
BEST_SETTINGS_FILE = "model_settings.json"
GRID_DEPTHS = (3, 5)
GRID_TREE_COUNTS = (20, 100)
CV_FOLDS = 3
BACKTEST_TRAIN_CUTOFF = datetime(2023, 1, 1)
FLAT_PERCENTS = range(5, 55, 5)


def run_logistic_baseline(
    payments: DataFrame, output_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a ridge logistic regression on five log1p-transformed counts, save its coefficients and score all vendors."""
    labelled_df = build_labelled_features(
        payments, TrainingPeriod.as_of(cutoff), BASIC_WINDOWS
    )
    feature_cols = [log1p(name).alias(name) for name in BASELINE_FEATURES]
    outcome_cols = [col(LABEL).alias("positives"), (1 - col(LABEL)).alias("negatives")]
    train_df = materialize(
        labelled_df.select(VENDOR_ID, LABEL, *feature_cols, *outcome_cols)
    )
    coefficients = fit_logistic(train_df, BASELINE_FEATURES)
    write_table(coefficients, output_dir, "coefficients")
    return with_log_odds(train_df, coefficients).select(
        VENDOR_ID, LABEL, sigmoid(col("log_odds")).alias("baseline_risk")
    )


def tune_hyperparameters(
    payments: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    depths: Sequence[int] = GRID_DEPTHS,
    tree_counts: Sequence[int] = GRID_TREE_COUNTS,
    num_folds: int = CV_FOLDS,
    period: TrainingPeriod = STANDARD_PERIOD,
    settings: ModelSettings = STANDARD_MODEL,
) -> DataFrame:
    """Run a cross-validated grid search over depth and tree count, and return the out-of-fold risk scores.

    The combination with the highest ROC AUC is flagged and saved. A smaller ensemble is a prefix of a larger one,
    so only one model is fitted per depth and fold.
    """
    spark = payments.sparkSession
    contract = FeatureContract.fit(accounts)
    labelled_df = training_table(payments, accounts, contract, period)
    folds_df = materialize(
        labelled_df.withColumn("fold_no", fold_number(num_folds, settings.seed))
    )

    def score_out_of_fold(trial: tuple[int, int]) -> DataFrame:
        depth, fold = trial
        trial_settings = replace(settings, depth=depth, trees=max(tree_counts))
        model = fit_risk_model(
            folds_df.filter(col("fold_no") != fold), contract.inputs, trial_settings
        )
        scored_df = staged_risks(
            folds_df.filter(col("fold_no") == fold), model, tree_counts
        )
        return scored_df.select(
            lit(depth).alias("max_depth"),
            "tree_count",
            VENDOR_ID,
            LABEL,
            "fold_no",
            RISK,
        )

    trials = product(depths, range(1, num_folds + 1))
    train_row_count = folds_df.count() * (num_folds - 1) // num_folds
    scores = materialize(
        union_batches(
            *fit_concurrently(spark, score_out_of_fold, trials, train_row_count)
        )
    )
    param_cols = ["max_depth", "tree_count"]
    report = collect_report(
        {
            "by_setting": ranking.roc_auc(scores, param_cols).orderBy(*param_cols),
            "by_fold": ranking.roc_auc(scores, [*param_cols, "fold_no"]).orderBy(
                *param_cols, "fold_no"
            ),
        }
    )
    best_result = min(
        report["by_setting"],
        key=lambda row: (-row["roc_auc"], row["tree_count"], row["max_depth"]),
    )
    best_settings = replace(
        settings, depth=best_result["max_depth"], trees=best_result["tree_count"]
    )
    write_report(spark, report, output_dir)
    HadoopFolder(spark, output_dir).write_json(
        BEST_SETTINGS_FILE, asdict(best_settings)
    )
    return scores.withColumn(
        "is_best",
        (col("max_depth") == best_settings.depth)
        & (col("tree_count") == best_settings.trees),
    )


def run_out_of_time_validation(
    payments: DataFrame,
    output_dir: str,
    train_cutoff: datetime = BACKTEST_TRAIN_CUTOFF,
    test_cutoff: datetime = DEFAULT_CUTOFF,
    settings: ModelSettings = STANDARD_MODEL,
) -> DataFrame:
    """Train on the data available at ``test_cutoff``, then score and evaluate the following period."""
    model = _fit_point_in_time_model(payments, train_cutoff, test_cutoff, settings)
    test_df = build_labelled_features(
        payments, TrainingPeriod.as_of(test_cutoff), TRUE_WINDOWS
    )
    scores = materialize(model.predict(test_df).select(VENDOR_ID, LABEL, RISK))
    write_report(payments.sparkSession, evaluate(scores), output_dir)
    return scores


def backtest_model(
    payments: DataFrame,
    accounts: DataFrame,
    train_cutoff: datetime = BACKTEST_TRAIN_CUTOFF,
    test_cutoff: datetime = DEFAULT_CUTOFF,
    settings: ModelSettings = STANDARD_MODEL,
    policy: CollateralPolicy = STANDARD_POLICY,
    flat_percents: Sequence[int] = FLAT_PERCENTS,
) -> DataFrame:
    """Backtest the model and policy as of ``test_cutoff`` against flat-rate holdback baselines.

    The model adds value if its shortfall is lower than that of the flat rate holding the same total collateral.
    """
    model = _fit_point_in_time_model(payments, train_cutoff, test_cutoff, settings)
    history_df, future_df = split_at_cutoff(payments, test_cutoff)
    scored_df = model.predict(
        build_vendor_features(
            to_payment_activity(history_df, VENDOR_ID), test_cutoff, TRUE_WINDOWS
        )
    )
    vendor_accounts = join_accounts(
        scored_df.select(VENDOR_ID, "num_transactions", "refund_rate", RISK), accounts
    )
    collateral = get_vendor_collateral(
        recommend_collateral(vendor_accounts, policy=policy)
    )
    strategies = exposure.add_flat_baselines(collateral, "model", flat_percents)
    return exposure.backtest_collateral(strategies, future_df, "strategy")


def compare_feature_sets(
    payments: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    period: TrainingPeriod = STANDARD_PERIOD,
    settings: ModelSettings = STANDARD_MODEL,
) -> DataFrame:
    """Return risk scores for the 'account', 'basic' and 'full' feature sets, using the same train/test split."""
    spark = payments.sparkSession
    contract = FeatureContract.fit(accounts)
    split_df = stratified_split(
        training_table(payments, accounts, contract, period),
        settings.test_size,
        settings.seed,
    )
    feature_sets = {
        "account": [*ACCOUNT_NUMERIC_COLUMNS, *contract.indicator_columns],
        "basic": replace(contract, windows=BASIC_WINDOWS).inputs,
        "full": contract.inputs,
    }

    def fit_and_score(name: str) -> DataFrame:
        model = fit_risk_model(
            filter_split(split_df, TRAIN), feature_sets[name], settings
        )
        return model.predict(split_df).select(
            lit(name).alias("feature_set"), VENDOR_ID, LABEL, SPLIT, RISK
        )

    scores = materialize(
        union_batches(
            *fit_concurrently(
                spark,
                fit_and_score,
                feature_sets,
                filter_split(split_df, TRAIN).count(),
            )
        )
    )
    group_cols = ["feature_set"]
    auc_df = ranking.compute_auc_metrics(
        ranking.build_score_curve(filter_split(scores, TEST), group_cols), group_cols
    )
    write_report(
        spark, collect_report({"test_areas": auc_df.orderBy(*group_cols)}), output_dir
    )
    return scores


def compute_boosting_curve(fit: HoldoutFit) -> DataFrame:
    """Return train and test PR AUC after each boosting iteration; ``is_best`` flags the highest test PR AUC."""
    tree_counts = range(1, fit.model.trees.getNumTrees + 1)
    staged_scores = staged_risks(fit.rows, fit.model, tree_counts)
    auc_df = ranking.pr_auc(
        staged_scores,
        ["tree_count", SPLIT],
        case_count=fit.rows.count() * len(tree_counts),
    )
    pivoted = auc_df.groupBy("tree_count").pivot(SPLIT, [TRAIN, TEST])
    curve = pivoted.agg(
        first("case_count").alias("rows"), first("pr_auc").alias("pr_auc")
    )
    curve = materialize(
        curve.select(
            "tree_count", "train_rows", "test_rows", "train_pr_auc", "test_pr_auc"
        )
    )
    best_row = curve.orderBy(desc("test_pr_auc"), "tree_count").first()
    return curve.withColumn("is_best", col("tree_count") == best_row.tree_count)


def _fit_point_in_time_model(
    payments: DataFrame, cutoff: datetime, as_of: datetime, settings: ModelSettings
) -> RiskModel:
    """Fit a model on the data available at ``as_of``. Account features are undated, so they are excluded to avoid leakage."""
    train_df = build_labelled_features(
        payments, TrainingPeriod.as_of(cutoff, as_of), TRUE_WINDOWS
    )
    return fit_risk_model(
        materialize(train_df), get_payment_feature_names(TRUE_WINDOWS), settings
    )

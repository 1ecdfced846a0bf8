"""End-to-end tests for the batch jobs, mostly through the CLI. Models use few trees to keep the tests fast."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from holdback.config import (
    BASIC_WINDOWS,
    CollateralPolicy,
    ModelSettings,
    TrainingPeriod,
)
from holdback.jobs import experiments, study, training
from holdback.operators.feature_tables import build_labelled_features
from holdback.operators.payments import filter_before
from holdback.operators.ranking import pr_auc, roc_auc
from holdback.plans import collateral, collateral_sql, features_sql
from holdback.sources.tables import read_tables, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    index_by_key,
    data_dir,
    read_csv_output,
    run,
)

SMALL_MODEL_SETTINGS = ModelSettings(trees=3, depth=2)
RISK_COL = "predicted_refund_risk"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return read_tables(spark, folder, "payments", "vendor_accounts")


@pytest.fixture(scope="module")
def exports(folder, tmp_path_factory):
    """Export each table with pandas as a single CSV file with upper-case headers."""
    export_dir = tmp_path_factory.mktemp("exports")
    for name in ("payments", "vendor_accounts", "fresh_accounts"):
        pd.read_parquet(table_path(folder, name)).rename(columns=str.upper).to_csv(
            export_dir / f"{name}.csv", index=False
        )
    return export_dir


@pytest.fixture(scope="module")
def model_folder(spark, exports, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    input_args = [
        "--payments",
        exports / "payments.csv",
        "--accounts",
        exports / "vendor_accounts.csv",
    ]
    assert (
        run(
            "train",
            *input_args,
            "--model-folder",
            model_dir,
            "--trees",
            3,
            "--depth",
            3,
        )
        == 0
    )
    return model_dir


def assert_follows_policy(rows):
    for row in rows:
        risk_weight = row[RISK_COL] - 0.1
        expected = (
            0.1
            if row[RISK_COL] < 0.4
            else min(
                max(
                    risk_weight * row[RISK_COL]
                    + (1 - risk_weight) * row.historical_rate,
                    0.05,
                ),
                0.5,
            )
        )
        assert abs(row.recommended_collateral_pct - expected) <= 0.025 + 1e-9


def test_recommend_reports_and_logs_excluded_records(
    spark, model_folder, tmp_path, caplog
):
    # The first amount is intentionally malformed.
    records = [
        "1,2024-01-01,$80.00",
        "1,,1",
        ",2024-01-01,2",
        "1,2024-01-01,4",
        "1,2024-01-01,4",
        "2,2024-02-02,16",
    ]
    (tmp_path / "payments.csv").write_text(
        "\n".join(["COMPANY_ID,TRANSACTION_ON,PAYMENT_AMOUNT", *records])
    )
    (tmp_path / "accounts.csv").write_text("COMPANY_ID\n1\n2\n3\nNA\n")
    input_args = [
        "--payments",
        tmp_path / "payments.csv",
        "--accounts",
        tmp_path / "accounts.csv",
    ]
    assert (
        run(
            "recommend",
            *input_args,
            "--model-folder",
            model_folder,
            "--results-folder",
            tmp_path,
        )
        == 0
    )
    assert [
        tuple(row.values())[1:6]
        for row in json.loads((tmp_path / "report.json").read_text())["inputs"]
    ] == [
        ("account_csv", "no_vendor", 1, 0, None),
        ("account_csv", "unmatched", 2, 2, None),
        ("account_csv", "used", 1, 1, None),
        ("payment_csv", "at_latest", 1, 1, "16.00"),
        ("payment_csv", "no_vendor", 1, 0, "2.00"),
        ("payment_csv", "rejected", 1, None, None),
        ("payment_csv", "undated", 1, 1, "1.00"),
        ("payment_csv", "used", 2, 1, "8.00"),
    ]
    assert "1 rejected records" in caplog.text and "1 undated records" in caplog.text


def test_scoring_fails_on_malformed_timestamp(
    spark, exports, model_folder, tmp_path, caplog
):
    # The timestamp is intentionally malformed.
    (tmp_path / "late.csv").write_text("COMPANY_ID,TRANSACTION_ON\n1,yesterday\n")
    input_args = [
        "--payments",
        tmp_path / "late.csv",
        "--accounts",
        exports / "fresh_accounts.csv",
    ]
    assert (
        run(
            "recommend",
            *input_args,
            "--model-folder",
            model_folder,
            "--results-folder",
            tmp_path / "out",
        )
        == 1
    )
    assert (
        "unreadable time in late.csv" in caplog.text
        and not (tmp_path / "out/recommendations").exists()
    )
    assert run("validate", tmp_path / "late.csv") == 0
    assert run("validate", tmp_path / "late.csv", "--strict") == 1


def test_study_includes_train_and_test_rows(spark, folder, tmp_path):
    paths = table_path(folder, "payments"), table_path(folder, "vendor_accounts")
    result_df = study.run_study(
        spark, *paths, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    columns = "company_id, num_transactions, refund_rate, refund_flag"
    expected_sql = f"SELECT {columns} FROM ({features_sql.TRAINING_TABLE})"
    assert_matches_sql(result_df.select(columns.split(", ")), expected_sql, folder)

    rows = result_df.collect()
    assert_follows_policy(rows)
    for row in rows:
        same_type_rows = [
            peer
            for peer in rows
            if peer.has_account and peer.company_type == row.company_type
        ]
        peers = (
            [row]
            if row.num_transactions >= 5
            else same_type_rows if row.has_account else rows
        )
        assert row.historical_rate == pytest.approx(
            np.mean([peer.refund_rate for peer in peers])
        )
    assert not [name for name in result_df.columns if name.startswith("last_")]
    assert len(read_csv_output(tmp_path / "summary")) == len(rows)
    assert {"time_bounds", "threshold_sweep"} <= set(
        json.loads((tmp_path / "report.json").read_text())
    )


def test_named_query_writes_parquet_output(spark, folder, tmp_path, capsys):
    assert (
        run("query", "time_bounds", "--data-dir", folder, "--results-folder", tmp_path)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "time_bounds")).count() == 1
    assert run("list") == 0 and "score_and_recommend" in capsys.readouterr().out


def test_logistic_baseline_converges_to_optimum(spark, tables, tmp_path):
    baseline_df = experiments.run_logistic_baseline(tables[0], str(tmp_path))
    features_df = build_labelled_features(
        tables[0], TrainingPeriod.as_of(at("2024-01-01")), BASIC_WINDOWS
    )
    joined_pdf = baseline_df.join(
        features_df.drop("refund_flag"), "company_id"
    ).toPandas()
    intercept, *coefficients = spark.read.parquet(
        str(tmp_path / "coefficients")
    ).first()
    feature_matrix = np.log1p(
        joined_pdf[list(experiments.BASELINE_FEATURES)].to_numpy(float)
    )
    residuals = (joined_pdf.baseline_risk - joined_pdf.refund_flag).to_numpy()
    assert joined_pdf.baseline_risk.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-intercept - feature_matrix @ coefficients))
    )
    assert [
        residuals.sum(),
        *(residuals @ feature_matrix + coefficients),
    ] == pytest.approx([0] * 6, abs=1e-7)


def test_logistic_baseline_is_null_for_single_class(tables, tmp_path):
    baseline_df = experiments.run_logistic_baseline(
        tables[0].where("amount_refunded = 0"), str(tmp_path)
    )
    assert {row.baseline_risk for row in baseline_df.collect()} == {None}


def test_cross_validation_scores_each_row_once_per_param_combination(tables, tmp_path):
    scores_df = experiments.tune_hyperparameters(
        *tables, str(tmp_path), depths=(1, 2), tree_counts=(1, 3)
    )
    param_cols = ["max_depth", "tree_count"]
    auc_rows = roc_auc(scores_df, [*param_cols, "is_best"]).collect()
    assert (
        len(auc_rows) == 4
        and len({(row.positives, row.negatives) for row in auc_rows}) == 1
    )
    best_row = min(
        auc_rows, key=lambda row: (-row.roc_auc, row.tree_count, row.max_depth)
    )
    assert [row for row in auc_rows if row.is_best] == [best_row]
    assert (
        scores_df.select("company_id", "fold_no").distinct().count()
        == scores_df.select("company_id").distinct().count()
    )
    saved_settings = ModelSettings(
        **json.loads((tmp_path / "model_settings.json").read_text())
    )
    assert (saved_settings.depth, saved_settings.trees) == (
        best_row.max_depth,
        best_row.tree_count,
    )
    assert len(json.loads((tmp_path / "report.json").read_text())["by_fold"]) == 12


def test_post_cutoff_amounts_do_not_leak_into_out_of_time_predictions(tables, tmp_path):
    is_post_cutoff = col("transaction_on") >= lit("2024-01-01").cast("timestamp_ntz")
    altered_cols = {
        name: when(is_post_cutoff, 7).otherwise(col(name))
        for name in ("payment_amount", "amount_refunded")
    }
    original_df, altered_df = (
        experiments.run_out_of_time_validation(
            payments_df, str(tmp_path), settings=SMALL_MODEL_SETTINGS
        ).select("company_id", RISK_COL)
        for payments_df in (tables[0], tables[0].withColumns(altered_cols))
    )
    assert_same_rows(original_df, altered_df)


def test_backtest_compares_model_with_flat_holdbacks(folder, tables):
    def run_backtest(policy):
        backtest_df = experiments.backtest_model(
            *tables,
            settings=SMALL_MODEL_SETTINGS,
            policy=policy,
            flat_percents=[10, 20, 50],
        )
        return {
            name: row[1:] for name, row in index_by_key(backtest_df, "strategy").items()
        }

    payments_pdf = pd.read_parquet(table_path(folder, "payments"))
    pre_cutoff_vendors = payments_pdf.company_id[
        payments_pdf.transaction_on < "2024-01-01"
    ].dropna()
    post_cutoff_pdf = payments_pdf[
        (payments_pdf.transaction_on >= "2024-01-01")
        & payments_pdf.company_id.isin(pre_cutoff_vendors)
    ]
    totals_pdf = (
        post_cutoff_pdf.set_index("company_id")[["payment_amount", "amount_refunded"]]
        .astype(float)
        .groupby(level=0)
        .sum()
    )
    paid, refunded = totals_pdf.clip(lower=0).to_numpy().T
    shortfall = (refunded - paid * 0.2).clip(0)
    expected = (
        len(paid),
        paid.sum(),
        refunded.sum(),
        paid.sum() * 0.2,
        (shortfall > 1e-6).sum(),
        shortfall.sum(),
    )

    strategies = run_backtest(CollateralPolicy())
    assert tuple(map(float, strategies["flat 20%"])) == pytest.approx(expected)
    assert strategies["flat 10%"] < strategies["model"] < strategies["flat 50%"]
    assert (
        run_backtest(CollateralPolicy(threshold=0.999))["model"]
        == strategies["flat 20%"]
    )


def test_calibration_preserves_score_order_and_follows_policy(spark, folder):
    result_df = collateral.calibrated_collateral(spark, folder)
    columns = f"company_id, historical_rate, {RISK_COL}, recommended_collateral_pct"
    expected_sql = f"SELECT {columns} FROM ({collateral_sql.RECOMMEND_COLLATERAL}) WHERE {RISK_COL} IS NOT NULL"
    assert_matches_sql(
        result_df.where("method = 'raw'").select(columns.split(", ")),
        expected_sql,
        folder,
    )

    rows = result_df.orderBy("score").collect()
    assert_follows_policy(rows)
    for method in ("sigmoid", "isotonic"):
        risks = [row[RISK_COL] for row in rows if row.method == method]
        assert (
            len(risks) * 3 == len(rows)
            and risks == sorted(risks)
            and 0 <= risks[0] < risks[-1] <= 1
        )


def test_feature_sets_use_same_train_test_split(tables, tmp_path):
    rows = experiments.compare_feature_sets(
        *tables, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    ).collect()
    account_split, basic_split, full_split = (
        Counter(
            (row.company_id, row.split_name) for row in rows if row.feature_set == name
        )
        for name in ("account", "basic", "full")
    )
    assert account_split == basic_split == full_split and sum(
        full_split.values()
    ) * 3 == len(rows)
    assert len(json.loads((tmp_path / "report.json").read_text())["test_areas"]) == 3


def test_boosting_curve_final_point_matches_full_model(tables):
    fit = training.fit_with_holdout(*tables, settings=SMALL_MODEL_SETTINGS)
    curve = index_by_key(experiments.compute_boosting_curve(fit), "tree_count")
    auc_by_split = index_by_key(
        pr_auc(fit.model.predict(fit.rows), ["split_name"]), "split_name"
    )
    assert set(curve) == {1, 2, 3}
    expected = (
        auc_by_split["train"].case_count,
        auc_by_split["test"].case_count,
        auc_by_split["train"].pr_auc,
        auc_by_split["test"].pr_auc,
    )
    assert curve[3][1:5] == pytest.approx(expected)
    best_row = min(curve.values(), key=lambda row: (-row.test_pr_auc, row.tree_count))
    assert [row for row in curve.values() if row.is_best] == [best_row]

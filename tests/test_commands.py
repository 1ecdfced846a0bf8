"""End-to-end CLI tests that chain commands as an operator would, feeding each output into the next command."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from holdback.cli import COMMANDS
from holdback.operators.contract import FeatureContract
from holdback.plans import evaluation_sql, features_sql, streams_sql, timelines_sql
from holdback.sources.stored_table import StoredTable
from holdback.sources.tables import SCHEMAS, table_path
from tests.support import (
    assert_same_rows,
    index_by_key,
    data_dir,
    read_csv_output,
    run,
    run_sql,
)

RISK_COL = "predicted_refund_risk"
COLLATERAL_COL = "recommended_collateral_pct"


@pytest.fixture(scope="module")
def folder(spark):
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def paths(folder):
    return {name: table_path(folder, name) for name in SCHEMAS}


@pytest.fixture(scope="module")
def inputs(paths):
    return ["--payments", paths["payments"], "--accounts", paths["vendor_accounts"]]


@pytest.fixture(scope="module")
def landed(paths, tmp_path_factory):
    """Copy the payment and score files into landing directories and return the CLI arguments for each stream."""
    stream_args = {}
    for option, name in (
        ("--payment-stream", "payments"),
        ("--score-stream", "score_feed"),
    ):
        stream_args[name] = [option, tmp_path_factory.mktemp(name)]
        shutil.copy(paths[name], stream_args[name][1])
    return stream_args


def assert_selected_columns_match_sql(df, sql, folder):
    columns, expected = run_sql(sql, folder)
    assert_same_rows(df.select(columns), expected)


def stored(spark, path):
    return StoredTable(spark, str(path)).read()


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command.name, "--help")
    assert command.run.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in readme
    ] == []


def test_missing_input_fails_without_traceback(paths, tmp_path, caplog):
    missing_input_args = [
        "--payments",
        tmp_path / "nowhere",
        "--accounts",
        paths["vendor_accounts"],
    ]
    assert run("train", *missing_input_args, "--model-folder", tmp_path) == 1
    assert "nowhere" in caplog.text


def test_build_features_writes_training_table_and_feature_contract(
    spark, folder, inputs, tmp_path
):
    assert (
        run(
            "build-features",
            *inputs,
            "--results-folder",
            tmp_path,
            "--windows",
            "basic",
        )
        == 0
    )
    training_df = spark.read.parquet(str(tmp_path / "table"))
    assert training_df.columns == [
        *FeatureContract.load(spark, str(tmp_path)).columns,
        "refund_flag",
    ]
    expected_sql = f"SELECT * EXCLUDE (type_indicator, segment_indicator) FROM ({features_sql.BASIC_TRAINING_TABLE})"
    assert_selected_columns_match_sql(training_df, expected_sql, folder)


def test_evaluate_reports_metrics_per_model(folder, paths, tmp_path):
    input_args = ["--scores", paths["trial_scores"], "--payments", paths["payments"]]
    assert run("evaluate", *input_args, "--results-folder", tmp_path) == 0
    report = json.loads((tmp_path / "report.json").read_text())
    for section, sql in (
        ("areas", evaluation_sql.ROC_AUC),
        ("confusion_matrix", evaluation_sql.CONFUSION_MATRIX),
    ):
        columns, expected = run_sql(sql, folder)
        assert_same_rows(
            [[row[name] for name in columns] for row in report[section]], expected
        )


def test_saved_calibration_is_applied_before_policy(
    spark, paths, inputs, tmp_path, caplog
):
    policy_args = [
        "apply-policy",
        "--scores",
        paths["score_feed"],
        *inputs,
        "--results-folder",
        tmp_path,
    ]

    def get_risk_scores(*extra_args):
        assert run(*policy_args, *extra_args) == 0
        rows = sorted(
            read_csv_output(tmp_path / "summary"), key=lambda row: row["company_id"]
        )
        return np.array([float(row[RISK_COL]) for row in rows if row[RISK_COL]])

    input_args = ["--scores", paths["trial_scores"], "--payments", paths["payments"]]
    assert run("calibrate", *input_args, "--results-folder", tmp_path) == 0
    sigmoid_fit = (
        spark.read.parquet(str(tmp_path / "sigmoid"))
        .orderBy("slope", ascending=False)
        .first()
    )
    raw_scores = get_risk_scores()
    calibration_args = ["--calibration", tmp_path, "--scorer", sigmoid_fit.model_name]
    assert get_risk_scores(*calibration_args) == pytest.approx(
        1 / (1 + np.exp(-sigmoid_fit.intercept - sigmoid_fit.slope * raw_scores))
    )

    isotonic_steps = (
        spark.read.parquet(str(tmp_path / "isotonic")).orderBy(RISK_COL).toPandas()
    )
    isotonic_steps = isotonic_steps[isotonic_steps.model_name == sigmoid_fit.model_name]
    step_indices = (
        np.searchsorted(isotonic_steps[RISK_COL], raw_scores, "right") - 1
    ).clip(0)
    assert get_risk_scores(*calibration_args, "--method", "isotonic") == pytest.approx(
        isotonic_steps.calibrated_risk.to_numpy()[step_indices]
    )

    assert run(*policy_args, "--calibration", tmp_path, "--scorer", "nobody") == 1
    assert "no sigmoid map for the scorer 'nobody'" in caplog.text


def test_append_payments_is_idempotent_and_feeds_downstream_jobs(
    spark, paths, tmp_path
):
    extra_csv, combined_dir, features_dir = (
        tmp_path / name for name in ("extra.csv", "combined", "features")
    )
    extra_csv.write_text(
        "COMPANY_ID,FF_ID,TRANSACTION_ON,PAYMENT_AMOUNT\n-1,1,2024-05-05,7\n"
    )
    for _ in range(2):
        assert (
            run(
                "append-payments",
                extra_csv,
                "--ledger",
                paths["payments"],
                "--table-folder",
                combined_dir,
            )
            == 0
        )
        assert (
            run(
                "update-features",
                "--payments",
                combined_dir,
                "--table-folder",
                features_dir,
                "--name",
                "all",
            )
            == 0
        )
    assert (
        stored(spark, combined_dir).count()
        == spark.read.parquet(paths["payments"]).count() + 1
    )
    vendor_row = index_by_key(stored(spark, features_dir))[-1]
    assert (
        vendor_row.num_transactions,
        vendor_row.avg_payment,
        vendor_row.refund_rate,
    ) == (1, 7, 0)


def test_append_payments_deduplicates_files_by_full_path(spark, tmp_path):
    file_names = [
        "inbox/part-1.csv",
        "inbox/part-2.csv",
        "jan/payments.csv",
        "feb/payments.csv",
    ]
    for vendor_id, name in enumerate(file_names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            f"COMPANY_ID,TRANSACTION_ON\n{vendor_id},2024-05-05\n"
        )
    for batch in (file_names[::2], file_names[1::2], file_names):
        assert (
            run(
                "append-payments",
                *(tmp_path / name for name in batch),
                "--table-folder",
                tmp_path / "all",
            )
            == 0
        )
    assert sorted(index_by_key(stored(spark, tmp_path / "all"))) == [0, 1, 2, 3]


def test_merges_account_snapshots(spark, paths, tmp_path, capsys):
    for name in ("vendor_accounts", "fresh_accounts"):
        assert (
            run(
                "merge-accounts",
                "--accounts",
                paths[name],
                "--table-folder",
                tmp_path,
                "--name",
                name,
            )
            == 0
        )
    current_df = stored(spark, tmp_path / "accounts").where("change_kind <> 'absent'")
    assert (
        current_df.count()
        == spark.read.parquet(paths["fresh_accounts"])
        .where("company_id IS NOT NULL")
        .count()
    )
    assert "updated" in capsys.readouterr().out


def test_backfills_single_month(spark, folder, paths, tmp_path):
    assert (
        run(
            "backfill",
            "--ledger",
            paths["payments"],
            "--table-folder",
            tmp_path,
            "--first",
            "2024-03-01",
        )
        == 0
    )
    expected_sql = f"SELECT * FROM ({timelines_sql.MONTHLY_FEATURE_BACKFILL}) WHERE snapshot_date = DATE '2024-03-01'"
    assert_selected_columns_match_sql(
        spark.read.parquet(str(tmp_path / "snapshots")), expected_sql, folder
    )


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        ("watch-features", "features", streams_sql.STREAM_VENDOR_FEATURES),
        ("watch-alerts", "alerts", streams_sql.STREAM_REFUND_ALERTS),
    ],
    ids=["features", "alerts"],
)
def test_stream_rerun_is_idempotent(
    spark, folder, landed, tmp_path, command, table, sql
):
    for _ in range(2):
        assert run(command, *landed["payments"], "--table-folder", tmp_path) == 0
    assert_selected_columns_match_sql(stored(spark, tmp_path / table), sql, folder)


def test_refund_stream_writes_daily_totals(spark, folder, paths, landed, tmp_path):
    account_args = ["--accounts", paths["fresh_accounts"]]
    assert (
        run(
            "watch-refunds",
            *landed["payments"],
            *account_args,
            "--table-folder",
            tmp_path,
        )
        == 0
    )
    assert_selected_columns_match_sql(
        stored(spark, tmp_path / "daily_totals"),
        streams_sql.STREAM_DAILY_REFUNDS_BY_TYPE,
        folder,
    )


def test_score_streams_write_collateral_and_outcomes(
    spark, folder, inputs, landed, tmp_path
):
    assert (
        run(
            "watch-collateral",
            *landed["score_feed"],
            *inputs,
            "--table-folder",
            tmp_path / "a",
        )
        == 0
    )
    latest_scores_sql = f"SELECT company_id, scored_at, scores_seen, {RISK_COL} FROM ({streams_sql.STREAM_COLLATERAL_UPDATES})"
    assert_selected_columns_match_sql(
        stored(spark, tmp_path / "a/collateral"), latest_scores_sql, folder
    )

    assert (
        run(
            "watch-outcomes",
            *landed["score_feed"],
            *landed["payments"],
            "--table-folder",
            tmp_path / "b",
        )
        == 0
    )
    assert_selected_columns_match_sql(
        stored(spark, tmp_path / "b/outcomes"),
        streams_sql.STREAM_SCORE_OUTCOMES,
        folder,
    )

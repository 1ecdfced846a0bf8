"""Tests for fitting, saving and explaining the model. A few trees are enough to verify its behaviour."""

import threading
import time

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from holdback.config import ModelSettings
from holdback.jobs.training import fit_with_holdout
from holdback.operators import policy
from holdback.operators.model import (
    MISSING_VALUE,
    assemble_features,
    fit_concurrently,
    fit_risk_model,
)
from holdback.operators.ranking import roc_auc
from holdback.sources.tables import read_tables
from tests.support import assert_same_rows, data_dir

SETTINGS = ModelSettings(trees=6, depth=3)
RISK_COL = "predicted_refund_risk"


@pytest.fixture(scope="module")
def fit(spark):
    return fit_with_holdout(
        *read_tables(spark, data_dir("sf0.01"), "payments", "vendor_accounts"),
        settings=SETTINGS
    )


def predict_risks(model, df):
    return model.predict(df).select("company_id", RISK_COL)


def test_missing_values_are_replaced_with_sentinel(spark):
    df = spark.createDataFrame([(None, float("nan"), 2)], "a double, b double, c int")
    assert df.select(assemble_features(["c", "a", "b"])).first()[0] == [
        2.0,
        MISSING_VALUE,
        MISSING_VALUE,
    ]


def test_holdout_roc_auc_exceeds_minimum(fit):
    assert (
        roc_auc(fit.model.predict(fit.rows.filter("split_name = 'test'")))
        .first()
        .roc_auc
        > 0.65
    )


def test_scores_row_with_all_null_features(fit):
    null_features_df = fit.rows.limit(1).withColumns(
        dict.fromkeys(fit.contract.inputs, lit(None))
    )
    assert 0 <= fit.model.predict(null_features_df).first()[RISK_COL] <= 1


def test_fit_uses_only_train_split_features(fit):
    train_df = (
        fit.rows.filter("split_name = 'train'")
        .withColumn("company_id", lit(0))
        .repartition(5)
    )
    assert_same_rows(
        predict_risks(
            fit_risk_model(train_df, fit.contract.inputs, SETTINGS), fit.rows
        ),
        predict_risks(fit.model, fit.rows),
    )


def test_fit_applies_positive_class_weight(spark):
    df = spark.range(100).select(
        lit(1.0).alias("x"), (col("id") < 10).cast("int").alias("refund_flag")
    )
    model = fit_risk_model(df, ["x"], ModelSettings(trees=1))
    weighted_mean_sign = (0.8 - 1) / (0.8 + 1)
    assert model.predict(df).first()[RISK_COL] == pytest.approx(
        1 / (1 + np.exp(-2 * weighted_mean_sign))
    )


def test_fit_raises_on_single_class(fit):
    with pytest.raises(ValueError, match="training needs both classes"):
        fit_risk_model(
            fit.rows.filter("refund_flag = 0"), fit.contract.inputs, SETTINGS
        )


def test_tree_without_splits_has_single_leaf(spark):
    df = spark.range(10).selectExpr("1 AS x", "int(id < 3) AS refund_flag")
    model = fit_risk_model(df, ["x"], ModelSettings(trees=2))
    assert [row.leaves for row in model.with_leaves(df).collect()] == [[0, 0]] * 10


def test_fits_run_sequentially_when_memory_is_insufficient(spark):
    def get_thread_id(_):
        time.sleep(0.2)
        return threading.get_ident()

    assert (
        len(set(fit_concurrently(spark, get_thread_id, range(3), train_rows=10**10)))
        == 1
    )
    assert (
        len(set(fit_concurrently(spark, get_thread_id, range(3), train_rows=1000))) > 1
    )


def test_dropping_constant_and_duplicate_features_preserves_predictions(
    fit, monkeypatch
):
    assert {"recent_txns", "total_txns", "last_7_days_total_paid"} <= set(
        fit.contract.inputs
    ) - set(fit.model.inputs)
    monkeypatch.setattr(
        "holdback.operators.model._informative_places",
        lambda _, num_features: list(range(num_features)),
    )
    full_model = fit_risk_model(
        fit.rows.filter("split_name = 'train'"), fit.contract.inputs, SETTINGS
    )
    assert_same_rows(
        predict_risks(fit.model, fit.rows), predict_risks(full_model, fit.rows)
    )

"""Tests that approximate statistics stay within their stated error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest

from holdback.operators.quality import approx_payment_quantiles
from holdback.operators.skew import HOT_KEY_ROWS
from holdback.plans import features_sql, modelling, timelines
from holdback.sources.tables import read_tables
from tests.odd_tables import write_edge_case_tables
from tests.support import account, index_by_key, data_dir, run_sql, table


@pytest.fixture(scope="module", params=["warehouse", "odd rows"])
def folder(request, tmp_path_factory):
    return (
        data_dir("sf0.01")
        if request.param == "warehouse"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


def frame(sql, folder):
    columns, rows = run_sql(sql, folder)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("hot_rows", [100, HOT_KEY_ROWS])
def test_approx_payment_quantiles_are_within_rank_error(spark, folder, hot_rows):
    _, groups = run_sql(
        """SELECT company_type, measure, list(amount)
           FROM (SELECT company_type, unnest(['paid', 'refunded']) AS measure,
                        unnest([payment_amount, amount_refunded]) AS amount
                 FROM payments JOIN (SELECT DISTINCT company_id, company_type FROM fresh_accounts) USING (company_id))
           WHERE amount > 0 GROUP BY ALL""",
        folder,
    )
    payments_df, accounts_df = read_tables(spark, folder, "payments", "fresh_accounts")
    estimates = {
        row[:2]: row
        for row in approx_payment_quantiles(
            payments_df, accounts_df, hot_rows
        ).collect()
    }
    assert len(estimates) == len(groups)
    for company_type, measure, values in groups:
        row = estimates[company_type, measure]
        assert row.value_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_hot_key_vendor_is_counted_once_per_company_type(spark):
    row_count = 300_000
    amount_exprs = (
        "CAST((id * 7919 % 300000 + 1) / 100 AS decimal(18,2)) AS payment_amount",
        "0.00 AS amount_refunded",
    )
    payments_df = spark.range(row_count, numPartitions=6).selectExpr(
        "1L AS company_id", *amount_exprs
    )
    accounts_df = table(
        spark,
        "fresh_accounts",
        [account(1, "A"), account(1, "A"), account(1, "B"), account(1, None)],
    )
    estimates = index_by_key(
        approx_payment_quantiles(payments_df, accounts_df, hot_rows=10_000),
        "company_type",
    )
    assert set(estimates) == {"A", "B", None}
    for row in estimates.values():
        assert row.value_count == row_count
        assert [float(value) * 100 / row_count for value in row[3:]] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.001
        )


def test_approx_active_vendors_are_close_to_exact_counts(spark, folder):
    _, exact_rows = run_sql(
        """WITH dated AS (SELECT *, date_trunc('month', transaction_on)::DATE AS month FROM payments
                          WHERE company_id IS NOT NULL AND transaction_on IS NOT NULL)
           SELECT month, count(*), count(DISTINCT company_id), count(DISTINCT company_id) FILTER (amount_refunded > 0),
                  (SELECT count(DISTINCT company_id) FROM dated earlier
                   WHERE earlier.month BETWEEN dated.month - INTERVAL 2 MONTH AND dated.month)
           FROM dated GROUP BY month""",
        folder,
    )
    estimates = index_by_key(
        timelines.approx_active_vendors(spark, folder), "month_start"
    )
    assert len(estimates) == len(exact_rows)
    for month, row_count, *vendor_counts in exact_rows:
        assert estimates[month].payment_rows == row_count
        assert estimates[month][2:] == pytest.approx(
            tuple(vendor_counts), rel=0.03, abs=1
        )


def test_train_serve_drift_is_close_to_exact_statistics(spark, folder):
    training_pdf = frame(features_sql.TRAINING_TABLE, folder)
    scoring_pdf = frame(features_sql.SCORING_TABLE, folder)
    drift = index_by_key(modelling.train_serve_drift(spark, folder), "feature_name")
    assert set(drift) == set(modelling.NUMERIC_FEATURES)
    for name, row in drift.items():
        training_values, scoring_values = (
            np.sort(pdf[name].dropna().to_numpy(float))
            for pdf in (training_pdf, scoring_pdf)
        )
        assert row[1:3] == pytest.approx(
            (training_pdf[name].isna().mean(), scoring_pdf[name].isna().mean())
        )
        assert row[3:5] == tuple(
            pytest.approx(values.mean()) if len(values) else None
            for values in (training_values, scoring_values)
        )
        if len(training_values) and len(scoring_values):
            points = np.r_[training_values, scoring_values]
            ecdfs = [
                np.searchsorted(values, points, "right") / len(values)
                for values in (training_values, scoring_values)
            ]
            assert row.ks_distance == pytest.approx(
                np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.003
            )
        else:
            assert row.ks_distance is None

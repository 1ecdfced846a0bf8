"""Tests for metrics and calibration against hand-computed and brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from holdback.operators import calibration, metrics, ranking
from holdback.operators.logistic import fit_logistic
from holdback.sources.small import create_small_df
from tests.support import assert_same_rows, index_by_key

GROUP_COLS = ["scorer"]
EIGHT_CASES = [("a", score, 1) for score in (0.9, 0.6, 0.5, 0.2)] + [
    ("a", score, 0) for score in (0.7, 0.5, 0.3, 0.1)
]


def make_predictions_df(spark, rows):
    return create_small_df(
        spark, rows, "scorer string, predicted_refund_risk double, refund_flag int"
    )


def generate_random_predictions(count=600):
    """Generate rows for three scorers: continuous scores, heavily tied scores, and near-equal scores (null scorer)."""
    rng = random.Random(5)
    rows = []
    for _ in range(count):
        probability = rng.random()
        scorer, score = rng.choice(
            [
                ("fine", probability),
                ("tied", round(probability, 1)),
                (None, 0.5 + probability * 1e-9),
            ]
        )
        rows.append((scorer, score, int(rng.random() < probability)))
    return rows


def get_score_and_label_arrays(rows, scorer):
    return (
        np.array(column)
        for column in zip(*[row[1:] for row in rows if row[0] == scorer])
    )


def test_confusion_matrix_predicts_positive_only_above_half(spark):
    matrix_df = metrics.confusion_matrix(make_predictions_df(spark, EIGHT_CASES))
    assert_same_rows(matrix_df, [(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 2)])


def test_classification_report(spark):
    report = index_by_key(
        metrics.classification_report(make_predictions_df(spark, EIGHT_CASES)),
        "line_name",
    )
    assert report["1"][1:] == pytest.approx((2 / 3, 0.5, 4 / 7, 4))
    assert report["0"][1:] == pytest.approx((0.6, 0.75, 2 / 3, 4))
    assert report["accuracy"][1:] == (0.625, 0.625, 0.625, 8)
    assert report["macro avg"].f1_score == pytest.approx((4 / 7 + 2 / 3) / 2)


def test_threshold_sweep_flags_score_equal_to_threshold(spark):
    sweep = index_by_key(
        metrics.threshold_sweep(make_predictions_df(spark, EIGHT_CASES)), "threshold"
    )
    assert sweep[0.5][1:] == pytest.approx((5, 0.6, 0.75, 2 / 3))
    assert sweep[0.3].flagged == 6


def test_roc_auc_counts_tied_pairs_as_half(spark):
    assert (
        ranking.roc_auc(make_predictions_df(spark, EIGHT_CASES)).first().roc_auc
        == 0.65625
    )


def test_missing_class_gives_null_auc_and_zero_ratios(spark):
    negatives_df = make_predictions_df(spark, [("a", 0.2, 0), ("a", 0.3, 0)])
    assert ranking.compute_auc_metrics(ranking.build_score_curve(negatives_df)).first()[
        3:
    ] == (None, None, None)
    assert index_by_key(metrics.classification_report(negatives_df), "line_name")["1"][
        1:
    ] == (0, 0, 0, 0)
    assert ranking.find_best_f1_threshold(negatives_df, GROUP_COLS).isEmpty()


def test_ranking_metrics_across_partitions_match_brute_force(spark, many_slices):
    rows = generate_random_predictions()
    predictions_df = make_predictions_df(spark, rows)
    auc_stats = index_by_key(
        ranking.compute_auc_standard_error(predictions_df, GROUP_COLS), "scorer"
    )
    best_f1 = index_by_key(
        ranking.find_best_f1_threshold(predictions_df, GROUP_COLS), "scorer"
    )
    for scorer in ("fine", "tied", None):
        scores, labels = get_score_and_label_arrays(rows, scorer)
        concordance = (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1
        ) / 2
        variance = (
            concordance.mean(1).var(ddof=1) / concordance.shape[0]
            + concordance.mean(0).var(ddof=1) / concordance.shape[1]
        )
        assert (
            auc_stats[scorer].roc_auc,
            auc_stats[scorer].std_error,
        ) == pytest.approx((concordance.mean(), variance**0.5))
        f1_candidates = [
            (
                2
                * labels[scores >= threshold].sum()
                / ((scores >= threshold).sum() + labels.sum()),
                threshold,
            )
            for threshold in scores
        ]
        assert (best_f1[scorer].f1_score, best_f1[scorer].best_threshold) == max(
            f1_candidates
        )


def test_auc_metrics_match_mllib(spark, many_slices):
    predictions_df = make_predictions_df(spark, generate_random_predictions())
    auc_metrics = ranking.compute_auc_metrics(
        ranking.build_score_curve(predictions_df)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="predicted_refund_risk", labelCol="refund_flag", numBins=0
    )
    assert auc_metrics.roc_auc == pytest.approx(
        evaluator.setMetricName("areaUnderROC").evaluate(predictions_df)
    )
    assert auc_metrics.pr_auc == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(predictions_df)
    )


def test_roc_thresholds_are_score_percentiles(spark, many_slices):
    rows = generate_random_predictions()
    points = ranking.compute_roc_points(
        make_predictions_df(spark, rows), GROUP_COLS
    ).collect()
    assert len(points) == 3 * 99
    for point in points:
        scores, labels = get_score_and_label_arrays(rows, point.scorer)
        rank = point.score_percentile * len(scores) / 100
        assert (
            (scores < point.threshold).sum() < rank <= (scores <= point.threshold).sum()
        )
        assert point.true_positive_rate == pytest.approx(
            (scores[labels == 1] >= point.threshold).mean()
        )


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_fit_matches_max_min_formula(spark, many_slices, fan_in):
    rows = generate_random_predictions(240) + [
        ("falling", i / 40, int(i < 15)) for i in range(40)
    ]
    fitted = defaultdict(dict)
    for row in calibration.fit_isotonic(
        make_predictions_df(spark, rows), GROUP_COLS, fan_in
    ).collect():
        fitted[row.scorer][row.predicted_refund_risk] = row.calibrated_risk
    for scorer in ("fine", "tied", None, "falling"):
        scores, labels = get_score_and_label_arrays(rows, scorer)
        unique_scores = np.unique(scores)
        intervals = [
            (low, high)
            for low in unique_scores
            for high in unique_scores[unique_scores >= low]
        ]
        interval_means = {
            (low, high): labels[(scores >= low) & (scores <= high)].mean()
            for low, high in intervals
        }
        expected = {
            score: max(
                min(
                    interval_means[low, high]
                    for high in unique_scores[unique_scores >= score]
                )
                for low in unique_scores[unique_scores <= score]
            )
            for score in unique_scores
        }
        assert fitted[scorer] == pytest.approx(expected)


def test_apply_isotonic_calibrates_new_scores(spark, many_slices):
    mapping_df = calibration.fit_isotonic(
        make_predictions_df(
            spark, [("a", 0.2, 0), ("a", 0.4, 1), ("a", 0.6, 0), ("a", 0.8, 1)]
        ),
        GROUP_COLS,
    )
    expected = [
        ("a", 0.1, 0.0),
        ("a", 0.4, 0.5),
        ("a", 0.79, 0.5),
        ("a", 1.0, 1.0),
        ("a", None, None),
        ("b", 0.5, None),
    ]
    calibrated_df = calibration.apply_isotonic(
        make_predictions_df(spark, [(*row[:2], 0) for row in expected * 2]),
        mapping_df,
        GROUP_COLS,
    )
    assert_same_rows(calibrated_df.drop("refund_flag"), expected * 2)


def test_sigmoid_fit_converges_to_optimum(spark):
    rows = generate_random_predictions() + [
        ("separable", i / 20, int(i > 17)) for i in range(20)
    ]
    rows += [("constant", 0.5, 0), ("constant", 0.5, 1), ("one class", 0.3, 1)]
    predictions_df = make_predictions_df(spark, rows)
    coefficients_df = calibration.fit_sigmoid(predictions_df, GROUP_COLS)
    fits = index_by_key(coefficients_df, "scorer")
    assert set(fits) == {"fine", "tied", None, "separable", "constant"}
    mean_risks = dict(
        calibration.apply_sigmoid(predictions_df, coefficients_df, GROUP_COLS)
        .groupBy(GROUP_COLS)
        .avg("calibrated_risk")
        .collect()
    )
    for scorer, fit in fits.items():
        scores, labels = get_score_and_label_arrays(rows, scorer)
        risks = 1 / (1 + np.exp(-(fit.intercept + fit.slope * scores)))
        assert (
            (risks - labels).sum(),
            (risks - labels) @ scores + fit.slope,
        ) == pytest.approx((0, 0), abs=1e-8)
        assert fit.log_loss == pytest.approx(
            -np.log(np.where(labels, risks, 1 - risks)).mean()
        )
        assert fit.brier_before == pytest.approx(((scores - labels) ** 2).mean())
        assert fit.brier_after == pytest.approx(((risks - labels) ** 2).mean())
        assert mean_risks[scorer] == pytest.approx(labels.mean())
    assert mean_risks["one class"] is None


def test_logistic_fit_converges_after_step_overshoots(spark):
    feature_values = np.array([0.0, 1.0, 30.0])
    positives = np.array([1, 0, 50])
    negatives = np.array([10**6, 10**3, 50])
    rows = zip(feature_values.tolist(), positives.tolist(), negatives.tolist())
    fit = fit_logistic(
        create_small_df(spark, rows, "x double, positives long, negatives long"), ["x"]
    ).first()
    residuals = (positives + negatives) / (
        1 + np.exp(-(fit.intercept + fit.x * feature_values))
    ) - positives
    assert (residuals.sum(), residuals @ feature_values + fit.x) == pytest.approx(
        (0, 0), abs=1e-6
    )


def test_probability_curve_matches_score_curve(spark):
    rng = random.Random(3)
    scores = [
        None,
        float("nan"),
        float("inf"),
        -2.0,
        0.0,
        0.5,
        1.0,
        7.0,
        *(rng.random() ** 6 for _ in range(200)),
    ]
    predictions_df = make_predictions_df(
        spark,
        [
            (rng.choice(["a", None]), rng.choice(scores), rng.randrange(2))
            for _ in range(2000)
        ],
    )
    probability_curve_df = ranking.build_probability_curve(
        predictions_df, GROUP_COLS, 2000
    )
    score_curve_df = ranking.build_score_curve(predictions_df, GROUP_COLS)
    assert sorted(map(str, probability_curve_df.collect())) == sorted(
        map(str, score_curve_df.select(probability_curve_df.columns).collect())
    )
    assert_same_rows(
        ranking.pr_auc(predictions_df, GROUP_COLS, case_count=2000),
        ranking.pr_auc(predictions_df, GROUP_COLS),
    )

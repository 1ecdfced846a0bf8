"""Small L2-regularised (ridge) logistic regressions, fitted for all groups at once.

MLlib fits one model per run and stops short of the optimum. With only a few features, Newton's method
converges in about six iterations, each a single aggregation that returns a few sums per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from holdback.functions.numbers import sigmoid, softplus
from holdback.sources.small import broadcast_small, collect_small, create_small_df

INTERCEPT = "intercept"
MAX_ITERATIONS = 100

_GROUP_COL = "_group"
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-9


@dataclass
class _NewtonState:
    """Optimiser state for one group: the best coefficients so far and the trial step from them."""

    best: np.ndarray
    step: np.ndarray
    loss: float = np.inf

    @property
    def point(self) -> list[float]:
        return (self.best + self.step).tolist()

    def advance(self, aggregates: Row, penalty: float) -> None:
        """Take a Newton step from the point just evaluated, or backtrack by halving the step if the loss increased."""
        point = self.best + self.step
        l2_weights = np.r_[0.0, np.full(len(point) - 1, penalty)]
        loss = aggregates.loss + l2_weights @ point**2 / 2
        if loss > self.loss * (1 + _LOSS_TOLERANCE):
            self.step = self.step / 2
            return
        upper = np.zeros((len(point), len(point)))
        upper[np.triu_indices(len(point))] = aggregates.curvature
        hessian = upper + np.triu(upper, 1).T + np.diag(l2_weights)
        self.best, self.loss = point, loss
        self.step = -np.linalg.solve(
            hessian, np.array(aggregates.gradient) + l2_weights * point
        )


def fit_logistic(
    counts: DataFrame,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Minimise the summed log loss plus ``penalty / 2`` times the sum of squared coefficients.

    Each row of ``counts`` holds the number of ``positives`` and ``negatives`` that share the same feature values.
    It is read on every iteration, so it should be materialized. The result has one row per group with both classes:
    the ``by`` columns, the unpenalised ``intercept`` and a coefficient column named after each feature.
    """
    spark = counts.sparkSession
    coef_names = [INTERCEPT, *feature_cols]
    schema = StructType(
        [
            *counts.select(*by).schema,
            *[StructField(name, DoubleType()) for name in coef_names],
        ]
    )
    class_counts = collect_small(
        counts.groupBy(*by).agg(F.sum("positives"), F.sum("negatives")), "groups to fit"
    )
    states = {
        tuple(group): _NewtonState(
            np.r_[np.log(positives / negatives), np.zeros(len(feature_cols))],
            np.zeros(len(coef_names)),
        )
        for *group, positives, negatives in class_counts
        if positives and negatives
    }

    agg_exprs = _newton_aggregates(feature_cols)
    unconverged = dict(states)
    for _ in range(MAX_ITERATIONS):
        if not unconverged:
            return create_small_df(
                spark,
                [(*group, *state.point) for group, state in states.items()],
                schema,
            )
        trial_coefs = create_small_df(
            spark,
            [(*group, *state.point) for group, state in unconverged.items()],
            schema,
        )
        scored = with_log_odds(counts, trial_coefs, by).filter(
            col("log_odds").isNotNull()
        )
        for row in collect_small(scored.groupBy(*by).agg(*agg_exprs), "groups to fit"):
            unconverged[row[: len(by)]].advance(row, penalty)
        unconverged = {
            group: state
            for group, state in unconverged.items()
            if np.abs(state.step).max() > _STEP_TOLERANCE
        }
    raise ArithmeticError(f"the logistic fit did not settle in {MAX_ITERATIONS} passes")


def with_log_odds(
    df: DataFrame, coefficients: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``log_odds`` using the coefficients of each row's group, or null if the group has no fitted model."""
    coef_names = [name for name in coefficients.columns if name not in by]
    model = col("_model")
    if by:
        models = broadcast_small(coefficients, "fitted groups")
        models = models.select(
            struct(*by).alias(_GROUP_COL), struct(*coef_names).alias("_model")
        )
        with_model = df.withColumn(_GROUP_COL, struct(*by)).join(
            models, _GROUP_COL, "left"
        )
    else:
        global_coefs = coefficients.first() or dict.fromkeys(coef_names)
        coef_literals = [
            lit(global_coefs[name]).cast("double").alias(name) for name in coef_names
        ]
        with_model = df.withColumn("_model", struct(*coef_literals))
    terms = [model[name] * col(name) for name in coef_names if name != INTERCEPT]
    return with_model.select(
        *df.columns, sum(terms, model[INTERCEPT]).alias("log_odds")
    )


def log_loss_sum() -> Column:
    """Return an aggregate for the total log loss (natural log) from ``log_odds``, ``positives`` and ``negatives``."""
    log_odds = col("log_odds")
    return F.sum(
        col("positives") * softplus(-log_odds) + col("negatives") * softplus(log_odds)
    )


def _newton_aggregates(feature_cols: Sequence[str]) -> list[Column]:
    """Return aggregates for the loss, its gradient and the upper triangle of its Hessian."""
    terms = [lit(1.0), *map(col, feature_cols)]
    num_samples = col("positives") + col("negatives")
    probability = sigmoid(col("log_odds"))
    residual = num_samples * probability - col("positives")
    variance = num_samples * probability * (1 - probability)
    term_pairs = [(left, right) for i, left in enumerate(terms) for right in terms[i:]]
    return [
        log_loss_sum().alias("loss"),
        array(*[F.sum(residual * term) for term in terms]).alias("gradient"),
        array(*[F.sum(variance * left * right) for left, right in term_pairs]).alias(
            "curvature"
        ),
    ]

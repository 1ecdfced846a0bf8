"""Champion/challenger retraining at successive cutoffs: a candidate is promoted only if it beats the serving model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdback.columns import LABEL, RISK
from holdback.config import STANDARD_MODEL, TRUE_WINDOWS, ModelSettings, TrainingPeriod
from holdback.operators.contract import FeatureContract
from holdback.operators.feature_tables import (
    encode_for_scoring,
    training_rows,
    training_table,
)
from holdback.operators.model import RiskModel, fit_concurrently, fit_risk_model
from holdback.operators.payments import latest_time
from holdback.operators.ranking import roc_auc
from holdback.operators.sampling import count_by_class, fold_number
from holdback.sources.model_store import ModelStore
from holdback.sources.scratch import materialize
from holdback.sources.small import create_small_df

LABEL_WINDOW_DAYS = 180
# The same fold of vendors is held out at every cutoff, so no model version is trained on its test vendors.
HOLDOUT_FOLDS = 5

_DECISION_COLUMNS = {
    "cutoff": "string",
    "version": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "candidate_auc": "double",
    "incumbent_version": "string",
    "incumbent_auc": "double",
    "decision": "string",
}


class _Candidate(NamedTuple):
    period: TrainingPeriod
    model: RiskModel | None
    train_rows: int
    holdout: DataFrame


def retrain_and_promote(
    payments: DataFrame,
    accounts: DataFrame,
    model_folder: str,
    cutoffs: Sequence[datetime],
    label_days: int = LABEL_WINDOW_DAYS,
    min_gain: float = 0.0,
    settings: ModelSettings = STANDARD_MODEL,
) -> DataFrame:
    """Train one model version per cutoff, in chronological order, and return the full promotion history.

    Candidate and incumbent are evaluated on the same holdout vendors at the candidate's cutoff. The candidate is
    'promoted' if it improves ROC AUC by more than ``min_gain`` or no model is serving, and 'rejected' otherwise.
    A cutoff is 'skipped' if its train or test set is missing a class. Each decision is committed separately, so a
    rerun resumes with the undecided cutoffs. A cutoff stays 'pending', with nothing committed, until the payments
    cover its full label window.
    """
    spark = payments.sparkSession
    store = ModelStore(spark, model_folder)
    contract = FeatureContract.fit(accounts, TRUE_WINDOWS)
    is_holdout = fold_number(HOLDOUT_FOLDS, settings.seed) == 1

    def fit_candidate(cutoff: datetime) -> _Candidate:
        period = TrainingPeriod.as_of(cutoff, cutoff + timedelta(label_days))
        labelled_df = materialize(training_table(payments, accounts, contract, period))
        train_df = labelled_df.filter(~is_holdout)
        holdout_df = labelled_df.filter(is_holdout)
        class_counts = count_by_class(train_df)
        has_both_classes = all(class_counts.values()) and all(
            count_by_class(holdout_df).values()
        )
        model = (
            fit_risk_model(train_df, contract.inputs, settings)
            if has_both_classes
            else None
        )
        return _Candidate(period, model, sum(class_counts.values()), holdout_df)

    def compute_incumbent_auc(candidate: _Candidate) -> float:
        incumbent = store.load()
        holdout_df = candidate.holdout
        if incumbent.contract != contract:
            labelled_df = training_rows(
                payments, accounts, candidate.period, incumbent.contract.windows
            )
            holdout_df = encode_for_scoring(
                labelled_df.filter(is_holdout), accounts, incumbent.contract, LABEL
            )
        return _compute_roc_auc(incumbent.model, holdout_df)

    decided_cutoffs = {entry["cutoff"] for entry in _load_promotion_decisions(store)}
    undecided_cutoffs = [
        cutoff for cutoff in sorted(set(cutoffs)) if str(cutoff) not in decided_cutoffs
    ]
    latest_ts = latest_time(payments)
    ready_cutoffs = [
        cutoff
        for cutoff in undecided_cutoffs
        if latest_ts and cutoff + timedelta(label_days) <= latest_ts
    ]
    for candidate in fit_concurrently(spark, fit_candidate, ready_cutoffs):
        metadata = {
            "cutoff": str(candidate.period.cutoff),
            "train_rows": candidate.train_rows,
            "test_rows": candidate.holdout.count(),
            "incumbent_version": store.serving(),
        }
        if candidate.model is None:
            store.register(None, serve=False, decision="skipped", **metadata)
            continue
        candidate_auc = _compute_roc_auc(candidate.model, candidate.holdout)
        incumbent_auc = compute_incumbent_auc(candidate) if store.serving() else None
        should_promote = (
            incumbent_auc is None or candidate_auc > incumbent_auc + min_gain
        )
        metadata |= {
            "candidate_auc": candidate_auc,
            "incumbent_auc": incumbent_auc,
            "decision": "promoted" if should_promote else "rejected",
        }
        store.register(
            store.write(candidate.model, contract), serve=should_promote, **metadata
        )

    pending = [
        {"cutoff": str(cutoff), "decision": "pending"}
        for cutoff in undecided_cutoffs
        if cutoff not in ready_cutoffs
    ]
    records = [
        [entry.get(name) for name in _DECISION_COLUMNS]
        for entry in _load_promotion_decisions(store) + pending
    ]
    decisions = create_small_df(
        spark, records, ", ".join(map(" ".join, _DECISION_COLUMNS.items()))
    )
    return decisions.withColumn("cutoff", col("cutoff").cast("timestamp_ntz"))


def _load_promotion_decisions(store: ModelStore) -> list[dict]:
    return [entry for entry in store.history() if "decision" in entry]


def _compute_roc_auc(model: RiskModel, df: DataFrame) -> float:
    return roc_auc(model.predict(df).select(RISK, LABEL)).first().roc_auc

"""Streaming jobs for external risk scores: collateral updates and outcome tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from holdback.columns import (
    HISTORICAL_RATE,
    LABEL,
    PAYMENT_COLUMNS,
    RISK,
    SCORE,
    SCORED_AT,
    TRANSACTION_TIME,
    TOTAL_TYPE,
    VENDOR_ID,
)
from holdback.config import STANDARD_POLICY, CollateralPolicy
from holdback.functions.numbers import is_probability, money_sum, null_to_zero
from holdback.functions.times import days
from holdback.operators.labels import refund_flag
from holdback.operators.payments import (
    drop_undated,
    drop_null_vendors,
    collect_months,
    union_batches,
)
from holdback.operators.policy import apply_policy
from holdback.operators.scores import (
    OUTCOME_HORIZON_DAYS,
    deduplicate_scores,
    compute_horizon_totals,
    get_latest_scores,
    filter_valid_scores,
)
from holdback.operators.skew import prefilter_by_keys
from holdback.sources.files import join_path
from holdback.sources.scratch import cached, materialize
from holdback.sources.stored_table import IdempotencyKey, StoredTable
from holdback.streaming.runner import start_batches

COLLATERAL_TABLE = "collateral"
INVALID_SCORES_TABLE = "unusable_scores"
OUTCOMES_TABLE = "outcomes"
PAYMENT_LOG_TABLE = "payment_log"
SCORE_LOG_TABLE = "score_log"


def start_collateral_updates(
    scores: DataFrame,
    rated: DataFrame,
    folder: str,
    every: str | None = None,
    policy: CollateralPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Maintain each vendor's latest score and resulting collateral in ``<folder>/collateral``.

    ``rated`` provides the historical rates; a vendor with several gets the maximum. A late-arriving older score
    never overwrites a newer one. Scores that are not valid probabilities go to ``<folder>/unusable_scores``.
    """
    spark = scores.sparkSession
    collateral_table = StoredTable(
        spark, join_path(folder, COLLATERAL_TABLE), keys=[VENDOR_ID]
    )
    invalid_scores_table = StoredTable(spark, join_path(folder, INVALID_SCORES_TABLE))
    rates = materialize(
        rated.groupBy(VENDOR_ID).agg(F.max(HISTORICAL_RATE).alias(HISTORICAL_RATE))
    )
    latest_score = greatest(
        struct(SCORED_AT, RISK), struct(f"stored.{SCORED_AT}", f"stored.{RISK}")
    )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        invalid_scores_table.append(
            batch_df.filter(~is_probability(col(SCORE))), idempotency_key
        )
        new_scores = get_latest_scores(batch_df).join(
            prefilter_by_keys(rates, batch_df, [VENDOR_ID]), VENDOR_ID
        )
        merged_df = collateral_table.with_stored(
            new_scores, [SCORED_AT, RISK, "scores_seen"]
        ).select(
            VENDOR_ID,
            latest_score[SCORED_AT].alias(SCORED_AT),
            (col("scores_seen") + null_to_zero("stored.scores_seen")).alias(
                "scores_seen"
            ),
            latest_score[RISK].alias(RISK),
            HISTORICAL_RATE,
        )
        collateral_table.upsert(apply_policy(merged_df, policy), idempotency_key)

    return start_batches(scores, folder, process_batch, every)


def start_score_outcomes(
    scores: DataFrame,
    payments: DataFrame,
    folder: str,
    every: str | None = None,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
) -> StreamingQuery:
    """Maintain running payment and refund totals in ``<folder>/outcomes`` for each score with payments in its horizon.

    A stream-stream join would pair each of a large vendor's scores with each of its payments. Instead, a batch's
    payments are added to the scores whose horizon they fall in, and new scores are backfilled from earlier
    payments. To support this, scores and payments are logged to tables partitioned by month, and a batch reads only
    the months relevant to its own rows, however late they arrive.
    """
    spark = scores.sparkSession
    payment_log = StoredTable(
        spark, join_path(folder, PAYMENT_LOG_TABLE), by_month_of=TRANSACTION_TIME
    )
    score_log = StoredTable(
        spark, join_path(folder, SCORE_LOG_TABLE), by_month_of=SCORED_AT
    )
    outcomes_table = StoredTable(
        spark,
        join_path(folder, OUTCOMES_TABLE),
        keys=[VENDOR_ID, SCORED_AT],
        by_month_of=SCORED_AT,
    )
    horizon = days(horizon_days)
    zero_amount = lit(0).cast(TOTAL_TYPE)
    defaults = {
        "payment_rows": lit(0),
        "total_paid": zero_amount,
        "total_refunded": zero_amount,
        "stored": lit(False),
    }
    events = union_batches(
        drop_undated(payments.select(*PAYMENT_COLUMNS)), filter_valid_scores(scores)
    )

    def compute_changed_outcomes(
        batch_df: DataFrame, new_scores: DataFrame, new_payments: DataFrame
    ) -> DataFrame:
        known_scores = new_scores.withColumns({**defaults, "changed": lit(True)})
        if not outcomes_table.exists():
            return compute_horizon_totals(known_scores, new_payments, horizon_days)

        months = collect_months(
            batch_df,
            coalesce(SCORED_AT, col(TRANSACTION_TIME) - horizon),
            coalesce(SCORED_AT, TRANSACTION_TIME),
        )
        logged_scores, stored_outcomes = (
            prefilter_by_keys(table.read(months), batch_df, [VENDOR_ID])
            for table in (score_log, outcomes_table)
        )
        known_scores = materialize(
            _merge_outcomes(known_scores, logged_scores.withColumn("stored", lit(True)))
        )
        unseen_scores = known_scores.filter(~col("stored"))
        prior_payments = payment_log.read(
            collect_months(unseen_scores, col(SCORED_AT), col(SCORED_AT) + horizon)
        )
        increments = union_batches(
            compute_horizon_totals(known_scores, new_payments, horizon_days),
            compute_horizon_totals(
                unseen_scores,
                prefilter_by_keys(prior_payments, unseen_scores, [VENDOR_ID]),
                horizon_days,
            ),
        )
        merged_df = _merge_outcomes(
            known_scores, stored_outcomes, increments.withColumn("changed", lit(True))
        )
        return merged_df.filter("changed AND payment_rows > 0").drop(
            "stored", "changed"
        )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(batch_df):
            new_scores = deduplicate_scores(batch_df)
            new_payments = drop_undated(batch_df).select(*PAYMENT_COLUMNS)
            # Upsert outcomes first, so the logs contain only earlier batches whenever outcomes are computed.
            if not outcomes_table.has_applied(idempotency_key):
                changed_outcomes = compute_changed_outcomes(
                    batch_df, new_scores, new_payments
                )
                outcomes_table.upsert(
                    changed_outcomes.withColumn(
                        LABEL, refund_flag(col("total_refunded"))
                    ),
                    idempotency_key,
                )
            score_log.append(new_scores, idempotency_key)
            payment_log.append(new_payments, idempotency_key)

    return start_batches(drop_null_vendors(events), folder, process_batch, every)


def _merge_outcomes(*dfs: DataFrame) -> DataFrame:
    """Aggregate by vendor and score timestamp: take the max score, sum the totals and OR the stored/changed flags."""
    return (
        union_batches(*dfs)
        .groupBy(VENDOR_ID, SCORED_AT)
        .agg(
            F.max(SCORE).alias(SCORE),
            F.sum("payment_rows").alias("payment_rows"),
            *[money_sum(name).alias(name) for name in ("total_paid", "total_refunded")],
            *[bool_or(name).alias(name) for name in ("stored", "changed")],
        )
    )

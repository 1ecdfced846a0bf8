"""Data quality audits for missing, duplicate and late-arriving input data, and its impact on features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)

from holdback.columns import (
    AMOUNT_TYPE,
    COMPANY_TYPE,
    IS_DISPUTE,
    LOADED_ON,
    PAYMENT_AMOUNT,
    PAYMENT_COLUMNS,
    PAYMENT_ID,
    REFUND_AMOUNT,
    TRANSACTION_TIME,
    TOTAL_TYPE,
    VENDOR_ID,
)
from holdback.config import DEFAULT_CUTOFF, STANDARD_POLICY
from holdback.functions.numbers import money_sum, null_to_zero, refund_ratio
from holdback.functions.times import TimestampLike, timestamp_ntz_literal, month_start
from holdback.operators.accounts import get_vendor_types
from holdback.operators.activity import to_payment_activity
from holdback.operators.payments import (
    filter_before,
    drop_null_vendors,
    latest_time,
    union_batches,
)
from holdback.operators.skew import find_hot_keys, lookup_join

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
SKETCH_SIZE = 8_192
# Per-task sketches for each company type are merged into this many buckets before the final merge.
MERGE_BUCKETS = 256

_NULL_COUNT_COLUMNS = {
    "null_ff_id": PAYMENT_ID,
    "null_company_id": VENDOR_ID,
    "null_time": TRANSACTION_TIME,
    "null_payment": PAYMENT_AMOUNT,
    "null_refund": REFUND_AMOUNT,
    "null_dispute": IS_DISPUTE,
}


def payment_quality_audit(payments: DataFrame) -> DataFrame:
    """Count nulls, anomalous amounts and late rows (loaded 2+ days after the transaction date) per load month."""
    paid = col(PAYMENT_AMOUNT)
    refunded = col(REFUND_AMOUNT)
    return payments.groupBy(month_start(col(LOADED_ON)).alias("load_month")).agg(
        count("*").alias("row_count"),
        *[
            count_if(col(column).isNull()).alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ],
        count_if(paid <= 0).alias("nonpositive_payments"),
        count_if(refunded < 0).alias("negative_refunds"),
        count_if((refunded > 0) & (refunded > paid)).alias("excess_refunds"),
        count_if(datediff(LOADED_ON, col(TRANSACTION_TIME).cast("date")) > 1).alias(
            "late_rows"
        ),
    )


def repeated_payment_ids(payments: DataFrame) -> DataFrame:
    """Report duplicate payment IDs, with the excess amounts on all rows except the canonical one.

    The canonical row is the latest loaded, with ties broken by highest payment, then highest refund. IDs are
    counted first so that only rows with duplicate IDs need a full-row comparison.
    """
    payments_with_id = payments.filter(col(PAYMENT_ID).isNotNull())
    duplicate_ids = (
        payments_with_id.groupBy(PAYMENT_ID)
        .count()
        .filter(col("count") > 1)
        .select(PAYMENT_ID)
    )
    versions = (
        lookup_join(payments_with_id, duplicate_ids, PAYMENT_ID, "left_semi")
        .groupBy(*PAYMENT_COLUMNS)
        .agg(
            count("*").alias("rows"),
            F.min(LOADED_ON).alias("first_day"),
            F.max(LOADED_ON).alias("last_day"),
        )
    )
    paid = null_to_zero(PAYMENT_AMOUNT)
    refunded = null_to_zero(REFUND_AMOUNT)
    row_count = col("rows").cast("decimal(19,0)")
    canonical_row = F.max(
        struct("last_day", paid.alias("paid"), refunded.alias("refunded"))
    )
    return versions.groupBy(PAYMENT_ID).agg(
        F.sum("rows").alias("copies"),
        count("*").alias("version_count"),
        F.min("first_day").alias("first_loaded_on"),
        F.max("last_day").alias("last_loaded_on"),
        (money_sum(row_count * paid) - canonical_row["paid"])
        .cast(TOTAL_TYPE)
        .alias("excess_paid"),
        (money_sum(row_count * refunded) - canonical_row["refunded"])
        .cast(TOTAL_TYPE)
        .alias("excess_refunded"),
    )


def late_payment_restatement(
    payments: DataFrame,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    min_transactions: int = STANDARD_POLICY.min_transactions,
) -> DataFrame:
    """Compare metrics as of the cutoff with restated values, for vendors with late-arriving pre-cutoff payments."""
    is_late = (col(LOADED_ON) > timestamp_ntz_literal(cutoff).cast("date")).alias(
        "late"
    )
    activity = to_payment_activity(
        drop_null_vendors(filter_before(payments, cutoff)), VENDOR_ID, is_late
    )

    def sum_as_of_cutoff(measure: str) -> Column:
        return F.sum(when(~col("late"), col(measure)))

    count_at_cutoff = null_to_zero(sum_as_of_cutoff("ids"))
    restated_count = F.sum("ids")
    restated_df = activity.groupBy(VENDOR_ID).agg(
        count_if("late").alias("late_rows"),
        count_at_cutoff.alias("transactions_then"),
        restated_count.alias("transactions_now"),
        refund_ratio(sum_as_of_cutoff("refunded"), sum_as_of_cutoff("paid")).alias(
            "refund_rate_then"
        ),
        refund_ratio(F.sum("refunded"), F.sum("paid")).alias("refund_rate_now"),
        (
            (count_at_cutoff < min_transactions) & (restated_count >= min_transactions)
        ).alias("leaves_fallback"),
    )
    return restated_df.filter(col("late_rows") > 0)


def vendor_coverage(
    payments: DataFrame,
    training_accounts: DataFrame,
    scoring_accounts: DataFrame,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Report training and scoring eligibility and row counts for every vendor in any input."""
    vendor_records = union_batches(
        payments.select(VENDOR_ID, TRANSACTION_TIME),
        training_accounts.select(VENDOR_ID, lit(True).alias("in_training")),
        scoring_accounts.select(VENDOR_ID, lit(True).alias("in_scoring")),
    )
    min_time = F.min(TRANSACTION_TIME)
    max_time = F.max(TRANSACTION_TIME)
    cutoff_time = timestamp_ntz_literal(cutoff)
    undated_status = when(min_time.isNull(), "no_dated_payments")
    training_status = (
        undated_status.when(max_time < cutoff_time, "no_label")
        .when(min_time >= cutoff_time, "no_history")
        .otherwise("labelled")
    )
    scoring_status = undated_status.when(
        min_time < timestamp_ntz_literal(latest_time(payments)), "scored"
    ).otherwise("only_at_latest")

    def count_output_rows(is_included: Column, account_flag_col: str) -> Column:
        return when(is_included, greatest(count(account_flag_col), lit(1))).otherwise(0)

    return (
        drop_null_vendors(vendor_records)
        .groupBy(VENDOR_ID)
        .agg(
            training_status.alias("training_status"),
            scoring_status.alias("scoring_status"),
            count("in_training").alias("training_accounts"),
            count("in_scoring").alias("scoring_accounts"),
            count_output_rows(training_status == "labelled", "in_training").alias(
                "training_rows"
            ),
            count_output_rows(scoring_status == "scored", "in_scoring").alias(
                "scoring_rows"
            ),
        )
    )


def approx_payment_quantiles(
    payments: DataFrame, accounts: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive payment and refund amounts per company type.

    A payment counts towards each of its vendor's types. Hot-key vendors are sketched once, so only their sketches
    are replicated across types, rather than their payment rows.
    """
    measures = {"paid": col(PAYMENT_AMOUNT), "refunded": col(REFUND_AMOUNT)}
    amounts_in_cents = [
        when(amount > 0, (amount * 100).cast("long")).alias(name)
        for name, amount in measures.items()
    ]
    is_hot = col(VENDOR_ID).isin(list(find_hot_keys(payments, VENDOR_ID, hot_rows)))
    vendor_types = get_vendor_types(accounts)
    hot_vendor_types = vendor_types.filter(is_hot).toDF("hot_vendor", "hot_type")
    sketch_groups = vendor_types.select(
        VENDOR_ID,
        when(~is_hot, col(COMPANY_TYPE)).alias(COMPANY_TYPE),
        when(is_hot, col(VENDOR_ID)).alias("hot_vendor"),
    )
    partial_sketches = (
        lookup_join(
            payments.select(VENDOR_ID, *amounts_in_cents),
            sketch_groups.distinct(),
            VENDOR_ID,
        )
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy(COMPANY_TYPE, "hot_vendor", "lane")
        .agg(
            *[kll_sketch_agg_bigint(name, SKETCH_SIZE).alias(name) for name in measures]
        )
    )
    sketches_by_type = (
        lookup_join(partial_sketches, hot_vendor_types, "hot_vendor", "left")
        .withColumn(COMPANY_TYPE, coalesce("hot_type", COMPANY_TYPE))
        .unpivot([COMPANY_TYPE], list(measures), "measure_name", "sketch")
        .groupBy(COMPANY_TYPE, "measure_name")
        .agg(kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_bigint("sketch"))
    )
    quantile_cols = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(quantile)) * expr("0.01BD")
        ).cast(AMOUNT_TYPE)
        for name, quantile in QUANTILES.items()
    }
    return (
        sketches_by_type.filter(col("value_count") > 0)
        .withColumns(quantile_cols)
        .drop("sketch")
    )

"""Payment preprocessing: timestamp parsing, period filters and anchor timestamps for lookback windows."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    raise_error,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from holdback.columns import TRANSACTION_MONTH, TRANSACTION_TIME, VENDOR_ID
from holdback.config import DEFAULT_CUTOFF
from holdback.functions.csv_text import parse_time, unless_missing
from holdback.functions.times import (
    TimestampLike,
    days,
    timestamp_ntz_literal,
    month_start,
)
from holdback.sources.small import collect_small

_CALENDAR_MONTHS = 12 * 10_000


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def parse_event_time(
    payments: DataFrame, strict: bool = False, time_format: str | None = None
) -> DataFrame:
    """Convert the transaction time to ``timestamp_ntz``. Unparseable strings become null, or raise if ``strict``."""
    if not isinstance(payments.select(TRANSACTION_TIME).schema[0].dataType, StringType):
        return payments.withColumn(
            TRANSACTION_TIME, col(TRANSACTION_TIME).cast("timestamp_ntz")
        )
    raw_time = unless_missing(col(TRANSACTION_TIME))
    parsed_time = parse_time(col(TRANSACTION_TIME), time_format)
    if strict:
        parse_error = raise_error(concat(lit("unreadable time: "), raw_time))
        parsed_time = coalesce(parsed_time, when(raw_time.isNotNull(), parse_error))
    return payments.withColumn(TRANSACTION_TIME, parsed_time)


def drop_undated(payments: DataFrame) -> DataFrame:
    """Drop payments with a null transaction time."""
    return payments.filter(col(TRANSACTION_TIME).isNotNull())


def drop_null_vendors(df: DataFrame) -> DataFrame:
    """Drop rows with a null vendor ID."""
    return df.filter(col(VENDOR_ID).isNotNull())


def with_month(payments: DataFrame) -> DataFrame:
    """Add the month column used to partition stored payments."""
    return payments.withColumn(TRANSACTION_MONTH, month_start(col(TRANSACTION_TIME)))


def filter_before(payments: DataFrame, end: TimestampLike) -> DataFrame:
    """Return payments strictly before ``end``."""
    return _prune_month_partitions(
        payments, col(TRANSACTION_MONTH) <= month_start(timestamp_ntz_literal(end))
    ).filter(col(TRANSACTION_TIME) < timestamp_ntz_literal(end))


def filter_since(payments: DataFrame, start: Column) -> DataFrame:
    """Return payments at or after ``start``, a constant timestamp expression."""
    return _prune_month_partitions(
        payments, col(TRANSACTION_MONTH) >= month_start(start)
    ).filter(col(TRANSACTION_TIME) >= start)


def split_at_cutoff(
    payments: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split payments into those before the cutoff and those at or after it. Null timestamps are excluded from both."""
    return filter_before(payments, cutoff), filter_since(
        payments, timestamp_ntz_literal(cutoff)
    )


def with_period_name(
    payments: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Add ``period_name`` ('past' before the cutoff, otherwise 'future'), dropping payments with a null timestamp."""
    period = when(
        col(TRANSACTION_TIME) < timestamp_ntz_literal(cutoff), "past"
    ).otherwise("future")
    return drop_undated(payments).withColumn("period_name", period)


def filter_lookback_window(
    payments: DataFrame, anchor: TimestampLike, window_days: int
) -> DataFrame:
    """Return payments at or after ``anchor`` minus ``window_days``, with no upper bound."""
    return filter_since(payments, timestamp_ntz_literal(anchor) - days(window_days))


def collect_months(
    df: DataFrame, start: Column, end: Column | None = None
) -> list[date]:
    """Collect the distinct months of ``start`` or, if ``end`` is given, all months that each row's range overlaps."""
    months = sequence(
        month_start(start),
        month_start(start if end is None else end),
        expr("INTERVAL 1 MONTH"),
    )
    return [
        month
        for (month,) in collect_small(
            df.select(explode(months)).distinct(), "months", _CALENDAR_MONTHS
        )
    ]


def latest_time(df: DataFrame, time_col: str = TRANSACTION_TIME) -> datetime | None:
    """Return the maximum timestamp, including rows with a null vendor ID. Scans only ``time_col``."""
    return df.agg(F.max(time_col)).first()[0]


def get_two_latest_times(
    df: DataFrame, time_col: str = TRANSACTION_TIME
) -> tuple[datetime | None, datetime | None]:
    """Return the two latest distinct timestamps, newest first, in one pass that shuffles only per-bucket maxima.

    Timestamps are bucketed by each of the eight bytes of their hash. The hash is injective on timestamps, so the two
    latest differ in at least one byte, and each is therefore the maximum of at least one bucket.
    """
    hashed_df = df.select(time_col, xxhash64(time_col).alias("hash"))
    byte_buckets = array(
        *[
            expr(f"(shiftright(hash, {8 * byte_index}) & 255) + {256 * byte_index}")
            for byte_index in range(8)
        ]
    )
    bucket_maxima = (
        hashed_df.select(time_col, explode(byte_buckets).alias("byte"))
        .groupBy("byte")
        .agg(F.max(time_col))
        .collect()
    )
    return tuple(
        [*sorted({row[1] for row in bucket_maxima} - {None}, reverse=True), None, None][
            :2
        ]
    )


def filter_before_latest(payments: DataFrame) -> DataFrame:
    """Return the payments used for scoring: those strictly before the table's latest timestamp."""
    return filter_before(payments, latest_time(payments))


def time_bounds(
    payments: DataFrame, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a single row with the payments' time range and the anchor timestamps of the lookback windows."""
    event_time = col(TRANSACTION_TIME)
    latest = timestamp_ntz_literal(latest_time(payments))
    return payments.agg(
        F.min(event_time).alias("earliest_time"),
        F.max(event_time).alias("latest_time"),
        count_if(event_time == latest).alias("rows_at_latest"),
        F.max(when(event_time < latest, event_time)).alias("scoring_anchor"),
        F.max(when(event_time < timestamp_ntz_literal(cutoff), event_time)).alias(
            "training_anchor"
        ),
        count_if(event_time.isNull()).alias("undated_rows"),
    )


def _prune_month_partitions(payments: DataFrame, condition: Column) -> DataFrame:
    """Filter on the month partition column, if present, since Spark cannot push ``timestamp_ntz`` filters to Parquet.

    Rows from inputs without that column have a null month and are kept.
    """
    return (
        payments.filter(condition | col(TRANSACTION_MONTH).isNull())
        if TRANSACTION_MONTH in payments.columns
        else payments
    )

"""Join helpers for skewed data, where one key holds a large share of the rows.

Adaptive query execution cannot split a skewed partition when the other side comes directly from an aggregation,
or when the skew is on the nullable side of an outer join. Both are common in this project.

Thresholds default to the session settings ``spark.holdback.hotKeyRows`` and ``spark.holdback.maxBroadcastBytes``
and can be overridden per call.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdback.sources.scratch import materialize

HOT_KEY_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Only the most frequent keys are salted. Any other key holds under 1/10,000 of the rows and is joined normally.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_STORED_BYTES_PER_ROW = 16


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get("spark.holdback.hotKeyRows", str(HOT_KEY_ROWS)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a derived table is broadcast."""
    return int(
        spark.conf.get("spark.holdback.maxBroadcastBytes", str(MAX_BROADCAST_BYTES))
    )


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int | None = None
) -> dict[object, int]:
    """Map each non-null key with roughly ``hot_rows`` rows or more to the number of tasks it needs.

    The result only affects partitioning, so counts are estimated from a sample. Input small enough for a
    single task is not scanned.
    """
    hot_rows = hot_rows or get_hot_key_threshold(df.sparkSession)
    if _estimate_size_bytes(df) < hot_rows * _STORED_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_counts = (
        df.select(key).dropna().sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    top_keys = (
        key_counts.filter(col("count") >= hot_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {value: math.ceil(count / fraction / hot_rows) for value, count in top_keys}


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int | None = None,
    hot: Mapping[object, int] | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, how)``, where ``left`` may be skewed and ``right`` has few rows per key.

    For hot keys, left rows are salted and right rows are replicated once per salt. Other keys are unaffected.
    When joining ``left`` repeatedly, pass the result of ``find_hot_keys`` as ``hot`` to avoid resampling.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = find_hot_keys(left, key, hot_rows) if hot is None else hot
    if not hot:
        return left.join(right, key, how)

    is_hot = col(key).isin(*hot)
    num_salts = _salt_count(
        key, hot, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Hashing the partition ID spreads duplicate rows too. Unlike a random salt, it is stable across task retries.
    salt = pmod(xxhash64(*left.columns, spark_partition_id()), num_salts).cast("int")
    salted = left.withColumns({"_salt": salt, "_matched": lit(True)})
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined = salted.join(replicated, [key, "_salt"], how)
    if how == "right":
        # A hot key always has a match on the left, so drop replicas whose salt happened to match nothing.
        joined = joined.filter(col("_matched") | col(key).isNull() | ~is_hot)
    return joined.drop("_salt", "_matched")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join a derived lookup table that is usually small, but whose size Spark cannot know before shuffling ``df``.

    The lookup is materialized and measured first. It is broadcast if it fits; otherwise a salted join is used.
    """
    return make_lookup_joiner(materialize(lookup), key, max_bytes)(df, how)


def make_lookup_joiner(
    lookup: DataFrame, key: str, max_bytes: int | None = None
) -> Callable[..., DataFrame]:
    """Return a reusable ``(df, how)`` version of ``lookup_join`` for a materialized table, which is measured only once."""
    if _measure_size_bytes(lookup) <= (
        max_bytes or max_broadcast_bytes(lookup.sparkSession)
    ):
        return lambda df, how="inner": df.join(broadcast(lookup), key, how)
    return lambda df, how="inner": salted_join(df, lookup, key, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def exceeds_broadcast_limit(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a file-backed table is too large to broadcast."""
    return _estimate_size_bytes(table) > (
        max_bytes or max_broadcast_bytes(table.sparkSession)
    )


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_bytes: int | None = None,
) -> DataFrame:
    """Filter a large table to the keys in ``batch``, so that combining the two does not shuffle the whole table.

    This is only an optimization: the table is returned unfiltered if it is small or the keys are too large to broadcast.
    """
    max_bytes = max_bytes or max_broadcast_bytes(table.sparkSession)
    if not exceeds_broadcast_limit(table, max_bytes):
        return table
    batch_keys = materialize(batch.select(*keys).distinct())
    if _measure_size_bytes(batch_keys) > max_bytes:
        return table
    return null_safe_join(table, broadcast(batch_keys), keys, "left_semi")


def _salt_count(key: str, hot: Mapping[object, int], num_partitions: int) -> Column:
    """Return the number of salts for each row's key. Rounding up to a power of two keeps the ``isin`` checks few."""
    keys_by_salt_count = defaultdict(list)
    for value, num_tasks in hot.items():
        keys_by_salt_count[2 ** min(num_tasks, num_partitions).bit_length()].append(
            value
        )
    return coalesce(
        *[
            when(col(key).isin(values), count)
            for count, values in keys_by_salt_count.items()
        ],
        lit(1),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialized as JSON. An in-memory hash table can be a few times larger."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0

"""Peer group refund rates, used as a fallback for vendors with insufficient history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from holdback.columns import COMPANY_TYPE, HAS_ACCOUNT, HISTORICAL_RATE, SEGMENT
from holdback.config import STANDARD_POLICY
from holdback.operators.encoding import Vocabulary, unpivot_categories
from holdback.operators.skew import make_lookup_joiner
from holdback.sources.scratch import materialize

# Peer levels in fallback order, each mapped to the account column it groups by.
PEER_LEVELS = {"type": COMPANY_TYPE, "segment": SEGMENT}
GLOBAL_LEVEL = "global"
OWN_LEVEL = "own"

# Categories seen in training, given as a saved vocabulary or as an accounts table containing them.
KnownLevels = Vocabulary | DataFrame


def peer_group(level: str) -> Column:
    """Return the row's peer group at ``level`` as a struct of ``peer_level`` and ``peer_value``."""
    value = (
        col(PEER_LEVELS[level]) if level in PEER_LEVELS else lit(None).cast("string")
    )
    return struct(lit(level).alias("peer_level"), value.alias("peer_value"))


def compute_peer_refund_rates(
    members: DataFrame, levels: tuple[str, ...] = (*PEER_LEVELS, GLOBAL_LEVEL)
) -> DataFrame:
    """Compute the size and unweighted mean ``refund_rate`` of every peer group in a single aggregation.

    A null type or segment forms its own group. Members without an account count only towards the global group.
    """
    memberships = members.select(
        "refund_rate", HAS_ACCOUNT, inline(array(*map(peer_group, levels)))
    )
    return (
        memberships.filter(col(HAS_ACCOUNT) | (col("peer_level") == GLOBAL_LEVEL))
        .groupBy("peer_level", "peer_value")
        .agg(
            count("*").alias("member_count"),
            avg("refund_rate").alias("mean_refund_rate"),
        )
    )


def compute_peer_rate_by_type(members: DataFrame) -> DataFrame:
    """Compute the mean refund rate per company type."""
    return _compute_rates_for_level(members, "type")


def compute_peer_rate_by_segment(members: DataFrame) -> DataFrame:
    """Compute the mean refund rate per member segment."""
    return _compute_rates_for_level(members, "segment")


def compute_global_refund_rate(members: DataFrame) -> DataFrame:
    """Compute the mean refund rate across all members."""
    return compute_peer_refund_rates(members, (GLOBAL_LEVEL,)).select(
        "member_count", "mean_refund_rate"
    )


def peer_key(level: str) -> Column:
    """Return the row's peer group at ``level`` as a non-null JSON string, for use as a join key."""
    return to_json(peer_group(level))


def build_peer_rate_lookup(
    members: DataFrame, known_categories: KnownLevels | None = None
) -> DataFrame:
    """Build a lookup from ``peer_key`` to a ``peers`` struct of rates. Null and global groups always count as known."""
    rates = compute_peer_refund_rates(members)
    if known_categories is not None:
        categories = (
            known_categories.table(members.sparkSession)
            if isinstance(known_categories, Vocabulary)
            else unpivot_categories(known_categories)
        )
        categories = categories.distinct().replace(
            list(PEER_LEVELS.values()), list(PEER_LEVELS), "source_column"
        )
        categories = categories.toDF("peer_level", "peer_value").withColumn(
            "known", lit(True)
        )
        rates = rates.join(categories, ["peer_level", "peer_value"], "left").filter(
            "known OR peer_value IS NULL"
        )
    join_key = to_json(struct("peer_level", "peer_value"))
    return rates.drop("known").select(
        join_key.alias("peer_key"), struct("*").alias("peers")
    )


def historical_rate(
    members: DataFrame,
    known_categories: KnownLevels | None = None,
    min_transactions: int = STANDARD_POLICY.min_transactions,
) -> DataFrame:
    """Add ``historical_rate`` with its ``rate_source``, ``peer_value`` and ``peer_count``.

    Vendors with at least ``min_transactions`` use their own rate. Others fall back to the type mean, then the segment
    mean, then the global mean. Types and segments not in ``known_categories`` are skipped; by default none are.
    Category cardinality is not limited. ``members`` is read twice, so it should be materialized.
    """
    # Materialize the lookup: floating-point means recomputed for each job output could differ in the last digit.
    join_peer_rates = make_lookup_joiner(
        materialize(build_peer_rate_lookup(members, known_categories)), "peer_key"
    )
    own_rate = peer_group(OWN_LEVEL).withField("member_count", lit(1).cast("long"))
    own_rate = own_rate.withField("mean_refund_rate", col("refund_rate"))
    df = members.withColumn(
        "chosen", when(col("num_transactions") >= min_transactions, own_rate)
    )
    for level in (*PEER_LEVELS, GLOBAL_LEVEL):
        fallback_rate = when(
            col(HAS_ACCOUNT) | lit(level == GLOBAL_LEVEL), col("peers")
        )
        df = join_peer_rates(df.withColumn("peer_key", peer_key(level)), "left")
        df = df.withColumn("chosen", coalesce("chosen", fallback_rate)).drop("peers")
    return df.select(
        *members.columns,
        col("chosen.peer_level").alias("rate_source"),
        "chosen.peer_value",
        col("chosen.member_count").alias("peer_count"),
        col("chosen.mean_refund_rate").alias(HISTORICAL_RATE),
    )


def _compute_rates_for_level(members: DataFrame, level: str) -> DataFrame:
    rates = compute_peer_refund_rates(members, (level,))
    return rates.drop("peer_level").withColumnRenamed("peer_value", PEER_LEVELS[level])

"""Prefix filtering: regroup documents by their rarest shingles when common passages create oversized groups.

Order all shingles globally by descending frequency. Two sets that meet a similarity threshold share so many shingles
that the last shared one is near the end of both, and even nearer in the smaller set. Only those rare shingles need
to be joined, so boilerplate produces no candidate pairs unless it makes up nearly all of the documents. This is the
prefix filter of Bayardo et al. (2007) and Xiao et al. (2008), and it has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    desc,
    explode_outer,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from holdback.llm.tasks import apply_arrow_udf, materialize_to_parquet
from holdback.operators.skew import salted_join


def group_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each row of ``sets`` once per candidate ``group`` in which it may have a new match.

    Each row holds ``n_shingles`` 64-bit hashes in ``shingles`` and its current connected ``component``. Any two
    rows from different components with a similarity of at least ``percent`` share a group.
    """
    sets = materialize_to_parquet(
        sets.withColumn("number", monotonically_increasing_id()), "sets"
    )
    prefix_shingles = materialize_to_parquet(
        _select_prefix_shingles(sets, percent), "shingles"
    )
    member_fingerprint = struct(
        F.min("number"), count("*"), bit_xor(xxhash64("number"))
    )
    is_candidate = bool_or("suits_smaller") & (F.min("component") < F.max("component"))
    groups = (
        prefix_shingles.groupBy("group")
        .agg(member_fingerprint.alias("members"), is_candidate.alias("promising"))
        .filter("promising")
    )
    # Near duplicates share many rare shingles, so deduplicate groups that have the same members.
    groups = materialize_to_parquet(
        groups.groupBy("members").agg(F.min("group").alias("group")).select("group"),
        "groups",
    )
    return (
        salted_join(prefix_shingles.select("group", "number"), groups, "group")
        .join(sets, "number")
        .drop("number")
    )


def _select_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return, as ``group``, each shingle that could be the last one a set shares with a similar set."""
    hashes = apply_arrow_udf(
        sets, _unpack_shingle_sets, "array<bigint>", col("shingles")
    )
    shingles = sets.select(
        "number", "component", "n_shingles", explode_outer(hashes).alias("group")
    )
    shared_shingles = materialize_to_parquet(
        shingles.groupBy("group").count().filter("count > 1"), "shingles"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("number").orderBy(desc("count"), "group"))
        .cast("bigint")
    )
    ranked_df = salted_join(shingles, shared_shingles, "group").withColumn(
        "place", rank
    )
    max_overlap = col("place")
    set_size = col("n_shingles")
    in_smaller_set_prefix = (
        (100 + percent) * max_overlap >= 2 * percent * set_size
    ).alias("suits_smaller")
    return ranked_df.filter(100 * max_overlap >= percent * set_size).select(
        "group", "number", "component", in_smaller_set_prefix
    )


def _unpack_shingle_sets(sets: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in sets],
        pa.list_(pa.int64()),
    )

"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. In each iteration, a join finds the shards of every document's neighbors,
and the document proposes a move to the shard that holds most of them. Moves are accepted in order of gain, within
quotas that let two shards swap equal amounts and grow only while they have spare capacity. Isolated documents do not
affect the edge cut, so they are assigned last to balance the shards. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from holdback.llm.tasks import materialize_to_parquet, text_or_empty
from holdback.operators.ordered import assign_range_slices, with_running_aggregates
from holdback.operators.skew import salted_join, find_hot_keys
from holdback.sources.small import literal_array, create_small_df


@dataclass(frozen=True)
class ShardSettings:
    """Linked documents may fill a shard to ``1 + imbalance`` times the mean size, in at most ``steps`` iterations."""

    shards: int = 8
    imbalance: float = 0.01
    steps: int = 10

    def __post_init__(self):
        if self.shards < 1 or self.imbalance < 0:
            raise ValueError(
                "shards must be positive, and imbalance must not be negative"
            )


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for its separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def build_edges_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Build edges (``doc_id``, ``neighbour``) from each document to the smallest id with the same non-null ``key``."""
    keyed_docs = docs.select(col("doc_id").cast("bigint"), key.alias("key")).dropna()
    groups = keyed_docs.groupBy("key").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("members")
    )
    return salted_join(
        keyed_docs,
        materialize_to_parquet(groups.filter("members > 1"), "groups"),
        "key",
    ).select("doc_id", "neighbour")


def assign_shards(
    docs: DataFrame,
    raw_edges: DataFrame,
    settings: ShardSettings = ShardSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` within it to every row of ``docs``, replacing any columns with those names.

    ``raw_edges`` are undirected pairs (``doc_id``, ``neighbour``); duplicates, self-loops and unknown or null ids are
    ignored. ``size`` defaults to ``text_size()``, and values that are null or below 1 count as 1. Linked rows with
    the same id move together, and a row with a null id has no edges. Slots start at 0 in ``doc_id`` order. Documents
    are not split, so a shard can exceed its capacity by up to one document for each other shard.
    """
    size = greatest((text_size() if size is None else size).cast("bigint"), lit(1))
    edges = materialize_to_parquet(_symmetrize_edges(raw_edges), "edges")
    degrees = materialize_to_parquet(
        edges.groupBy("doc_id").agg(F.count("*").alias("degree")), "degrees"
    )
    # The iterations only need ids and sizes. The full rows are joined back at the end on a surrogate key.
    full_df = docs.select(
        col("doc_id").cast("bigint"), size.alias("size"), struct("*").alias("row")
    )
    full_df = materialize_to_parquet(
        full_df.withColumn("number", monotonically_increasing_id()), "rows"
    )
    sizes_df = materialize_to_parquet(
        full_df.drop("row").join(degrees, "doc_id", "left"), "sizes"
    )
    total_size = sizes_df.agg(F.sum("size")).first()[0] or 0

    linked_df = sizes_df.filter(isnotnull("degree"))
    isolated_df = sizes_df.filter(isnull("degree"))
    nodes = linked_df.groupBy("doc_id", "degree").agg(
        F.sum("size").alias("size"), F.min("number").alias("number")
    )
    linked_size = linked_df.agg(F.sum("size")).first()[0] or 0
    assignments = materialize_to_parquet(
        _assign_by_capacity(nodes, water_fill([0] * settings.shards, linked_size)),
        "placement",
    )
    capacity = math.ceil(total_size / settings.shards * (1 + settings.imbalance))
    # Edges are symmetric, so both endpoint columns have the same hot keys.
    hot_keys = find_hot_keys(edges, "doc_id")
    assignments = _run_label_propagation(
        assignments,
        materialize_to_parquet(
            _select_voting_edges(edges, degrees, hot_keys), "voters"
        ),
        hot_keys,
        capacity,
        settings,
    )

    allocations = water_fill(
        _compute_shard_loads(assignments, settings.shards), total_size - linked_size
    )
    assigned_df = linked_df.join(
        assignments.select("doc_id", "shard"), "doc_id"
    ).unionByName(_assign_by_capacity(isolated_df, allocations))
    ranked_df = _with_running_sum(
        assigned_df.withColumn("one", lit(1)), ["shard"], ["doc_id", "number"], "one"
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    slots_df = ranked_df.select(
        "number", "shard", (col("running_one") - 1).alias("slot")
    )
    return full_df.join(slots_df, "number").select(*input_cols, "shard", "slot")


def water_fill(loads: Sequence[int], amount: int) -> list[float]:
    """Split ``amount`` across ``loads`` so that the lowest loads rise to a common level."""
    prefix_sums = accumulate(sorted(loads))
    level = min(
        (total + amount) / count for count, total in enumerate(prefix_sums, start=1)
    )
    return [max(0.0, level - load) for load in loads]


def compute_move_quotas(
    demand: dict[tuple[int, int], int], spare_capacities: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the quota per (source, target) pair: the swapped amount plus a share of the target's spare capacity.

    If a target is over capacity, its incoming swaps are reduced by the excess.
    """
    quotas = {}
    for target, spare_capacity in enumerate(spare_capacities):
        requested = {
            source: demand[source, target]
            for source in range(len(spare_capacities))
            if (source, target) in demand
        }
        swapped = {
            source: min(amount, demand.get((target, source), 0))
            for source, amount in requested.items()
        }
        weights = (
            swapped
            if spare_capacity < 0
            else {source: requested[source] - swapped[source] for source in requested}
        )
        total_weight = max(1, sum(weights.values()))
        for source, amount in requested.items():
            quotas[source, target] = max(
                0,
                min(
                    amount,
                    swapped[source] + spare_capacity * weights[source] // total_weight,
                ),
            )
    return quotas


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.select(
        col("doc_id").cast("bigint"), col("neighbour").cast("bigint")
    ).filter("doc_id != neighbour")
    reverse_edge = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    return pairs.select(
        inline(array(struct("doc_id", "neighbour"), reverse_edge))
    ).distinct()


def _select_voting_edges(
    edges: DataFrame, degrees: DataFrame, hot_keys: dict
) -> DataFrame:
    """Select the neighbors that vote on each document's shard. Leaves only vote as the lower id of an isolated pair."""
    neighbor_degrees = degrees.select(
        col("doc_id").alias("neighbour"), col("degree").alias("their_degree")
    )
    is_pair_leader = (col("degree") == 1) & (col("neighbour") < col("doc_id"))
    edges_with_degrees = salted_join(
        salted_join(edges, degrees, "doc_id", hot=hot_keys),
        neighbor_degrees,
        "neighbour",
        hot=hot_keys,
    )
    return edges_with_degrees.filter((col("their_degree") > 1) | is_pair_leader).select(
        "doc_id", "neighbour"
    )


def _run_label_propagation(
    assignments: DataFrame,
    voting_edges: DataFrame,
    hot_keys: dict,
    capacity: int,
    settings: ShardSettings,
) -> DataFrame:
    for steps_left in reversed(range(settings.steps)):
        # Only half of the non-leaf nodes may move per iteration, to avoid oscillation. In the last one, only leaves move.
        is_eligible = (col("degree") == 1) | (
            lit(steps_left > 0) & (xxhash64("doc_id", lit(steps_left)) < 0)
        )
        proposals = materialize_to_parquet(
            _propose_moves(assignments, voting_edges, hot_keys).withColumn(
                "on_turn", is_eligible
            ),
            "requests",
        )
        flows = proposals.groupBy("shard", "target").agg(
            F.sum("size"), F.sum(when(col("on_turn"), col("size")))
        )
        flows = flows.collect()
        spare_capacities = [
            capacity - load
            for load in _compute_shard_loads(assignments, settings.shards)
        ]
        potential_quotas = compute_move_quotas(
            {(source, target): amount for source, target, amount, _ in flows},
            spare_capacities,
        )
        if (
            not flows
            or max(potential_quotas.values()) < proposals.agg(F.min("size")).first()[0]
        ):
            break
        demand = {(source, target): amount or 0 for source, target, _, amount in flows}
        moves = _select_moves_within_quota(
            proposals.filter("on_turn"),
            demand,
            compute_move_quotas(demand, spare_capacities),
        ).select("doc_id", "target")
        updated_df = assignments.join(moves, "doc_id", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        assignments = materialize_to_parquet(updated_df.drop("target"), "placement")
    return assignments


def _propose_moves(
    assignments: DataFrame, voting_edges: DataFrame, hot_keys: dict
) -> DataFrame:
    """Return documents whose ``target`` shard holds ``gain`` more of their neighbors than their current shard."""
    neighbor_shards = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    votes = salted_join(voting_edges, neighbor_shards, "neighbour", hot=hot_keys)
    vote_counts = votes.groupBy("doc_id", "target").agg(F.count("*").alias("votes"))
    current_shard_votes = F.max(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    best_target = max_by(
        "target", col("votes") + pmod(xxhash64("doc_id", "target"), 1 << 20) / (1 << 20)
    )
    by_doc = vote_counts.join(assignments, "doc_id").groupBy(
        "doc_id", "degree", "size", "shard"
    )
    return by_doc.agg(
        best_target.alias("target"),
        (F.max("votes") - current_shard_votes).alias("gain"),
    ).filter("gain > 0")


def _select_moves_within_quota(
    proposals: DataFrame, demand: dict, quotas: dict
) -> DataFrame:
    """Select the highest-gain proposals that fit each quota. The broadcast has only one row per pair of shards."""
    if quotas == demand:
        return proposals
    limits = [(*pair, quota) for pair, quota in quotas.items()]
    limits = broadcast(
        create_small_df(
            proposals.sparkSession, limits, "shard int, target int, quota bigint"
        )
    )
    candidates = proposals.join(limits, ["shard", "target"]).filter("size <= quota")
    return _with_running_sum(
        candidates, ["shard", "target"], [desc("gain"), "doc_id"], "size"
    ).filter("running_size <= quota")


def _assign_by_capacity(df: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Accumulate sizes in hash order and assign each row to the ``shard`` whose range contains its midpoint."""
    cumulative_df = _with_running_sum(df, [], [xxhash64("doc_id"), "number"], "size")
    midpoint = col("running_size") - col("size") / 2
    shard = F.size(
        F.filter(
            literal_array(accumulate(capacities[:-1]), "double"),
            lambda boundary: boundary <= midpoint,
        )
    )
    return cumulative_df.select(*df.columns, shard.alias("shard"))


def _with_running_sum(
    df: DataFrame, partition_by: list[str], order_by: list[Column | str], value_col: str
) -> DataFrame:
    return with_running_aggregates(
        assign_range_slices(df, *partition_by, *order_by),
        partition_by,
        order_by,
        [value_col],
    )


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]

"""Link matching members of arbitrarily large groups in bounded tasks, without materializing all pairs.

Each group is split into blocks. The first pass puts each block in a tile with the group's pivot (its smallest id).
This fully resolves a small group and connects most of a large group of near-duplicates at linear cost. The second
pass compares only the members not connected to the pivot against every other block. Each tile skips pairs that are
already connected and returns a spanning forest, so few edges are emitted, yet the connected components match those
of an all-pairs comparison. The second pass is quadratic for a group of dissimilar members, so callers with a better
strategy for such groups can have them returned unresolved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_subtract,
    when,
    xxhash64,
)

from holdback.llm.components import union_find
from holdback.llm.tasks import Batches, map_batches, materialize_to_parquet
from holdback.llm.text import is_run_start
from holdback.operators.skew import salted_join

# Takes a record batch and returns a vectorized predicate over pairs of its row indices.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_INTERNAL_COLUMNS = ("weight", "blocks", "pivot")


class LinkageResult(NamedTuple):
    """Edges in ``links`` (``doc_id``, ``root``) and members of unresolved oversized groups in ``crowded`` (``doc_id``)."""

    links: DataFrame
    crowded: DataFrame


def with_group_sizes(members: DataFrame) -> DataFrame:
    """Add each group's block count and pivot for ``find_spanning_edges``, dropping singleton groups.

    ``members`` has ``group``, ``doc_id`` and ``weight``, the fraction of a block that the member occupies.
    """
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("weight")).alias("blocks"),
        F.min("doc_id").alias("pivot"),
        F.count("*").alias("members"),
    )
    return salted_join(
        members,
        materialize_to_parquet(
            group_stats.filter("members > 1").drop("members"), "groups"
        ),
        "group",
    )


def find_spanning_edges(
    members: DataFrame,
    alike: PairPredicateFactory,
    max_unlinked_blocks: float = math.inf,
) -> LinkageResult:
    """Find edges that give the same connected components as testing every pair within a group with ``alike``.

    ``members`` is the output of ``with_group_sizes`` plus any columns that the predicate needs. A group is left
    unresolved if the members not linked to its pivot in the first pass fill more than ``max_unlinked_blocks``.
    """
    members = materialize_to_parquet(members, "members")
    is_pivot = col("doc_id") == col("pivot")
    block_ids = when(is_pivot, _index_range("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    exploded = members.withColumn("block", explode(block_ids)).withColumn(
        "root", col("doc_id")
    )
    initial_edges = materialize_to_parquet(
        _link_tiles(exploded, xxhash64("group", "block"), members.columns, alike),
        "links",
    )
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return LinkageResult(initial_edges.drop("group"), large_groups.select("doc_id"))

    roots = initial_edges.groupBy("group", "doc_id").agg(F.min("root").alias("root"))
    large_groups = large_groups.join(roots, ["group", "doc_id"], "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    large_groups = materialize_to_parquet(large_groups, "members")
    is_unlinked = col("root") != col("pivot")
    unlinked_blocks = (
        large_groups.filter(is_unlinked)
        .groupBy("group")
        .agg(ceil(F.sum("weight")).alias("loose_blocks"))
    )
    block_id = when(is_unlinked, _hash_bucket("loose_blocks")).otherwise(
        col("loose_blocks") + _hash_bucket("blocks")
    )
    partner_blocks = _index_range(
        col("loose_blocks") + when(is_unlinked, col("blocks")).otherwise(0)
    )
    unresolved = salted_join(
        large_groups, materialize_to_parquet(unlinked_blocks, "groups"), "group"
    )
    is_oversized = col("loose_blocks") > max_unlinked_blocks
    exploded = unresolved.filter(~is_oversized).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_key = xxhash64(
        "group", least(block_id, "partner"), greatest(block_id, "partner")
    )
    edges = initial_edges.unionByName(
        _link_tiles(exploded, tile_key, members.columns, alike)
    )
    return LinkageResult(
        edges.drop("group"), unresolved.filter(is_oversized).select("doc_id")
    )


def _hash_bucket(bucket_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), bucket_count_col)


def _index_range(stop: Column | str) -> Column:
    return sequence(lit(0), try_subtract(stop, lit(1)))


def _link_tiles(
    df: DataFrame, tile_key: Column, columns: list[str], alike: PairPredicateFactory
) -> DataFrame:
    tiled_df = df.select(tile_key.alias("tile"), "root", *columns).drop(
        *_INTERNAL_COLUMNS
    )
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "root")
    return map_batches(
        sorted_df,
        partial(_link_partition, alike),
        "group bigint, doc_id bigint, root bigint",
    )


def _link_partition(alike: PairPredicateFactory, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        initial_roots = batch["root"].to_numpy()
        roots = initial_roots[
            _find_tile_roots(batch["tile"].to_numpy(), initial_roots, alike(batch))
        ]
        edges = batch.select(["group", "doc_id"]).append_column("root", pa.array(roots))
        yield edges.filter(roots != initial_roots)


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        tile_keys = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_keys, tile_keys[-1]))
        carryover = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from carryover


def _find_tile_roots(
    tile_keys: np.ndarray, initial_roots: np.ndarray, predicate: Callable
) -> np.ndarray:
    """Return the index of the first row in each row's component. Processes all tiles at once, by increasing row offset."""
    indices = np.arange(len(tile_keys))
    roots = np.maximum.accumulate(
        np.where(is_run_start(tile_keys, initial_roots), indices, 0)
    )
    tile_ends = np.searchsorted(tile_keys, tile_keys, "right")
    for offset in count(1):
        indices = indices[indices + offset < tile_ends[indices]]
        if not len(indices):
            return roots
        candidates = indices[roots[indices] != roots[indices + offset]]
        matches = candidates[predicate(candidates, candidates + offset)]
        roots = union_find(roots, matches, matches + offset)

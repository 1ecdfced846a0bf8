"""Connected components for graphs of any size and node degree."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from holdback.llm.tasks import map_groups, materialize_to_parquet
from holdback.llm.text import factorize
from holdback.operators.skew import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest id in its component, given edges (``doc_id``, ``root``) without self-loops.

    The smallest node of a component gets no row of its own.

    Edges are partitioned by their larger id, and each task contracts its edges into star graphs. A star's centre is
    its smallest id, so the edges of even a very large star stay distributed across all tasks. Once every node has a
    single parent, pointer jumping halves the remaining path lengths in each iteration.
    """
    endpoints = greatest("doc_id", "root").alias("doc_id"), least(
        "doc_id", "root"
    ).alias("root")
    edges = materialize_to_parquet(links.select(*endpoints).distinct(), "links")
    num_edges, num_children = _count_edges_and_nodes(edges)
    while num_edges > num_children:
        edges = materialize_to_parquet(
            _contract_edges(edges, num_edges, links_per_task), "links"
        )
        num_edges, num_children = _count_edges_and_nodes(edges)
    while True:
        parents = edges.select(col("doc_id").alias("root"), col("root").alias("above"))
        with_grandparents = materialize_to_parquet(
            salted_join(edges, parents, "root", "left"), "links"
        )
        edges = with_grandparents.select(
            "doc_id", coalesce("above", "root").alias("root")
        )
        if with_grandparents.dropna().isEmpty():
            return edges


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the given index pairs and return the smallest index in each element's set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _count_edges_and_nodes(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(count("*"), count_distinct("doc_id")).first())


def _contract_edges(edges: DataFrame, num_edges: int, links_per_task: int) -> DataFrame:
    """Run one round of local star contraction. Nodes with too many parents for one task are salted across several."""
    num_partitions = math.ceil(num_edges / links_per_task)
    salt = lit(0)
    if num_partitions > 1:
        hot_nodes = materialize_to_parquet(
            edges.groupBy("doc_id").count().filter(col("count") > links_per_task),
            "crowded",
        )
        edges = edges.join(hot_nodes, "doc_id", "left")
        salt = pmod(xxhash64("root"), ceil(col("count") / links_per_task))
    partitioned = edges.select(
        "doc_id", "root", pmod(xxhash64("doc_id", salt), num_partitions).alias("part")
    )
    return map_groups(
        partitioned, ["part"], _build_star_edges, "doc_id bigint, root bigint"
    ).distinct()


def _build_star_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["doc_id"].to_numpy(), links["root"].to_numpy()])
    first_indices, codes = factorize(endpoints)
    ids = endpoints[first_indices]
    roots = ids[union_find(np.arange(len(ids)), *np.split(codes, 2))]
    return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

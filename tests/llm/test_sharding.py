import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from holdback.llm import queries
from holdback.llm.sharding import (
    ShardSettings,
    assign_shards,
    build_edges_by_key,
    water_fill,
    compute_move_quotas,
)
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    make_edge_case_rows,
)
from tests.support import configured


def make_edges_df(spark, edges):
    return create_small_df(spark, edges, "doc_id bigint, neighbour bigint")


def assert_contiguous_slots(rows):
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_water_fill_raises_lowest_loads_first():
    assert water_fill([10, 0, 4], 8) == [0, 6, 2]
    assert water_fill([10, 0, 4], 22) == [2, 12, 8]


def test_move_quotas_allow_swaps_and_split_spare_capacity():
    demand = {(0, 1): 50, (1, 0): 20, (2, 1): 10}
    assert compute_move_quotas(demand, [0, 0, 0]) == {(0, 1): 20, (1, 0): 20, (2, 1): 0}
    assert compute_move_quotas(demand, [0, 8, 0]) == {(0, 1): 26, (1, 0): 20, (2, 1): 2}
    assert compute_move_quotas(demand, [9, -5, 0]) == {
        (0, 1): 15,
        (1, 0): 20,
        (2, 1): 0,
    }
    assert compute_move_quotas(demand, [99, 99, 99]) == demand


def test_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 2, 200, 2)) for node in range(200) for _ in range(6)
    ]
    docs_df = make_corpus_df(spark, [(node, "ten bytes") for node in range(200)])
    sharded_df = assign_shards(
        docs_df, make_edges_df(spark, edges), ShardSettings(2, 0.03)
    )
    shard_by_doc = dict(sharded_df.select("doc_id", "shard").collect())
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)
    assert max(Counter(shard_by_doc.values()).values()) <= 104


@pytest.mark.parametrize("hot_rows", [50, 100_000])
def test_oversized_group_fills_one_shard_and_overflows(spark, many_slices, hot_rows):
    docs_df = make_corpus_df(
        spark, [(node, "same" if node < 200 else f"{node:04}") for node in range(400)]
    )
    with configured(spark, {"spark.holdback.hotKeyRows": str(hot_rows)}):
        rows = assign_shards(
            docs_df, build_edges_by_key(docs_df, col("text")), ShardSettings(4, 0.0)
        ).collect()
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 100)
    assert max(Counter(row.shard for row in rows if row.text == "same").values()) >= 97
    assert_contiguous_slots(rows)


def test_handles_edge_case_rows_and_invalid_edges(spark):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    edges_df = make_edges_df(
        spark, [(20, 21), (21, 20), (20, 21), (3, 3), (None, 1), (2, 999)]
    )
    sharded_df = assign_shards(docs_df, edges_df, ShardSettings(2), size=col("n_chars"))
    rows = sharded_df.collect()
    assert sharded_df.columns == [
        *(name for name in docs_df.columns if name != "shard"),
        "shard",
        "slot",
    ]
    assert to_sorted_tuples(row[:-2] for row in rows) == to_sorted_tuples(
        docs_df.drop("shard").collect()
    )
    assert len({row.shard for row in rows if row.doc_id in (20, 21)}) == 1
    assert sorted(Counter(row.shard for row in rows).values()) == [8, 9]
    assert_contiguous_slots(rows)


def test_assign_shards_handles_empty_corpus(spark):
    assert (
        assign_shards(make_corpus_df(spark, []), make_edges_df(spark, [])).collect()
        == []
    )


def test_query_colocates_duplicate_texts_in_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_fixture_rows("documents", "sf0.01")
    }
    rows = queries.balanced_shards(spark, data_dir("sf0.01")).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    )
    loads = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        loads[row.shard] += row["size"]
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted(loads) == list(range(8)) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        abs(load - loads.total() / 8) <= max(row["size"] for row in rows)
        for load in loads.values()
    )
    assert_contiguous_slots(rows)

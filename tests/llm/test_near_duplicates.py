import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from holdback.llm import queries
from holdback.llm.components import connected_components
from holdback.llm.minhash import MinHash
from holdback.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from holdback.llm.rare_shingles import group_by_rare_shingles
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import configured, get_physical_plan


def shingles(text):
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def deduplicate_brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_root, max_root = sorted([components[a], components[b]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def get_candidate_pairs(spark, shingle_sets, components):
    rows = [
        (
            i,
            components[i],
            len(shingle_set),
            np.array(sorted(shingle_set), np.int64).tobytes(),
        )
        for i, shingle_set in enumerate(shingle_sets)
    ]
    shingles_df = create_small_df(
        spark,
        rows,
        "doc_id bigint, component bigint, n_shingles bigint, shingles binary",
    )
    groups = defaultdict(list)
    for row in group_by_rare_shingles(shingles_df, 75).collect():
        groups[row.group].append(row.doc_id)
    return [
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 150, 200])
def test_minhash_estimates_correct_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    unions = np.random.default_rng(shared).integers(0, 2**64, (400, 200), np.uint64)
    n_exclusive = (200 - shared) // 2
    left, right = (
        minhash.minima(list(shingle_sets))
        for shingle_sets in (unions[:, n_exclusive:], unions[:, : 200 - n_exclusive])
    )
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    assert minhash.signatures(left).nbytes == 400 * 16 * bits
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.015)
    if shared >= 150:
        assert estimates.min() >= minhash.lowest_estimate
        assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(100, 124), 24)
    edges = [
        *pairwise(path),
        *((0, leaf) for leaf in range(1, 60)),
        *((999, leaf) for leaf in range(200, 300)),
    ]
    result_df = connected_components(
        create_small_df(spark, edges, "doc_id bigint, root bigint"), links_per_task=70
    )
    expected = [(i, 0) for i in range(1, 60)] + [(i, 100) for i in range(101, 124)]
    expected += [(i, 200) for i in [*range(201, 300), 999]]
    assert sorted((row.doc_id, row.root) for row in result_df.collect()) == expected


@pytest.mark.parametrize("block_documents", [8, 512])
def test_duplicate_groups_match_brute_force(spark, block_documents):
    texts = [apply_random_edits(prose(1, 200), seed % 9, seed) for seed in range(120)]
    for seed in range(12):
        texts.append(apply_random_edits(texts[-1] if seed else prose(2, 200), 4, seed))
    texts += [f"{prose(3, 60)} {prose(seed, 20)}" for seed in range(100, 140)]
    # Pairs exactly at the Jaccard similarity threshold and just below it.
    texts += [
        prose(4, 104),
        prose(4, 79),
        prose(5, 104),
        prose(5, 78),
        "Two Words",
        "two\twords",
        "words two",
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    result_df = find_near_duplicates(
        make_corpus_df(spark, rows), block_documents=block_documents
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        deduplicate_brute_force(rows)
    )


def test_groups_match_brute_force_when_candidates_exceed_broadcast_limit(spark):
    rows = list(
        enumerate(
            [
                *(
                    apply_random_edits(prose(seed % 5, 200), 2, seed)
                    for seed in range(20)
                ),
                *map(prose, range(10, 60)),
            ]
        )
    )
    with configured(
        spark,
        {
            "spark.holdback.maxBroadcastBytes": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert to_sorted_tuples(
            find_near_duplicates(make_corpus_df(spark, rows)).collect()
        ) == to_sorted_tuples(deduplicate_brute_force(rows))


def test_all_similar_sets_share_a_rare_shingle(spark):
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample(range(-7, 7), rng.randint(1, 12))) for _ in range(150)
    ]
    pairs = combinations(range(150), 2)
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert similar_pairs and similar_pairs <= set(
        get_candidate_pairs(spark, shingle_sets, range(150))
    )


def test_candidates_exclude_boilerplate_only_and_already_connected_pairs(spark):
    shingle_sets = [
        {*range(80), *range(100 * page, 100 * page + 20)} for page in range(1, 201)
    ]
    assert get_candidate_pairs(
        spark,
        [*shingle_sets, shingle_sets[3] | {-1}, shingle_sets[4] | {-2}],
        [*range(201), 4],
    ) == [(3, 200)]


def test_boilerplate_heavy_pages_match_brute_force(spark):
    pages = [
        f"{prose(1, 100)} {prose(seed, 12 + seed % 40)}" for seed in range(100, 260)
    ]
    texts = [
        *pages,
        *(
            apply_random_edits(page, 1 + seed % 4, seed)
            for seed, page in enumerate(pages[:60])
        ),
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    result_df = find_near_duplicates(make_corpus_df(spark, rows), block_documents=2)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        deduplicate_brute_force(rows)
    )


def test_salting_skewed_duplicate_groups_preserves_result(spark):
    texts = (
        [prose(1)] * 40
        + [apply_random_edits(prose(2), 1, seed) for seed in range(40)]
        + [prose(seed) for seed in range(3, 43)]
    )
    rows = list(enumerate([*texts, *[None] * 20]))
    with configured(spark, {"spark.holdback.hotKeyRows": "10"}):
        result_df = find_near_duplicates(
            make_corpus_df(spark, rows), block_documents=16
        )
    assert "_salt" in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        deduplicate_brute_force(rows)
    )


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, apply_random_edits(prose(3), 1, 0)),
        (31, apply_random_edits(prose(1), 1, 0)),
        (None, prose(6)),
    ]
    duplicate_to_root = {23: 22, 30: 21, 31: 20}
    expected = [
        (
            i,
            len(shingles(text)),
            duplicate_to_root.get(i, i),
            i not in duplicate_to_root,
        )
        for i, text in rows[:-1]
    ]
    expected.append((None, 116, -7, False))
    assert to_sorted_tuples(
        find_near_duplicates(make_corpus_df(spark, rows)).collect()
    ) == to_sorted_tuples(expected)

    retained_rows = {row for row in rows if row[0] not in duplicate_to_root} - {
        (21, min(prose(2), prose(3)))
    }
    assert to_sorted_tuples(
        drop_near_duplicates(make_corpus_df(spark, rows)).collect()
    ) == to_sorted_tuples(make_corpus_df(spark, retained_rows).collect())


def test_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_fixture_rows("documents")]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, data_dir()).collect()
    ) == to_sorted_tuples(deduplicate_brute_force(rows))

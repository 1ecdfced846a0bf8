"""Near-duplicate document detection using b-bit MinHash LSH.

1. The first scan computes a sketch for every document. Documents with identical shingle sets are deduplicated to
   one representative.
2. Representatives that share an LSH band are candidates. Their packed signatures are compared by popcount, and the
   pairs that may meet the similarity threshold form candidate clusters.
3. A second scan computes full shingle sets for those documents only. Edges within each candidate cluster are
   verified by exact Jaccard similarity, and the verified edges define the connected components.
4. Boilerplate can fill a band bucket or candidate cluster with dissimilar documents. To avoid an all-pairs
   comparison, these oversized groups are regrouped by their rarest shingles, which does not lose any edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from holdback.llm.components import connected_components
from holdback.llm.minhash import MinHash
from holdback.llm.rare_shingles import group_by_rare_shingles
from holdback.llm.sieve import apply_bloom_filter
from holdback.llm.tasks import (
    Batches,
    select_documents,
    map_batches,
    materialize_to_parquet,
)
from holdback.llm.text import iter_text_blocks
from holdback.llm.tiles import LinkageResult, with_group_sizes, find_spanning_edges
from holdback.operators.skew import salted_join, lookup_join, make_lookup_joiner

BLOCK_DOCUMENTS = 512

# A document with more shingles than this counts as multiple documents in a block of full shingle sets.
_SHINGLES_PER_BLOCK_SLOT = 2048
# Each block of dissimilar members replicates its group once more. Above this limit, regrouping is cheaper.
_MAX_UNLINKED_BLOCKS = 8
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Null texts and texts without words never match. Duplicate rows all get the same result. Ids are expected to be
    unique: different texts that share an id may have their components merged. A row with a null id creates no edges;
    it joins the component of a document with identical shingles, or is otherwise kept with a null component.
    ``block_documents`` limits the work per task and does not affect the result.
    """
    texts = select_documents(docs)
    sketches = materialize_to_parquet(
        map_batches(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA),
        "sketches",
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representative_ids = materialize_to_parquet(
        valid_sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "classes",
    )
    representatives = valid_sketches.join(
        representative_ids, ["doc_id", "fingerprint"]
    ).dropDuplicates(["doc_id", "fingerprint"])
    representatives = materialize_to_parquet(representatives, "representatives")

    components = representative_ids.join(
        _find_duplicate_components(texts, representatives, minhash, block_documents),
        "doc_id",
        "left",
    )
    components = components.select(
        "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )

    component_id = coalesce("component_id", "doc_id")
    return salted_join(sketches, components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate documents, returning the row with the smallest id in each component unchanged.

    If several rows share a retained id, the one whose text sorts last is kept. Rows with a null id are always kept.
    """
    id_stats = find_near_duplicates(docs, minhash).dropna().groupBy("doc_id")
    id_stats = id_stats.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    duplicates = materialize_to_parquet(
        id_stats.filter("NOT kept OR rows > 1"), "duplicates"
    )

    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    deduplicated = lookup_join(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        max_text_row = max_by("row", struct("row.text")).alias("row")
        deduplicated = deduplicated.unionByName(
            lookup_join(rows, repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(max_text_row)
        )
    return deduplicated.select("row.*")


def _find_duplicate_components(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    """Return each representative connected to a smaller id by verified edges, with the smallest id as its ``root``."""
    weight = (
        greatest(col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT, lit(1.0))
        / block_documents
    )
    weighted_sketches = representatives.drop("bands").withColumn(
        "weight", least(weight, lit(1.0))
    )
    candidates = _find_candidate_edges(representatives, minhash, block_documents)
    verified = _verify_candidate_edges(
        texts, weighted_sketches, connected_components(candidates.links), minhash
    )
    components = connected_components(verified.links)

    overflow_docs = materialize_to_parquet(
        candidates.crowded.union(verified.crowded).distinct(), "crowded"
    )
    if overflow_docs.isEmpty():
        return components
    overflow_docs = overflow_docs.join(components, "doc_id", "left").select(
        "doc_id", coalesce("root", "doc_id").alias("component")
    )
    overflow_docs = materialize_to_parquet(
        overflow_docs.join(weighted_sketches, "doc_id"), "crowded"
    )
    groups = group_by_rare_shingles(
        _materialize_shingle_sets(texts, overflow_docs, minhash), minhash.percent
    )
    overflow_result = find_spanning_edges(
        with_group_sizes(groups), partial(_make_exact_jaccard_predicate, minhash)
    )
    return connected_components(components.unionByName(overflow_result.links))


def _find_candidate_edges(
    representatives: DataFrame, minhash: MinHash, block_documents: int
) -> LinkageResult:
    buckets = representatives.select(explode("bands").alias("group"), "doc_id")
    members = with_group_sizes(buckets.withColumn("weight", lit(1 / block_documents)))
    with_signatures = members.join(
        representatives.select("doc_id", "signature"), "doc_id"
    )
    return find_spanning_edges(
        with_signatures,
        partial(_make_estimated_jaccard_predicate, minhash),
        _MAX_UNLINKED_BLOCKS,
    )


def _verify_candidate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    candidate_clusters: DataFrame,
    minhash: MinHash,
) -> LinkageResult:
    ids = candidate_clusters.select(
        col("root").alias("group"), explode(array("doc_id", "root")).alias("doc_id")
    )
    candidates = materialize_to_parquet(
        ids.dropDuplicates(["doc_id"]).join(sketches, "doc_id"), "neighbours"
    )
    members = materialize_to_parquet(with_group_sizes(candidates), "neighbours")
    return find_spanning_edges(
        _materialize_shingle_sets(texts, members, minhash),
        partial(_make_exact_jaccard_predicate, minhash),
        _MAX_UNLINKED_BLOCKS,
    )


def _materialize_shingle_sets(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add a ``shingles`` column to ``members``, an already materialized table of representatives."""
    # The Bloom filter keeps unrelated texts out of the shuffle when ``members`` is too large to broadcast.
    texts = apply_bloom_filter(texts, members, xxhash64("doc_id"))
    with_texts = make_lookup_joiner(members, "doc_id")(texts).select(
        *members.columns, "text"
    )
    with_shingles = map_batches(
        with_texts,
        partial(_compute_shingle_sets, minhash),
        f"{members.schema.toDDL()}, shingles binary",
    )
    return with_shingles.dropDuplicates(["doc_id", "fingerprint"])


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            shingle_sets = minhash.shingle_sets(block)
            min_hashes = minhash.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block.rows],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": _compute_fingerprints(shingle_sets),
                    "signature": [
                        signature.tobytes()
                        for signature in minhash.signatures(min_hashes)
                    ],
                    "bands": list(minhash.band_keys(min_hashes)),
                }
            )


def _compute_shingle_sets(minhash: MinHash, batches: Batches) -> Batches:
    """Replace each text with its shingle set, dropping fingerprint mismatches caused by joining on a duplicate id."""
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            rows, shingle_sets = batch.drop_columns("text")[
                block.rows
            ], minhash.shingle_sets(block)
            fingerprint_matches = [
                a == b
                for a, b in zip(
                    _compute_fingerprints(shingle_sets),
                    rows["fingerprint"].to_pylist(),
                    strict=True,
                )
            ]
            yield rows.append_column(
                "shingles", pa.array([shingles.tobytes() for shingles in shingle_sets])
            ).filter(fingerprint_matches)


def _make_estimated_jaccard_predicate(
    minhash: MinHash, rows: pa.RecordBatch
) -> Callable:
    signatures = np.frombuffer(
        b"".join(rows["signature"].to_pylist()), np.uint64
    ).reshape(len(rows), -1)
    return (
        lambda left, right: minhash.estimate(signatures[left], signatures[right])
        >= minhash.lowest_estimate
    )


def _make_exact_jaccard_predicate(minhash: MinHash, rows: pa.RecordBatch) -> Callable:
    is_candidate = _make_estimated_jaccard_predicate(minhash, rows)
    shingle_sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in rows["shingles"]
    ]

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = is_candidate(left, right)
        pairs = zip(left[is_match].tolist(), right[is_match].tolist(), strict=True)
        is_match[is_match] = [
            minhash.confirm(shingle_sets[i], shingle_sets[j]) for i, j in pairs
        ]
        return is_match

    return is_near_duplicate

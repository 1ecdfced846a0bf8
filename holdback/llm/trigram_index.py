"""An inverted index from trigrams to documents, stored as a table so that rules added later can reuse it.

The index is partitioned by document into segments of bounded size. Building it therefore needs no shuffle, a trigram
that occurs in every text does not become a hot key, and a query intersects posting lists within each segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from holdback.llm.tasks import (
    Batches,
    select_documents,
    map_batches,
    map_groups,
    write_and_reload,
)
from holdback.llm.text import (
    lengths_to_offsets,
    is_run_start,
    sorted_unique,
    iter_text_blocks,
)
from holdback.llm.trigram_query import Query

MAX_SEGMENT_DOCUMENTS = 2048

_MAX_SEGMENT_POSTINGS = 1 << 22
# A segment's document ids are stored under a sentinel key that cannot be a real trigram.
_DOC_IDS_KEY = -1
# Postings are stored as 16-bit document positions within the segment, or as a bitmap if that takes no more space.
_BITMAP_BYTES = MAX_SEGMENT_DOCUMENTS // 8
_POSTINGS_SCHEMA = "segment bigint, trigram int, postings binary"


@dataclass(frozen=True)
class TrigramIndex:
    """A trigram index stored at a path accessible to every executor."""

    spark: SparkSession
    path: str

    def candidates(self, queries: Mapping[str, Query]) -> DataFrame:
        """Return each ``doc_id`` that matches any query, with the names of the matching ``queries``."""
        lookup_keys = {_DOC_IDS_KEY}.union(
            *(query.trigrams() for query in queries.values())
        )
        postings = (
            self.spark.read.schema(_POSTINGS_SCHEMA)
            .parquet(self.path)
            .filter(col("trigram").isin(lookup_keys))
        )
        matches = map_groups(
            postings,
            ["segment"],
            partial(_search_segment, queries),
            "doc_id bigint, query string",
        )
        return matches.groupBy("doc_id").agg(collect_set("query").alias("queries"))


def build_trigram_index(docs: DataFrame, path: str) -> TrigramIndex:
    """Index the trigrams of every row with a non-null id. A duplicate id can be found through any of its texts."""
    write_and_reload(
        map_batches(
            select_documents(docs).dropna(), _index_partition, _POSTINGS_SCHEMA
        ),
        path,
    )
    return TrigramIndex(docs.sparkSession, path)


def extract_trigrams(text: bytes) -> np.ndarray:
    """Return the distinct trigrams of a text in ascending order."""
    codes = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    return sorted_unique(codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])


def _index_partition(batches: Batches) -> Batches:
    for segment, (doc_ids, trigram_sets) in enumerate(
        _segments(batches), TaskContext.get().partitionId() << 32
    ):
        doc_ids_entry = [_DOC_IDS_KEY], pa.array([np.array(doc_ids, "<i8").tobytes()])
        for trigrams, postings in (doc_ids_entry, *_build_posting_lists(trigram_sets)):
            keys = {
                "segment": np.full(len(trigrams), segment),
                "trigram": pa.array(trigrams, pa.int32()),
            }
            yield pa.record_batch(keys | {"postings": postings})


def _segments(batches: Batches) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    doc_ids, trigram_sets, posting_count = [], [], 0
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            for doc_id, text in zip(
                batch["doc_id"][block.rows].to_pylist(), block.texts(), strict=True
            ):
                doc_ids.append(doc_id)
                trigram_sets.append(extract_trigrams(text))
                posting_count += len(trigram_sets[-1])
                if (
                    len(doc_ids) == MAX_SEGMENT_DOCUMENTS
                    or posting_count >= _MAX_SEGMENT_POSTINGS
                ):
                    yield doc_ids, trigram_sets
                    doc_ids, trigram_sets, posting_count = [], [], 0
    if doc_ids:
        yield doc_ids, trigram_sets


def _build_posting_lists(
    trigram_sets: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the rare trigrams with their posting lists, then the frequent trigrams with their bitmaps."""
    pairs = np.concatenate(
        [
            trigrams.astype(np.int64) << 16 | pos
            for pos, trigrams in enumerate(trigram_sets)
        ]
    )
    pairs.sort()
    trigrams = (pairs >> 16).astype(np.int32)
    positions = pairs.astype("<u2")
    starts = np.flatnonzero(is_run_start(trigrams))
    counts = np.diff(starts, append=len(pairs))
    is_frequent = 2 * counts >= _BITMAP_BYTES
    in_bitmap = np.repeat(is_frequent, counts)
    yield trigrams[starts[~is_frequent]], _to_binary_array(
        positions[~in_bitmap], 2 * counts[~is_frequent]
    )

    bitmaps = np.zeros((is_frequent.sum(), MAX_SEGMENT_DOCUMENTS), bool)
    bitmaps[
        np.repeat(np.arange(len(bitmaps)), counts[is_frequent]), positions[in_bitmap]
    ] = True
    yield trigrams[starts[is_frequent]], _to_binary_array(
        np.packbits(bitmaps), np.full(len(bitmaps), _BITMAP_BYTES)
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _search_segment(queries: Mapping[str, Query], rows: pa.Table) -> pa.Table:
    postings_by_trigram = dict(
        zip(rows["trigram"].to_pylist(), rows["postings"].to_pylist(), strict=True)
    )
    doc_ids = np.frombuffer(postings_by_trigram[_DOC_IDS_KEY], "<i8")

    @cache
    def decode_postings(trigram: int) -> np.ndarray:
        encoded = postings_by_trigram.get(trigram, b"")
        if len(encoded) == _BITMAP_BYTES:
            return np.unpackbits(
                np.frombuffer(encoded, np.uint8), count=len(doc_ids)
            ).view(bool)
        return np.bincount(np.frombuffer(encoded, "<u2"), minlength=len(doc_ids)) > 0

    match_masks = np.zeros((len(queries), len(doc_ids)), bool)
    for mask, query in zip(match_masks, queries.values(), strict=True):
        mask[:] = query.evaluate(decode_postings)
    query_indices, positions = np.nonzero(match_masks)
    return pa.table(
        {
            "doc_id": doc_ids[positions],
            "query": pa.array(list(queries), pa.string()).take(query_indices),
        }
    )

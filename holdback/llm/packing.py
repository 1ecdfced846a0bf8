"""Pack tokenised documents into fixed-length training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of open bins. A chunk goes into the best-fitting bin; if none has enough capacity,
the fullest bin is emitted and replaced with a new one. Bins that are still open at the end of their partition are
merged in a small second stage. Raw text and closed sequences are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, shiftright

from holdback.llm.tasks import (
    Batches,
    select_documents,
    map_batches,
    map_groups,
    materialize_to_parquet,
)
from holdback.llm.text import iter_text_blocks
from holdback.llm.tokenizer import encoder_for, broadcast_tokenizer

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id:bigint, start:bigint, length:bigint, doc_tokens:bigint, offset:bigint>>, state string"
)
_CHUNK_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PARTITION_SHIFT = 32
_PARTITIONS_PER_MERGE = 8


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    A bin that would be emitted with more than ``max_padding`` padding tokens is first filled with the head of the
    chunk that did not fit. With ``max_padding >= length``, only documents longer than a sequence are split.
    """

    length: int = 1024
    open_windows: int = 64
    max_padding: int = 16
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_padding must not be negative"
            )


class DocumentChunk(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class SequenceBin:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    sequence_id: int
    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def add(self, chunk: DocumentChunk) -> SequenceBin:
        """Append a chunk, which must fit in the remaining capacity."""
        self.pieces.append(chunk)
        self.room -= len(chunk.ids)
        return self


class BestFitPacker:
    """Bounded-space best-fit bin packer. ``windows`` holds the open bins, fullest first."""

    def __init__(self, settings: PackingSettings, sequence_ids: Iterator[int]):
        self.windows: list[SequenceBin] = []
        self._settings = settings
        self._sequence_ids = sequence_ids

    def place(self, chunk: DocumentChunk) -> Iterator[SequenceBin]:
        """Pack a chunk of any length and yield any bins that are closed as a result."""
        while len(chunk.ids) >= self._settings.length:
            head, chunk = chunk.cut(self._settings.length)
            yield self._new_window().add(head)
        if not len(chunk.ids):
            return
        if len(self.windows) == self._settings.open_windows and self.windows[
            -1
        ].room < len(chunk.ids):
            fullest_bin = self.windows.pop(0)
            if fullest_bin.room > self._settings.max_padding:
                head, chunk = chunk.cut(fullest_bin.room)
                fullest_bin.add(head)
            yield fullest_bin
        best_idx = bisect_left(self.windows, len(chunk.ids), key=attrgetter("room"))
        target_bin = (
            self.windows.pop(best_idx)
            if best_idx < len(self.windows)
            else self._new_window()
        ).add(chunk)
        if target_bin.room:
            insort(self.windows, target_bin, key=attrgetter("room"))
        else:
            yield target_bin

    def _new_window(self) -> SequenceBin:
        return SequenceBin(next(self._sequence_ids), self._settings.length)


def merge_partial_bins(
    bins: Iterable[SequenceBin], max_padding: int
) -> list[SequenceBin]:
    """Move chunks from the emptiest bins to the fullest until at most one needs more than ``max_padding`` padding."""
    pending = sorted(bins, key=attrgetter("room", "sequence_id"))
    merged = []
    while pending:
        target_bin = pending.pop(0)
        while pending and (
            target_bin.room > max_padding
            or len(pending[-1].pieces[-1].ids) <= target_bin.room
        ):
            source_bin = pending[-1]
            head, tail = source_bin.pieces.pop().cut(target_bin.room)
            source_bin.room += len(head.ids) + len(tail.ids)
            target_bin.add(head)
            if len(tail.ids):
                source_bin.add(tail)
            elif not source_bin.pieces:
                pending.pop()
        merged.append(target_bin)
    return merged


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise documents and pack them into fixed-length sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces`` (its document chunks).
    ``ids`` holds ``settings.length`` little-endian 32-bit token ids, including padding.

    Every row of ``docs`` is treated as a document, even if its id is null or duplicated, and each of its tokens appears
    in exactly one chunk. Every document ends with ``end_id``, which is the only token of an empty or null text.
    Sequence ids are unique but not consecutive. Which documents share a sequence depends on the input partitioning.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    packed = map_batches(
        select_documents(docs),
        partial(_pack_partition, tokenizer, settings),
        _SEQUENCE_SCHEMA,
    )
    bins = materialize_to_parquet(packed, "sequences", partition_by=["state"])
    merge_key = floor(
        shiftright("sequence_id", _PARTITION_SHIFT) / _PARTITIONS_PER_MERGE
    )
    open_bins = bins.filter(col("state") == "open").withColumn("merge", merge_key)
    merged = map_groups(
        open_bins, ["merge"], partial(_merge_bin_group, settings), _SEQUENCE_SCHEMA
    )
    return bins.filter(col("state") == "closed").unionByName(merged).drop("state")


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its offsets in the document and the sequence."""
    chunks = sequences.select("sequence_id", "ids", inline("pieces"))
    start_byte = (col("offset") * _TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    num_bytes = (col("length") * _TOKEN_ID_DTYPE.itemsize).cast("int")
    return chunks.withColumn("ids", col("ids").substr(start_byte, num_bytes))


def _pack_partition(
    tokenizer: Broadcast, settings: PackingSettings, batches: Batches
) -> Batches:
    packer = BestFitPacker(
        settings, count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
    )
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            ids, doc_offsets = encoder_for(tokenizer.value).encode(
                block, settings.end_id
            )
            closed_bins = []
            for doc_id, token_ids in zip(
                batch["doc_id"][block.rows].to_pylist(),
                np.split(ids, doc_offsets[1:-1]),
                strict=True,
            ):
                # Copy the slice: a view would keep the whole block in memory for as long as its bin stays open.
                closed_bins += packer.place(
                    DocumentChunk(doc_id, 0, len(token_ids), token_ids.copy())
                )
            yield _bins_to_record_batch(closed_bins, settings, "closed")
    yield _bins_to_record_batch(packer.windows, settings, "open")


def _merge_bin_group(settings: PackingSettings, rows: pa.Table) -> pa.Table:
    bins = []
    for row in rows.to_pylist():
        seq_bin = SequenceBin(row["sequence_id"], settings.length)
        ids = np.frombuffer(row["ids"], _TOKEN_ID_DTYPE)
        for chunk in row["pieces"]:
            token_ids = ids[chunk["offset"] : chunk["offset"] + chunk["length"]]
            seq_bin.add(
                DocumentChunk(
                    chunk["doc_id"], chunk["start"], chunk["doc_tokens"], token_ids
                )
            )
        bins.append(seq_bin)
    return pa.Table.from_batches(
        [
            _bins_to_record_batch(
                merge_partial_bins(bins, settings.max_padding), settings, "closed"
            )
        ]
    )


def _bins_to_record_batch(
    bins: list[SequenceBin], settings: PackingSettings, state: str
) -> pa.RecordBatch:
    token_matrix = np.full(
        (len(bins), settings.length), settings.pad_id, _TOKEN_ID_DTYPE
    )
    chunk_metadata = []
    for ids, seq_bin in zip(token_matrix, bins, strict=True):
        offsets = accumulate(
            (len(chunk.ids) for chunk in seq_bin.pieces[:-1]), initial=0
        )
        chunk_metadata.append([])
        for chunk, offset in zip(seq_bin.pieces, offsets, strict=True):
            ids[offset : offset + len(chunk.ids)] = chunk.ids
            chunk_metadata[-1].append(
                (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
            )
    return pa.record_batch(
        {
            "sequence_id": pa.array(
                [seq_bin.sequence_id for seq_bin in bins], pa.int64()
            ),
            "n_tokens": pa.array(
                [settings.length - seq_bin.room for seq_bin in bins], pa.int64()
            ),
            "ids": pa.array([ids.tobytes() for ids in token_matrix], pa.binary()),
            "pieces": pa.array(chunk_metadata, pa.list_(_CHUNK_TYPE)),
            "state": pa.repeat(state, len(bins)),
        }
    )

"""Corpus segments for the language model: groups of whole documents, each encoded as a stream of local word ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdback.llm.array_codec import pack_arrays, unpack_arrays
from holdback.llm.ngram_trie import PAD_WORD_ID
from holdback.llm.tasks import Batches
from holdback.llm.text import factorize, iter_text_blocks

END_TOKEN_HASH = np.uint64(0)


@dataclass(frozen=True)
class Segment:
    """A group of tokenized documents. ``lengths`` holds their token counts and ``learnt`` flags the training set.

    ``stream`` starts with an end token, so every document is preceded by one. Local word ids are assigned by
    frequency within the segment, and ``homes`` holds each word's vocabulary shard.
    """

    doc_ids: pa.Array
    learnt: np.ndarray
    lengths: np.ndarray
    stream: np.ndarray
    homes: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the segment."""
        ids = self.doc_ids.fill_null(0).to_numpy().view(np.uint64)
        null_mask = np.asarray(self.doc_ids.is_null())
        return pack_arrays(
            ids, null_mask, self.learnt, self.lengths, self.stream, self.homes
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        """Deserialize a segment written by ``to_bytes``."""
        ids, null_mask, is_training, lengths, stream, shard_ids = unpack_arrays(data)
        doc_ids = pa.array(ids.astype(np.int64), mask=null_mask.astype(bool))
        return cls(
            doc_ids,
            is_training.astype(bool),
            lengths.astype(np.int64),
            stream,
            shard_ids,
        )

    def learnt_tokens(self) -> np.ndarray:
        """Return a mask of the training tokens, excluding the leading end token."""
        return np.repeat(self.learnt, self.lengths)

    def ngrams(self, word_ids: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the n-gram starting at each token but the last, truncated at an unknown word or after its document."""
        num_tokens = len(self.stream) - 1
        ids = np.pad(word_ids[self.stream], (0, order), constant_values=PAD_WORD_ID)
        columns = [ids[:num_tokens]]
        for offset in range(1, order):
            is_truncated = (columns[-1] == PAD_WORD_ID) | (columns[-1] == ids[0]) & (
                offset > 1
            )
            columns.append(
                np.where(is_truncated, PAD_WORD_ID, ids[offset : offset + num_tokens])
            )
        return columns


def split_into_segments(
    batches: Batches, target_tokens: int, num_shards: int
) -> Iterator[tuple[Segment, np.ndarray]]:
    """Yield segments of roughly ``target_tokens`` tokens, each with the hashes of its distinct words."""
    blocks = []
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            words = block.lower().words()
            rows = batch.drop_columns("text").take(np.r_[block.rows])
            blocks.append(
                (
                    rows,
                    np.diff(words.bounds) + 1,
                    np.insert(words.hashes(), words.bounds[1:], END_TOKEN_HASH),
                )
            )
            if sum(len(hashes) for _, _, hashes in blocks) >= target_tokens:
                yield _build_segment(blocks, num_shards)
                blocks = []
    if blocks:
        yield _build_segment(blocks, num_shards)


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``factorize`` to multi-column rows by packing the columns into a 64-bit composite key."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        if (int(key.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >> 64:
            key = factorize(key)[1].astype(np.uint64)
            column = factorize(column)[1]
        key *= np.uint64(int(column.max(initial=0)) + 1)
        key += column.astype(np.uint64)
    return factorize(key)


def _build_segment(blocks: list, num_shards: int) -> tuple[Segment, np.ndarray]:
    rows, lengths, hashes = zip(*blocks, strict=True)
    rows = pa.concat_batches(rows)
    hashes = np.concatenate([[END_TOKEN_HASH], *hashes])
    first_indices, codes = factorize(hashes)
    frequency_order = np.argsort(-np.bincount(codes))
    stream = np.argsort(frequency_order).astype(np.uint32)[codes]
    word_hashes = hashes[first_indices[frequency_order]]
    return (
        Segment(
            rows["doc_id"],
            np.asarray(rows["learnt"]),
            np.concatenate(lengths),
            stream,
            word_hashes % num_shards,
        ),
        word_hashes,
    )

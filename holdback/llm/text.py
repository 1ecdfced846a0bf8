"""Vectorized word splitting and 64-bit hashing over blocks of UTF-8 bytes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Sized so that the arrays computed for one block fit in the CPU cache.
BLOCK_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN_BYTES = 48


@dataclass(frozen=True)
class TextBlock:
    """Complete texts concatenated into one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        """Return each text as a separate bytes object."""
        return [self.data[start:end] for start, end in pairwise(self.bounds.tolist())]

    def lower(self) -> TextBlock:
        """Return a copy of the block with ASCII letters lowercased."""
        return replace(self, data=self.data.lower())

    def words(self) -> Spans:
        """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        raw = np.frombuffer(self.data, np.uint8)
        is_word = (raw != 32) & ((raw < 9) | (raw > 13))
        mid_word = np.zeros(len(raw) + 1, bool)
        mid_word[1:-1] = is_word[:-1] & is_word[1:]
        mid_word[self.bounds] = False
        return self.spans(
            np.flatnonzero(is_word & ~mid_word[:-1]),
            np.flatnonzero(is_word & ~mid_word[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build spans from sorted, non-empty byte ranges, which must not cross text boundaries."""
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a block. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """For each span, return the number of spans remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, reading eight bytes at a time."""
        u64_view = np.ndarray(
            (len(self.data) + 1,), "<u8", self.data + bytes(8), strides=(1,)
        )
        prefixes = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(prefixes ^ self.lengths.astype(np.uint64) * GOLDEN_RATIO)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            bytes_left = self.lengths[pending] - offset
            chunks = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[bytes_left > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending], strict=True
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the spans at ``indices`` as an Arrow string array."""
        lengths = self.lengths[indices]
        content = np.frombuffer(self.data, np.uint8)[
            expand_ranges(self.starts[indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets), pa.py_buffer(content)
        )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Group non-null texts into blocks of at most ``block_bytes``. An oversized text gets its own block."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1,
        )
        data = content[bounds[start] : bounds[end]].to_pybytes() if content else b""
        yield TextBlock(
            data, bounds[start : end + 1] - bounds[start], slice(start, end)
        )
        start = end


def hash_word_windows(words: Spans, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. N-grams are truncated at the end of their text."""
    hashes = words.hashes()
    remaining = words.remaining()
    windows = hashes.copy()
    for step in range(1, ngram_size):
        np.copyto(
            windows[:-step],
            windows[:-step] * GOLDEN_RATIO + hashes[step:],
            where=remaining[:-step] > step,
        )
    return mix64(windows)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is a bijection."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive bounds. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[bounds])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column, including the first row."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, sorted by value, and each element's integer code in that order."""
    order = np.argsort(values)
    run_starts = is_run_start(values[order])
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(run_starts, dtype=np.int32) - 1
    return order[run_starts], codes


def look_up(query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. ``keys`` must be sorted in ascending order."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)

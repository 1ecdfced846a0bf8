"""Elias-Fano encoding: sorted integers in about 2 + log2(mean gap) bits each, searchable without decoding.

Each value is split into low and high bits. The low bits are bit-packed. The high part plus the value's index gives
the position of a set bit in a bit vector. All queries are vectorized: they take and return arrays.
"""

from __future__ import annotations

import struct

import numpy as np

from holdback.llm.text import lengths_to_offsets

_HEADER = struct.Struct("<qqq")
# Lookup table from each byte value to the positions of its set bits.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.int64)
    max_value = int(values[-1]) if len(values) else 0
    low_bits = min(56, max(0, (max_value // max(1, len(values))).bit_length() - 1))
    lows = np.empty((len(values), low_bits), np.uint8)
    for bit in range(low_bits):
        lows[:, bit] = values >> bit & 1
    highs = np.zeros(64 * _count_high_words(len(values), max_value, low_bits), bool)
    highs[(values >> low_bits) + np.arange(len(values))] = True
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (highs, lows))
    return b"".join([_HEADER.pack(len(values), max_value, low_bits), *packed, bytes(8)])


class EliasFano:
    """A zero-copy view of an encoded sequence, which may be memory-mapped. Only a rank index is built in memory."""

    def __init__(self, stored: memoryview | bytes):
        self._length, self._last, self._low_bits = _HEADER.unpack_from(stored)
        num_words = _count_high_words(self._length, self._last, self._low_bits)
        self._highs = np.frombuffer(stored, "<u8", num_words, _HEADER.size)
        low_bytes = self._length * self._low_bits // 8 + 1
        self._lows = np.ndarray(
            (low_bytes,), "<i8", stored, _HEADER.size + 8 * num_words, strides=(1,)
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(num_words + 1) - self._ones_before

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, True) - positions
        ) << self._low_bits | self._low(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        clamped = np.minimum(targets, self._last)
        high = clamped >> self._low_bits
        low = clamped & (1 << self._low_bits) - 1
        # The bucket of values with this high part is delimited by two unset bits.
        left = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0
        )
        bucket_end = self._select(high, False) - high
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            too_low = self._low(mid) < low[active]
            left[active[too_low]] = mid[too_low] + 1
            right[active[~too_low]] = mid[~too_low]
            active = active[left[active] < right[active]]
        left[targets > self._last] = self._length
        return left, (left < bucket_end) & (self._low(left) == low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, set_bit: bool) -> np.ndarray:
        """Return the position of the set (or unset) bit with each zero-based rank."""
        rank_index = self._ones_before if set_bit else self._zeros_before
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        bits = self._highs[word_idx] if set_bit else ~self._highs[word_idx]
        remaining = (ranks - rank_index[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(word_idx), np.uint8)
        for half_type in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(bits.astype(half_type))
            in_upper_half = lower_count <= remaining
            remaining -= lower_count * in_upper_half
            shift = in_upper_half * np.uint8(np.iinfo(half_type).bits)
            bits = (bits >> shift).astype(half_type)
            bit_offset = bit_offset + shift
        return 64 * word_idx + bit_offset + _SET_BIT_POSITIONS[bits, remaining]


def _count_high_words(length: int, max_value: int, low_bits: int) -> int:
    return (length + (max_value >> low_bits)) // 64 + 1

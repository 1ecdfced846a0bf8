"""Shingling and MinHash sketches: LSH band keys for candidate generation, b-bit signatures for similarity estimates."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from holdback.llm.text import (
    GOLDEN_RATIO,
    TextBlock,
    lengths_to_offsets,
    mix64,
    sorted_unique,
    hash_word_windows,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for comparing documents.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. With the defaults, a pair exactly at the threshold shares no band with probability 5e-6, and
    its similarity is underestimated by more than ``deviations`` standard deviations with probability 2e-6. Both
    false negative rates drop quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    bits: int = 2
    deviations: float = 5.0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words, bands and band_rows positive"
            )
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a sketch."""
        return self.bands * self.band_rows

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity a candidate pair needs to go on to exact verification."""
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - self.deviations * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def shingle_sets(self, block: TextBlock) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text that has words but is shorter than ``shingle_words`` still produces one shingle.
        """
        words = block.lower().words()
        window_hashes = hash_word_windows(words, self.shingle_words)
        return [
            sorted_unique(
                window_hashes[
                    start : max(end - self.shingle_words + 1, min(start + 1, end))
                ]
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of MinHash values per set, with a column per permutation. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty_idx = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty_idx]
        values = np.concatenate(shingle_sets).astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(shingle_sets), self.hashes), np.uint32)
        seeds = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        for hash_idx, (mask, multiplier) in enumerate(seeds):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | np.uint32(1)
            min_hashes[non_empty_idx, hash_idx] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one row of LSH keys per sketch by hashing each band's index and its full-width MinHash values."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO
        for row in range(self.band_rows):
            keys = mix64(keys + min_hashes[:, row :: self.band_rows])
        return keys.view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` bits of each MinHash value into 64-bit words, one row per sketch."""
        fields = (
            (min_hashes & np.uint32((1 << self.bits) - 1))
            .astype(np.uint64)
            .reshape(len(min_hashes), -1, 64 // self.bits)
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions (Li and König, 2010)."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        field_lsb_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & field_lsb_mask).sum(axis=1) / self.hashes
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        if 100 * min(len(left), len(right)) < self.percent * max(len(left), len(right)):
            return False
        combined = np.concatenate([left, right])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.percent * (
            len(combined) - intersection_size
        )

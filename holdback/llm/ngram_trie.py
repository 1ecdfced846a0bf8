"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences and 8-bit quantised probabilities.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets". Each level
concatenates the successor lists of its contexts. ``pointers`` holds the start offset of each list, and ``words`` holds
the word ids offset by the last value of the previous list, which makes the whole level monotonic. A word is therefore
found by a successor search relative to its context.

Smoothing is interpolated Witten-Bell: P(w | h) = weight(h w) + backoff(h) * P(w | h without its first word), where
weight(h w) = count(h w) / (count(h) + DIVERSITY_WEIGHT * distinct successors of h) and backoff(h) is the remaining
probability. That denominator is called the context mass. The successors of a unigram or a heavy-hitter bigram span
many shards, so the mass of these contexts is aggregated across all shards before any trie is built.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from holdback.llm import elias_fano
from holdback.llm.elias_fano import EliasFano
from holdback.llm.text import lengths_to_offsets, is_run_start

PAD_WORD_ID = 0
DIVERSITY_WEIGHT = 5.0

# Maps each 8-bit code to a probability: 255 levels from 1 down to 1e-13, finest near 1, followed by 0.
PROBABILITY_CODEBOOK = np.append(10 ** (-13 * (np.arange(255) / 254) ** 2), 0.0)
_CERTAIN, _ABSENT = 0, 255
_SECTIONS_PER_LEVEL = 4


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest 8-bit code."""
    return np.rint(254 * np.sqrt(np.clip(-np.log10(probabilities) / 13, 0, 1))).astype(
        np.uint8
    )


def compute_context_mass(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Compute the Witten-Bell denominator from context counts and distinct successor counts. Unseen contexts get 1."""
    return np.maximum(counts + DIVERSITY_WEIGHT * successors, 1)


def compute_backoff_codes(kept_counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute quantised backoff weights, where ``kept_counts`` is the total count of a context's unpruned successors."""
    return quantise((masses - kept_counts) / masses)


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    global_masses: Sequence[np.ndarray],
    min_count: int,
) -> bytes:
    """Build and serialize a trie from sorted, distinct n-grams, given as one array of word ids per position.

    Shorter n-grams are right-padded with ``PAD_WORD_ID``. ``global_masses`` holds the corpus-wide context mass of each
    n-gram's first word, first two words and so on, or 0 where that context does not span shards. N-grams of order
    three or higher with a count below ``min_count`` are pruned, and their mass goes to the backoff.
    """
    levels, parents, num_contexts = [], np.zeros(len(counts), np.int32), 1
    rows = np.arange(len(counts))
    for depth, column in enumerate(ngrams):
        rows, parents = (
            rows[column[rows] != PAD_WORD_ID],
            parents[column[rows] != PAD_WORD_ID],
        )
        is_first = is_run_start(parents, column[rows])
        first_rows = rows[is_first]
        node_parents = parents[is_first]
        nodes = np.cumsum(is_first, dtype=np.int32) - 1
        node_counts = np.bincount(nodes, counts[rows])
        keep_mask = (node_counts >= min_count) | (depth < 2)
        masses = compute_context_mass(
            np.bincount(node_parents, node_counts, num_contexts),
            np.bincount(node_parents, minlength=num_contexts),
        )
        if 0 < depth <= len(global_masses):
            mass_overrides = global_masses[depth - 1][first_rows]
            masses[node_parents[mass_overrides > 0]] = mass_overrides[
                mass_overrides > 0
            ]

        weights = quantise(node_counts[keep_mask] / masses[node_parents[keep_mask]])
        backoffs = compute_backoff_codes(
            np.bincount(node_parents[keep_mask], node_counts[keep_mask], num_contexts),
            masses,
        )
        levels += _encode_level(
            node_parents[keep_mask], column[first_rows[keep_mask]], num_contexts
        )
        levels += [weights.tobytes() * (depth > 0), backoffs.tobytes() * (depth > 1)]
        rows = rows[keep_mask[nodes]]
        parents = (np.cumsum(keep_mask, dtype=np.int32) - 1)[nodes[keep_mask[nodes]]]
        num_contexts = int(keep_mask.sum())

    sections = [section + bytes(-len(section) % 8) for section in levels]
    return b"".join(
        [np.array([len(sections), *map(len, sections)], "<i8").tobytes(), *sections]
    )


class NgramTrie:
    """A view over a serialized trie, which may be memory-mapped."""

    def __init__(self, stored: memoryview | bytes):
        num_sections = int(np.frombuffer(stored, "<i8", 1)[0])
        offsets = 8 * (num_sections + 1) + lengths_to_offsets(
            np.frombuffer(stored, "<i8", num_sections, 8)
        )
        sections = [
            memoryview(stored)[start:end]
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
        self._levels = []
        for level_start in range(0, num_sections, _SECTIONS_PER_LEVEL):
            pointers, words, weights, backoffs = sections[
                level_start : level_start + _SECTIONS_PER_LEVEL
            ]
            codes = (
                np.frombuffer(section, np.uint8) for section in (weights, backoffs)
            )
            self._levels.append((EliasFano(pointers), EliasFano(words), *codes))

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the word's weight code and its context's backoff code for each n-gram position after the first.

        Sorted input is fastest, because a shared prefix is traversed only once.
        """
        codes, num_ngrams = [], len(ngrams[0])
        rows = np.arange(num_ngrams)
        contexts = np.zeros(num_ngrams, np.int64)
        for depth, (column, (pointers, words, weights, backoffs)) in enumerate(
            zip(ngrams, self._levels, strict=True)
        ):
            weight_codes = np.full(num_ngrams, _ABSENT, np.uint8)
            backoff_codes = np.full(num_ngrams, _CERTAIN, np.uint8)
            if depth > 1:
                backoff_codes[rows] = backoffs[contexts]
            is_first = is_run_start(contexts, column[rows])
            nodes = _find_child_nodes(
                pointers, words, contexts[is_first], column[rows[is_first]]
            )[np.cumsum(is_first) - 1]
            rows = rows[nodes >= 0]
            contexts = nodes[nodes >= 0]
            if depth > 0:
                weight_codes[rows] = weights[contexts]
                codes += [weight_codes, backoff_codes]
        return codes


def _encode_level(
    parents: np.ndarray, words: np.ndarray, num_contexts: int
) -> list[bytes]:
    words = words.astype(np.int64)
    deltas = np.where(is_run_start(parents), words, np.diff(words, prepend=0))
    return [
        elias_fano.encode(
            lengths_to_offsets(np.bincount(parents, minlength=num_contexts))
        ),
        elias_fano.encode(np.cumsum(deltas)),
    ]


def _find_child_nodes(
    pointers: EliasFano, words: EliasFano, contexts: np.ndarray, query_words: np.ndarray
) -> np.ndarray:
    """Return the node index of each query word under its context, or -1 if it is not found."""
    is_first = is_run_start(contexts)
    starts = pointers[contexts[is_first]]
    ends = pointers[contexts[is_first] + 1]
    bases = np.zeros(len(starts), np.int64)
    has_base = (0 < starts) & (starts < ends)
    bases[has_base] = words[starts[has_base] - 1]

    list_idx = np.cumsum(is_first) - 1
    query_idx = np.flatnonzero((starts < ends)[list_idx] & (query_words != PAD_WORD_ID))
    positions, is_match = words.successor(
        bases[list_idx[query_idx]] + query_words[query_idx].astype(np.int64)
    )
    nodes = np.full(len(contexts), -1)
    nodes[query_idx] = np.where(
        is_match & (positions < ends[list_idx[query_idx]]), positions, -1
    )
    return nodes

"""Executor-side tasks for the n-gram language model, each processing corpus segments or one model shard."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdback.llm.array_codec import pack_arrays, unpack_arrays
from holdback.llm.lm_messages import (
    MESSAGE_SCHEMA,
    scatter_requests,
    gather_responses,
    decode_messages,
    build_responses,
)
from holdback.llm.lm_segments import Segment, split_into_segments, factorize_rows
from holdback.llm.ngram_trie import (
    PAD_WORD_ID,
    PROBABILITY_CODEBOOK,
    NgramTrie,
    compute_backoff_codes,
    build_trie,
    compute_context_mass,
    quantise,
)
from holdback.llm.shared_files import (
    attempt_file_name,
    open_file,
    write_file_atomically,
    read_file,
    write_file,
)
from holdback.llm.tasks import Batches
from holdback.llm.text import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    factorize,
    look_up,
    mix64,
    is_run_start,
    segment_sums,
)
from holdback.sources.files import join_path

BIGRAM_SCHEMA = "segment string, pair bigint, word bigint, count bigint"
SUCCESSOR_SCHEMA = (
    f"{MESSAGE_SCHEMA}, pair bigint, successors bigint, kept_count bigint"
)
SCORE_SCHEMA = "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base_score double, score double"

_SEGMENT_TOKENS = 1_300_000
_WORDS_SUFFIX = ".words"
_SUCCESSORS_SUFFIX = ".successors"


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model stored in a directory accessible to all executors.

    ``tokens`` is the number of training tokens and ``words`` is the vocabulary size.
    """

    folder: str
    order: int
    min_count: int
    trie_shards: int
    vocabulary_shards: int
    tokens: int = 0
    words: int = 0

    def shard_path(self, kind: str, shard: int) -> str:
        """Return the path of a ``vocabulary``, ``successors`` or ``trie`` shard."""
        return join_path(self.folder, kind, f"{shard:08d}.bin")

    def save_heavy_pairs(self, bigrams: pa.Table) -> None:
        """Write each value column of a heavy-hitter bigram table to its own file, with the sorted ``pair`` keys."""
        keys = bigrams["pair"].to_numpy().view(np.uint64)
        sort_idx = np.argsort(keys)
        for column in bigrams.drop_columns("pair").column_names:
            write_file(
                self._heavy_path(column),
                pack_arrays(keys[sort_idx], bigrams[column].to_numpy()[sort_idx]),
            )

    def heavy_pairs(self, column: str) -> list[np.ndarray]:
        """Load the sorted heavy-hitter bigram keys and their values for ``column``."""
        return unpack_arrays(read_file(self._heavy_path(column)))

    def heavy_counts(self, bigram_keys: np.ndarray) -> np.ndarray:
        """Return the count of each bigram, or 0 if it is not a heavy hitter."""
        return look_up(bigram_keys, *self.heavy_pairs("count"))

    def heavy_masses(self, bigram_keys: np.ndarray) -> np.ndarray:
        """Return the context mass of each bigram, or 0 if it is not a heavy hitter."""
        keys, counts = self.heavy_pairs("count")
        return look_up(
            bigram_keys,
            keys,
            compute_context_mass(
                counts, look_up(keys, *self.heavy_pairs("successors"))
            ),
        )

    def _heavy_path(self, column: str) -> str:
        return join_path(self.folder, "heavy_pairs", f"{column}.bin")


class _SegmentNgrams(NamedTuple):
    """The sorted, distinct n-grams of a segment.

    ``numbers`` maps each position in the token stream to the index of the n-gram that starts there.
    ``first_words`` holds the segment-local id of each n-gram's first word, and ``homes`` holds its trie shard.
    """

    words: list[np.ndarray]
    numbers: np.ndarray
    first_words: np.ndarray
    heavy_counts: np.ndarray
    homes: np.ndarray


def ask_for_words(model: LanguageModel, segments: str, batches: Batches) -> Batches:
    """Write a partition as segments and yield vocabulary requests with each segment's words and training counts."""
    for index, (segment, hashes) in enumerate(
        split_into_segments(batches, _SEGMENT_TOKENS, model.vocabulary_shards)
    ):
        name = attempt_file_name("segment", index, ".bin")
        write_file(join_path(segments, name), segment.to_bytes())
        yield from _build_word_requests(name, segment, hashes).to_batches()


def answer_words(model: LanguageModel, training: bool, requests: pa.Table) -> pa.Table:
    """Return the id and count of each requested word, building the vocabulary shard first when training.

    An extra row with a null segment holds the shard's ``totals``: its token count and vocabulary size.
    """
    shard = requests["shard"][0].as_py()
    requests = requests.drop_null()
    (hashes, counts), sizes = decode_messages(requests, 2)
    first_idx, inverse = factorize(hashes)
    unique_hashes = hashes[first_idx]
    path = model.shard_path("vocabulary", shard)
    if training:
        counts = np.bincount(inverse, counts).astype(np.int64)
        write_file_atomically(
            path, pack_arrays(unique_hashes[counts > 0], counts[counts > 0])
        )
    vocab_hashes, counts = unpack_arrays(read_file(path))

    # Frequent words get small ids. Ids are interleaved across shards, so assigning them needs no coordination.
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    ids = PAD_WORD_ID + 1 + ranks * model.vocabulary_shards + shard
    responses = build_responses(
        requests,
        sizes,
        [
            look_up(unique_hashes, vocab_hashes, column)[inverse]
            for column in (ids, counts)
        ],
    )
    totals = pa.table({"totals": [[int(counts.sum()), len(vocab_hashes)]]})
    return pa.concat_tables([responses, totals], promote_options="default")


def resolve_words(segments: str, heavy_count: float, answers: pa.Table) -> pa.Table:
    """Write a segment's word ids and counts to a sidecar file and return its candidate heavy-hitter bigrams.

    A bigram can only be a heavy hitter if both of its words are frequent, so only those bigrams are counted.
    """
    name = answers["segment"][0].as_py()
    segment = Segment.from_bytes(read_file(join_path(segments, name)))
    ids, counts = gather_responses(answers, segment.homes, 2)
    write_file_atomically(
        join_path(segments, name + _WORDS_SUFFIX), pack_arrays(ids, counts)
    )

    is_frequent = (counts >= heavy_count)[segment.stream]
    positions = np.flatnonzero(
        is_frequent[:-1] & is_frequent[1:] & segment.learnt_tokens()
    )
    first_words = ids[segment.stream[positions]]
    keys = _hash_bigrams(first_words, ids[segment.stream[positions + 1]]).view(np.int64)
    first_idx, inverse = factorize(keys)
    bigrams = pa.table(
        {
            "pair": keys[first_idx],
            "word": first_words[first_idx].astype(np.int64),
            "count": np.bincount(inverse),
        }
    )
    rows = pa.concat_tables([pa.Table.from_pylist([{}], bigrams.schema), bigrams])
    return rows.add_column(0, "segment", pa.repeat(name, len(rows)))


def ask_for_ngrams(model: LanguageModel, segments: str, names: Batches) -> Batches:
    """Yield trie shard requests with the n-grams and training counts of the named segments."""
    for batch in names:
        for name in batch["segment"].to_pylist():
            yield from _build_ngram_requests(model, segments, name).to_batches()


def count_successors(model: LanguageModel, requests: pa.Table) -> pa.Table:
    """Compute one trie shard's partial successor counts for contexts that span multiple shards.

    Returns request messages for unigram contexts, plus one row per heavy-hitter bigram. In those rows, ``successors``
    is the number of distinct successors in this shard and ``kept_count`` is the total count of those that survive
    pruning.
    """
    shard = requests["shard"][0].as_py()
    (counts, *ngrams), _ = decode_messages(
        requests.drop_null(), 1 + model.order, _decode_ngram_request
    )
    counts, *ngrams = [column[counts > 0] for column in (counts, *ngrams[:3])]
    first_idx, inverse = factorize_rows(ngrams)
    counts, ngrams = np.bincount(inverse, counts).astype(np.int64), [
        column[first_idx] for column in ngrams
    ]
    keys = _hash_bigrams(*ngrams[:2])
    is_heavy = model.heavy_counts(keys) > 0

    # A heavy-hitter bigram appears in many shards. To avoid double counting, only the shard that its key
    # hashes to counts it as a successor of its first word.
    heavy_keys, heavy_words = model.heavy_pairs("word")
    owned_words = heavy_words[heavy_keys % model.trie_shards == shard]
    successors = np.pad(
        is_run_start(*ngrams[:2]) & ~is_heavy,
        (0, len(owned_words)),
        constant_values=True,
    )
    words = np.append(ngrams[0], owned_words)
    word_counts = np.pad(counts, (0, len(owned_words)))
    messages = _build_successor_requests(
        model, _trie_name(shard), words, word_counts, successors
    )

    is_heavy_trigram = is_heavy & (ngrams[-1] != PAD_WORD_ID) & (model.order > 2)
    keys, counts = keys[is_heavy_trigram].view(np.int64), counts[is_heavy_trigram]
    first_idx, inverse = factorize(keys)
    kept_counts = np.bincount(inverse, counts * (counts >= model.min_count)).astype(
        np.int64
    )
    bigrams = pa.table(
        {
            "pair": keys[first_idx],
            "successors": np.bincount(inverse),
            "kept_count": kept_counts,
        }
    )
    return pa.concat_tables([messages, bigrams], promote_options="default")


def ask_for_successors(model: LanguageModel, segments: str, names: Batches) -> Batches:
    """Yield requests for the distinct successor count of each word in the named segments."""
    for batch in names:
        for name in batch["segment"].to_pylist():
            ids, _ = unpack_arrays(read_file(join_path(segments, name + _WORDS_SUFFIX)))
            yield from _build_successor_requests(
                model, name, ids, np.zeros(len(ids)), np.zeros(len(ids))
            ).to_batches()


def answer_successors(
    model: LanguageModel, training: bool, requests: pa.Table
) -> pa.Table:
    """Return each requested word with its count and distinct successor count, summed over all trie shards."""
    path = model.shard_path("successors", requests["shard"][0].as_py())
    requests = requests.drop_null()
    (ids, id_deltas, *partial_counts), sizes = decode_messages(
        requests, 4, _decode_word_totals
    )
    slots = ids.astype(np.int64) // model.vocabulary_shards
    if training:
        write_file_atomically(
            path,
            pack_arrays(
                *(
                    np.bincount(slots, column).astype(np.int64)
                    for column in partial_counts
                )
            ),
        )
    return build_responses(
        requests,
        sizes,
        [id_deltas, *(totals[slots] for totals in unpack_arrays(read_file(path)))],
    )


def resolve_successors(segments: str, answers: pa.Table) -> pa.Table:
    """Write the successor counts requested by a segment or trie shard, and return a row with its name."""
    (ids, _, counts, successors), _ = decode_messages(answers, 4, _decode_word_totals)
    sort_idx = np.argsort(ids)
    path = join_path(segments, answers["segment"][0].as_py() + _SUCCESSORS_SUFFIX)
    write_file_atomically(
        path,
        pack_arrays(
            np.diff(ids[sort_idx], prepend=0), counts[sort_idx], successors[sort_idx]
        ),
    )
    return answers.select(["segment"]).slice(0, 1)


def answer_ngrams(
    model: LanguageModel, segments: str, training: bool, requests: pa.Table
) -> pa.Table:
    """Look up the weight and backoff codes of each requested n-gram, building the trie shard first when training."""
    shard = requests["shard"][0].as_py()
    requests = requests.drop_null()
    (counts, *ngrams), sizes = decode_messages(
        requests, 1 + model.order, _decode_ngram_request
    )
    first_idx, inverse = factorize_rows(ngrams)
    ngrams, path = [column[first_idx] for column in ngrams], model.shard_path(
        "trie", shard
    )
    if training:
        counts = np.bincount(inverse, counts)
        *train_ngrams, counts = [column[counts > 0] for column in (*ngrams, counts)]
        masses = [
            _load_context_masses(segments, _trie_name(shard), train_ngrams[0]),
            model.heavy_masses(_hash_bigrams(*train_ngrams[:2])),
        ]
        write_file_atomically(
            path, build_trie(train_ngrams, counts, masses, model.min_count)
        )
    with open_file(path) as source:
        codes = NgramTrie(memoryview(source.read_buffer())).look_up(ngrams)
    return build_responses(requests, sizes, [column[inverse] for column in codes])


def score_segment(model: LanguageModel, segments: str, answers: pa.Table) -> pa.Table:
    """Interpolate token probabilities from the lowest order up and sum the log10 probabilities per document."""
    name = answers["segment"][0].as_py()
    segment, ids, counts, ngrams = _load_segment(model, segments, name)
    codes = gather_responses(answers, ngrams.homes, 2 * (model.order - 1))
    is_heavy = ngrams.heavy_counts > 0
    masses = _load_context_masses(segments, name, ids)

    doc_offsets = lengths_to_offsets(segment.lengths)
    tokens = segment.stream[1:]
    probabilities = ((counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))[tokens]
    base_scores = np.add.reduceat(np.log10(probabilities), doc_offsets[:-1])
    for lag in range(model.order - 1):
        weights = PROBABILITY_CODEBOOK[codes[2 * lag]]
        backoffs = PROBABILITY_CODEBOOK[codes[2 * lag + 1]]
        # No single shard has the full count of a context that spans shards, so compute the dependent values here.
        if lag == 0:
            weights[is_heavy] = PROBABILITY_CODEBOOK[
                quantise(
                    ngrams.heavy_counts[is_heavy] / masses[ngrams.first_words[is_heavy]]
                )
            ]
            backoffs = PROBABILITY_CODEBOOK[compute_backoff_codes(counts, masses)][
                ngrams.first_words
            ]
        elif lag == 1:
            keys = _hash_bigrams(*(column[is_heavy] for column in ngrams.words[:2]))
            kept_counts = look_up(keys, *model.heavy_pairs("kept_count"))
            bigram_masses = model.heavy_masses(keys)
            backoffs[is_heavy] = PROBABILITY_CODEBOOK[
                compute_backoff_codes(kept_counts, bigram_masses)
            ]
        # At this order, the n-gram ending at a token starts ``lag`` tokens before the bigram ending at it.
        ngram_idx = ngrams.numbers[: max(0, len(tokens) - lag)]
        probabilities[lag:] = (
            weights[ngram_idx] + backoffs[ngram_idx] * probabilities[lag:]
        )
    return pa.table(
        {
            "doc_id": segment.doc_ids,
            "learnt": segment.learnt,
            "n_tokens": segment.lengths,
            "n_known": segment_sums((counts > 0)[tokens], doc_offsets),
            "base_score": base_scores,
            "score": np.add.reduceat(np.log10(probabilities), doc_offsets[:-1]),
        }
    )


def _hash_bigrams(first_words: np.ndarray, second_words: np.ndarray) -> np.ndarray:
    return mix64(first_words * GOLDEN_RATIO + second_words)


def _load_segment(
    model: LanguageModel, segments: str, name: str
) -> tuple[Segment, np.ndarray, np.ndarray, _SegmentNgrams]:
    """Load a resolved segment and return it with its word ids, word counts and distinct n-grams."""
    segment = Segment.from_bytes(read_file(join_path(segments, name)))
    ids, counts = unpack_arrays(read_file(join_path(segments, name + _WORDS_SUFFIX)))
    words = segment.ngrams(ids, model.order)
    first_idx, inverse = factorize_rows(words)
    words = [column[first_idx] for column in words]

    keys = _hash_bigrams(*words[:2])
    heavy_counts = model.heavy_counts(keys)
    if model.order > 2:
        keys[heavy_counts > 0] = _hash_bigrams(
            keys[heavy_counts > 0], words[2][heavy_counts > 0]
        )
    shard_ids = (keys % model.trie_shards).astype(np.min_scalar_type(model.trie_shards))
    return (
        segment,
        ids,
        counts,
        _SegmentNgrams(
            words, inverse, segment.stream[first_idx], heavy_counts, shard_ids
        ),
    )


def _build_word_requests(name: str, segment: Segment, hashes: np.ndarray) -> pa.Table:
    counts = np.bincount(
        segment.stream[1:][segment.learnt_tokens()], minlength=len(hashes)
    )
    return scatter_requests(
        name,
        segment.homes,
        lambda indices: pack_arrays(hashes[indices], counts[indices]),
    )


def _build_ngram_requests(model: LanguageModel, segments: str, name: str) -> pa.Table:
    segment, _, _, ngrams = _load_segment(model, segments, name)
    counts = np.bincount(
        ngrams.numbers[segment.learnt_tokens()], minlength=len(ngrams.homes)
    )
    first_words, *suffix_words = ngrams.words

    def encode_payload(indices: np.ndarray) -> bytes:
        run_starts = np.flatnonzero(is_run_start(first_words[indices]))
        runs = np.diff(
            first_words[indices[run_starts]].astype(np.int64), prepend=0
        ), np.diff(run_starts, append=len(indices))
        return pack_arrays(
            *runs, *(column[indices] for column in (counts, *suffix_words))
        )

    return scatter_requests(name, ngrams.homes, encode_payload)


def _decode_ngram_request(payload: bytes) -> list[np.ndarray]:
    """Decode n-gram counts and word columns. The first word column is run-length and delta encoded."""
    deltas, run_lengths, counts, *suffix_words = unpack_arrays(payload)
    first_words = np.cumsum(deltas).astype(np.min_scalar_type(int(deltas.sum())))
    return [counts, np.repeat(first_words, run_lengths), *suffix_words]


def _trie_name(shard: int) -> str:
    return f"trie-{shard:08d}"


def _build_successor_requests(
    model: LanguageModel,
    name: str,
    words: np.ndarray,
    counts: np.ndarray,
    successors: np.ndarray,
) -> pa.Table:
    """Aggregate partial counts and successor counts by word, and build requests for the global totals."""
    # Include ``PAD_WORD_ID`` so that a shard with no training data still gets a response.
    words = np.append(words.astype(np.int64), PAD_WORD_ID)
    first_idx, inverse = factorize(words)
    ids = words[first_idx]
    partial_counts = [
        np.bincount(inverse[:-1], column, len(ids)).astype(np.int64)
        for column in (counts, successors)
    ]

    def encode_payload(indices: np.ndarray) -> bytes:
        return pack_arrays(
            np.diff(ids[indices], prepend=0),
            *(column[indices] for column in partial_counts),
        )

    return scatter_requests(name, ids % model.vocabulary_shards, encode_payload)


def _decode_word_totals(payload: bytes) -> list[np.ndarray]:
    """Decode a payload into sorted word ids, their delta-encoded form, counts and successor counts."""
    id_deltas, counts, successors = unpack_arrays(payload)
    return [np.cumsum(id_deltas, dtype=np.int64), id_deltas, counts, successors]


def _load_context_masses(segments: str, name: str, words: np.ndarray) -> np.ndarray:
    """Load the context mass of each word. The named segment or trie shard must already have requested these words."""
    ids, _, counts, successors = _decode_word_totals(
        read_file(join_path(segments, name + _SUCCESSORS_SUFFIX))
    )
    return look_up(
        words.astype(np.int64), ids, compute_context_mass(counts, successors)
    )

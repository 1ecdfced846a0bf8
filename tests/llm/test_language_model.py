import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdback.llm import elias_fano, queries
from holdback.llm.array_codec import pack_arrays, unpack_arrays
from holdback.llm.language_model import (
    load_language_model,
    score_documents,
    train_and_score,
)
from holdback.llm.lm_segments import factorize_rows
from holdback.llm.ngram_trie import DIVERSITY_WEIGHT, PROBABILITY_CODEBOOK, quantise
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    make_edge_case_rows,
    prose,
    split_words,
)

END = None


def quantised(probability):
    return PROBABILITY_CODEBOOK[quantise(np.float64(probability))]


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order=3, min_count=2, stored=quantised):
        self.order = order
        self.unigrams = Counter()
        successors = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                self.unigrams[token] += 1
                for start in range(len(history)):
                    successors[history[start:]][token] += 1
        self.total = self.unigrams.total()
        self.weights = {}
        self.backoffs = {}
        for context, counts in successors.items():
            denominator = counts.total() + DIVERSITY_WEIGHT * len(counts)
            retained_weights = {
                token: count / denominator
                for token, count in counts.items()
                if len(context) == 1 or count >= min_count
            }
            for token, weight in retained_weights.items():
                self.weights[context, token] = stored(weight)
            self.backoffs[context] = stored(1 - sum(retained_weights.values()))

    def steps(self, text):
        tokens = [END, *split_words(text, lower=True), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.unigrams[token] + 0.5) / (
                self.total + 0.5 * (len(self.unigrams) + 1)
            )
        lower_order = self.probability(history[1:], token)
        return (
            self.weights.get((history, token), 0)
            + self.backoffs.get(history, 1) * lower_order
        )

    def scores(self, text):
        ngrams = self.steps(text)
        n_known = sum(token in self.unigrams for _, token in ngrams)
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        return (
            len(ngrams),
            n_known,
            base_score,
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(actual, model, rows):
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    )
    expected = sorted((str(doc_id), *model.scores(text)) for doc_id, text in rows)
    assert actual == [pytest.approx(row) for row in expected]


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**62), max_size=200),
    st.lists(st.integers(0, 400), max_size=20),
)
def test_elias_fano_access_and_successor(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2.1 + math.log2(256)


@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70_000), max_size=9),
        max_size=4,
    )
)
def test_packed_arrays_round_trip(lists):
    assert [
        array.tolist()
        for array in unpack_arrays(
            pack_arrays(*(np.array(v, np.uint64) for v in lists))
        )
    ] == lists


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 7, 2**31, 2**40, 2**63])] * 4), min_size=1
    )
)
def test_factorize_rows_distinguishes_large_ids(rows):
    first_indices, codes = factorize_rows(list(np.array(rows, np.uint64).T))
    assert [rows[i] for i in first_indices] == sorted(set(rows)) and [
        rows[i] for i in first_indices[codes]
    ] == rows


def test_smoothed_probabilities_sum_to_one_within_quantisation_error():
    texts = [prose(seed % 30, 40) for seed in range(40)]
    for model, tolerance in [
        (ReferenceLanguageModel(texts, stored=float), 1e-9),
        (ReferenceLanguageModel(texts), 0.03),
    ]:
        for history, _ in model.steps(texts[0]):
            total = sum(
                model.probability(history, token)
                for token in [*model.unigrams, "unknown"]
            )
            assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize(
    ("order", "min_count", "shard_bytes", "heavy_pair_count"),
    [(2, 2, 10**9, 4), (3, 2, 50_000, 4), (4, 1, 200_000, 7)],
)
def test_scores_match_reference_model_in_training_and_inference(
    spark, tmp_path, order, min_count, shard_bytes, heavy_pair_count
):
    rows = [*make_edge_case_rows(), (40, f"{prose(1, 30).upper()} new {prose(4, 30)}")]
    settings = order, min_count, shard_bytes, heavy_pair_count
    _, scores_df = train_and_score(
        make_corpus_df(spark, rows), str(tmp_path), col("doc_id") != 40, *settings
    )
    reference_model = ReferenceLanguageModel(
        [text for i, text in rows if i not in (None, 40)], order, min_count
    )
    assert_scores(scores_df.collect(), reference_model, rows)

    unseen_rows = [
        (1, prose(99)),
        (2, f"w5 w6 w7 unseen w8 w9 w3 {prose(4)}"),
        (3, None),
    ]
    model = load_language_model(spark, str(tmp_path))
    assert_scores(
        score_documents(
            make_corpus_df(spark, unseen_rows), model, shard_text_bytes=20
        ).collect(),
        reference_model,
        unseen_rows,
    )


def test_heavy_pair_threshold_does_not_affect_scores(spark, tmp_path):
    texts = (
        ["all rights reserved"] * 30
        + [f"so very w{number % 17}" for number in range(25)]
        + [""] * 25
    )
    rows = [
        *enumerate(texts),
        (-1, "all rights w3"),
        (-2, "so very new"),
        (-3, "so very w16 all rights reserved"),
    ]
    docs_df = make_corpus_df(spark, rows)
    train_filter = col("doc_id") >= 0
    results = []
    for heavy_pair_count in (1, 25, 10**9):
        model_dir = str(tmp_path / str(heavy_pair_count))
        _, scores_df = train_and_score(
            docs_df,
            model_dir,
            train_filter,
            shard_text_bytes=200,
            heavy_pair_count=heavy_pair_count,
        )
        results.append(sorted(scores_df.collect()))
    assert results[0] == results[1] == results[2]
    assert_scores(results[0], ReferenceLanguageModel(texts), rows)


def test_heavy_pair_successors_are_balanced_across_shards(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, [(number, f"so very w{number}") for number in range(8000)]
    )
    train_and_score(
        docs_df,
        str(tmp_path),
        min_count=1,
        shard_text_bytes=14_000,
        heavy_pair_count=1000,
    )
    shard_sizes = [shard.stat().st_size for shard in (tmp_path / "trie").iterdir()]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_training_on_empty_corpus(spark, tmp_path):
    model, scores_df = train_and_score(make_corpus_df(spark, []), str(tmp_path))
    assert scores_df.collect() == []
    assert score_documents(
        make_corpus_df(spark, [(1, "two words")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    with pytest.raises(FileExistsError):
        train_and_score(make_corpus_df(spark, []), str(tmp_path))


def test_query_trains_on_four_of_five_folds(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_fixture_rows("documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    actual = queries.language_model_scores(spark, data_dir()).collect()
    assert_scores(actual, reference_model, rows)
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference_model.total}
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0

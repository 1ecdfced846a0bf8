"""Train an n-gram language model on a corpus and score documents with it.

A text's tokens are its words, with A-Z lowercased, followed by an end token. The model grows with the corpus, so it is
sharded rather than broadcast. Each corpus segment makes three rounds of requests to the shards:

1. Its distinct words go to the vocabulary shards, which return an id and a count.
2. Its distinct n-grams go to the trie shard of their leading bigram, which returns probability codes. The n-grams of
   a hot bigram would skew that shard, so they are distributed by their third word.
3. Its word ids go to the successor shards, which return the number of distinct words that follow each.

Requests include their counts in the training text. During training, a shard first builds its file from them, so the
same messages serve both training and scoring. A message batches all of one segment's entries for one shard, at a few
bytes per entry, and a frequent word or n-gram costs one entry per segment. The trie shards read their requests twice:
first to compute partial successor counts for each word and hot bigram, then to build the trie from the global totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, pmod, xxhash64

from holdback.llm import lm_tasks
from holdback.llm.lm_messages import MESSAGE_SCHEMA
from holdback.llm.lm_tasks import LanguageModel
from holdback.llm.tasks import (
    select_documents,
    map_batches,
    map_groups,
    map_partitions,
    pin_shuffle,
    materialize_to_parquet,
)
from holdback.sources.files import HadoopFolder
from holdback.sources.scratch import create_scratch_folder

SHARD_TEXT_BYTES = 6 << 20
HOT_BIGRAM_THRESHOLD = 250_000
MAX_HOT_BIGRAMS = 1_000_000

_TRIES_PER_VOCABULARY_SHARD = 4
_METADATA_FILE = "model.json"


def train_and_score(
    docs: DataFrame,
    folder: str,
    train_filter: Column | None = None,
    order: int = 3,
    min_count: int = 2,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    heavy_pair_count: int = HOT_BIGRAM_THRESHOLD,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows matching ``train_filter``, save it to an empty folder, and score all rows with it.

    The output is that of ``score_documents`` plus a ``learnt`` column. Duplicate rows count each time, and with no
    training data every score is 0. N-grams of three or more words are pruned below ``min_count``. The model has one
    trie shard per ``shard_text_bytes`` of text. A bigram is hot if it occurs at least ``heavy_pair_count`` times and
    at least once per ``MAX_HOT_BIGRAMS`` tokens. Neither sharding setting affects the scores.
    """
    model_folder = HadoopFolder(docs.sparkSession, folder)
    if order < 2:
        raise ValueError("order must be at least 2")
    if model_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    texts = select_documents(
        docs,
        (lit(True) if train_filter is None else train_filter)
        .eqNullSafe(True)
        .alias("learnt"),
    )
    num_shards = _estimate_shard_count(texts, shard_text_bytes)
    initial_model = LanguageModel(
        folder,
        order,
        min_count,
        num_shards,
        math.ceil(num_shards / _TRIES_PER_VOCABULARY_SHARD),
    )
    exchange = _ShardExchange(docs.sparkSession, training=True, copies=1)

    word_responses = exchange.words(initial_model, texts)
    num_tokens, vocab_size = word_responses.agg(
        F.sum(col("totals")[0]), F.sum(col("totals")[1])
    ).first()
    model = replace(initial_model, tokens=num_tokens, words=vocab_size)
    hot_threshold = max(heavy_pair_count, math.ceil(num_tokens / MAX_HOT_BIGRAMS))
    resolved = exchange.resolve(word_responses, hot_threshold)
    bigram_counts = (
        resolved.dropna().groupBy("pair", "word").agg(F.sum("count").alias("count"))
    )
    model.save_heavy_pairs(
        bigram_counts.filter(col("count") >= hot_threshold).toArrow()
    )

    scores = materialize_to_parquet(exchange.scores(model, resolved), "scores")
    model_folder.publish_json(_METADATA_FILE, asdict(model))
    return model, scores


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a trained model from its folder."""
    return LanguageModel(
        **HadoopFolder(spark, folder).read_json(_METADATA_FILE) | {"folder": folder}
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability of its text as ``score``.

    ``base_score`` is the log10 probability under the unigram model, with add-0.5 smoothing and one extra entry for
    all unknown words. An empty or null text is just the end token. Each input row produces one output row, even with
    a null or duplicate id. If the corpus is larger than the model's, several tasks serve each shard.
    """
    texts = select_documents(docs, lit(False).alias("learnt"))
    copies = math.ceil(
        _estimate_shard_count(texts, shard_text_bytes) / model.trie_shards
    )
    exchange = _ShardExchange(docs.sparkSession, training=False, copies=copies)
    return exchange.scores(
        model, exchange.resolve(exchange.words(model, texts), math.inf)
    ).drop("learnt")


def _estimate_shard_count(texts: DataFrame, shard_text_bytes: int) -> int:
    return math.ceil(
        (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / shard_text_bytes
    )


class _ShardExchange:
    """Runs the Spark jobs that exchange messages between a corpus and a model. Segments are staged in shared storage."""

    def __init__(self, spark: SparkSession, training: bool, copies: int):
        self._spark = spark
        self._training = training
        self._copies = copies
        self._segments = create_scratch_folder(spark, "segments")

    def words(self, model: LanguageModel, texts: DataFrame) -> DataFrame:
        """Split the texts into segments and return the vocabulary shards' responses for their words."""
        requests = map_batches(
            texts,
            partial(lm_tasks.ask_for_words, model, self._segments),
            MESSAGE_SCHEMA,
        )
        handler = partial(lm_tasks.answer_words, model)
        schema = f"{MESSAGE_SCHEMA}, totals array<bigint>"
        return materialize_to_parquet(
            self._to_shards(
                materialize_to_parquet(requests, "requests"),
                model.vocabulary_shards,
                handler,
                schema,
            ),
            "answers",
        )

    def resolve(self, word_responses: DataFrame, hot_threshold: float) -> DataFrame:
        """Route responses to their segments. Return one row per segment, plus its counts of candidate hot bigrams."""
        resolve_fn = partial(lm_tasks.resolve_words, self._segments, hot_threshold)
        return materialize_to_parquet(
            map_groups(
                word_responses.drop("totals").dropna(),
                ["segment"],
                resolve_fn,
                lm_tasks.BIGRAM_SCHEMA,
            ),
            "pairs",
        )

    def scores(self, model: LanguageModel, resolved: DataFrame) -> DataFrame:
        """Look up each segment's n-grams and score its documents from the responses."""
        segment_names = resolved.filter(isnull("pair")).select("segment")
        # Each row represents a whole segment, so parallelism must be based on row count rather than data size.
        segment_names = segment_names.repartition(max(1, segment_names.count()))
        ngram_requests = map_batches(
            segment_names,
            partial(lm_tasks.ask_for_ngrams, model, self._segments),
            MESSAGE_SCHEMA,
        )
        ngram_requests = self._dealt(ngram_requests, model.trie_shards)
        successor_requests = map_batches(
            segment_names,
            partial(lm_tasks.ask_for_successors, model, self._segments),
            MESSAGE_SCHEMA,
        )
        if self._training:
            ngram_requests = pin_shuffle(ngram_requests)
            successor_requests = successor_requests.unionByName(
                self._count_successors(model, ngram_requests)
            )
        self._resolve_successors(model, successor_requests)

        handler = partial(lm_tasks.answer_ngrams, model, self._segments, self._training)
        responses = map_partitions(ngram_requests, handler, MESSAGE_SCHEMA)
        return map_groups(
            responses,
            ["segment"],
            partial(lm_tasks.score_segment, model, self._segments),
            lm_tasks.SCORE_SCHEMA,
        )

    def _count_successors(self, model: LanguageModel, requests: DataFrame) -> DataFrame:
        """Save hot bigram successor counts, summed across trie shards, and return those shards' word-level messages."""
        partial_counts = map_partitions(
            requests,
            partial(lm_tasks.count_successors, model),
            lm_tasks.SUCCESSOR_SCHEMA,
        )
        partial_counts = materialize_to_parquet(partial_counts, "successors")
        sums = [F.sum(name).alias(name) for name in ("successors", "kept_count")]
        model.save_heavy_pairs(
            partial_counts.dropna(subset="pair").groupBy("pair").agg(*sums).toArrow()
        )
        return partial_counts.select("segment", "shard", "payload").dropna()

    def _resolve_successors(self, model: LanguageModel, requests: DataFrame) -> None:
        """Write one file per segment and trie shard with the successor totals of the words it requested."""
        responses = self._to_shards(
            requests,
            model.vocabulary_shards,
            partial(lm_tasks.answer_successors, model),
        )
        map_groups(
            responses,
            ["segment"],
            partial(lm_tasks.resolve_successors, self._segments),
            "segment string",
        ).count()

    def _to_shards(
        self,
        requests: DataFrame,
        num_shards: int,
        handler: Callable,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        return map_groups(
            self._dealt(requests, num_shards),
            ["task"],
            partial(handler, self._training),
            schema,
        )

    def _dealt(self, requests: DataFrame, num_shards: int) -> DataFrame:
        """Repartition the requests into one partition per ``task``, each serving a single shard."""
        if self._training:
            # A shard must be written even if it receives no requests.
            all_shards = self._spark.range(num_shards, numPartitions=1).select(
                col("id").cast("int").alias("shard")
            )
            requests = requests.unionByName(all_shards, allowMissingColumns=True)
        # Hash partitioning would assign several shards to some tasks and none to others.
        task_id = (
            col("shard") * self._copies + pmod(xxhash64("segment"), self._copies)
        ).cast("int")
        return requests.withColumn("task", task_id).repartitionById(
            num_shards * self._copies, "task"
        )

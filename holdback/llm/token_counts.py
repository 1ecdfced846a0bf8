"""Count tokens per document without materializing token ids.

Each distinct pre-token in the corpus is tokenized once. Its token count (``pieces``) is joined to the per-document
pre-token frequencies, and the products are summed. To avoid skew, the join is split by frequency: a bounded number
of common pre-tokens, which would be hot keys, are broadcast and joined map-side, and only the rest are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log2,
    sequence,
    when,
)

from holdback.llm.tasks import (
    Batches,
    select_documents,
    map_batches,
    materialize_to_parquet,
)
from holdback.llm.text import GOLDEN_RATIO, Spans, factorize, look_up, iter_text_blocks
from holdback.llm.tokenizer import encoder_for, broadcast_tokenizer

MAX_COMMON_PRETOKENS = 1 << 18

_FREQUENCY_SCHEMA = (
    "doc_id bigint, version int, pretoken string, frequency int, n_bytes int"
)
_PRETOKENS_PER_MERGE = 1 << 19


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    common_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    BOS and EOS tokens are not added, and a special token within a text counts as one token. An empty or null text
    has zero tokens. Each input row produces one output row, even if its id is null or duplicated.
    ``common_pretokens`` limits the broadcast size and does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = select_documents(docs).withColumn("version", F.hash("text"))
    vocabulary = materialize_to_parquet(
        build_pretoken_vocabulary(texts, tokenizer), "pretokens"
    )
    common = spark.sparkContext.broadcast(
        _collect_common_pretokens(vocabulary, common_pretokens)
    )
    frequencies = map_batches(
        texts,
        partial(_count_pretokens_per_document, tokenizer, common),
        _FREQUENCY_SCHEMA,
    )

    # Each document's summary row has a null pre-token and never matches. Salt the join key to avoid null skew.
    salt = when(col("pretoken").isNull(), F.hash("doc_id", "version")).otherwise(0)
    token_counts = vocabulary.select(
        "pretoken", "pieces", isnull("pretoken").cast("int").alias("spread")
    )
    joined = frequencies.withColumn("spread", salt).join(
        token_counts, ["pretoken", "spread"], "left"
    )
    totals = joined.groupBy("doc_id", "version").agg(
        F.max("n_bytes").cast("bigint").alias("n_bytes"),
        F.sum(col("frequency").cast("bigint") * coalesce("pieces", lit(1))).alias(
            "tokens"
        ),
        count("n_bytes").alias("copies"),
    )
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(
        "doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens")
    )


def build_pretoken_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus frequency (``occurrences``) and token count (``pieces``)."""
    partial_counts = map_batches(
        texts.select("text"),
        partial(_occurrences, tokenizer),
        "pretoken string, occurrences bigint",
    )
    totals = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        totals,
        partial(_with_token_counts, tokenizer),
        "pretoken string, occurrences bigint, pieces int",
    )


def _collect_common_pretokens(
    vocabulary: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes of at most ``limit`` of the most frequent pre-tokens, with their token counts."""
    frequency_bucket = floor(log2("occurrences") * 4)
    min_bucket, running_total = float("inf"), 0
    for bucket, bucket_size in sorted(
        vocabulary.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += bucket_size
        if running_total > limit:
            break
        min_bucket = bucket
    common = vocabulary.filter(frequency_bucket >= min_bucket).select(
        "pretoken", "pieces"
    )
    table = map_batches(common, _hash_pretokens, "hash bigint, pieces int").toArrow()
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["pieces"].to_numpy()[order]


def _occurrences(tokenizer: Broadcast, batches: Batches) -> Batches:
    pre_tokenizer = encoder_for(tokenizer.value).pre_tokenizer
    pending = []
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            pretokens = pre_tokenizer.split(block)
            hashes = pretokens.hashes()
            unique_indices, codes = factorize(hashes)
            pending.append(
                (
                    hashes[unique_indices],
                    pretokens.strings(unique_indices),
                    np.bincount(codes),
                )
            )
            if sum(len(part[0]) for part in pending) >= _PRETOKENS_PER_MERGE:
                yield _merge_pretoken_counts(pending)
                pending = []
    if pending:
        yield _merge_pretoken_counts(pending)


def _merge_pretoken_counts(
    partial_counts: list[tuple[np.ndarray, pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    hashes, pretokens, counts = zip(*partial_counts, strict=True)
    unique_indices, codes = factorize(np.concatenate(hashes))
    occurrences = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
    return pa.record_batch(
        {
            "pretoken": pa.concat_arrays(pretokens).take(unique_indices),
            "occurrences": occurrences,
        }
    )


def _with_token_counts(tokenizer: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "pieces",
            pa.array(encoder_for(tokenizer.value).piece_counts(batch["pretoken"])),
        )


def _hash_pretokens(batches: Batches) -> Batches:
    for batch in batches:
        for block in iter_text_blocks(batch["pretoken"]):
            hashes = block.spans(block.bounds[:-1], block.bounds[1:]).hashes()
            yield pa.record_batch(
                {"hash": hashes.view(np.int64), "pieces": batch["pieces"][block.rows]}
            )


def _count_pretokens_per_document(
    tokenizer: Broadcast, common: Broadcast, batches: Batches
) -> Batches:
    """For each document, yield a summary row with the token total of its common pre-tokens and a row per rare one."""
    pre_tokenizer = encoder_for(tokenizer.value).pre_tokenizer
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            keys = batch.select(["doc_id", "version"])[block.rows]
            pretokens = pre_tokenizer.split(block)
            hashes = pretokens.hashes()
            doc_indices = pretokens.owners()
            unique_indices, codes = factorize(hashes)
            token_counts = look_up(hashes[unique_indices], *common.value)[codes]
            null_pretokens = pa.nulls(len(block), pa.string())
            n_bytes = pa.array(np.diff(block.bounds), pa.int32())
            yield _build_frequency_rows(
                keys,
                null_pretokens,
                np.bincount(doc_indices, token_counts, len(block)),
                n_bytes,
            )
            yield _build_rare_pretoken_rows(
                keys, pretokens, hashes, doc_indices, np.flatnonzero(token_counts == 0)
            )


def _build_rare_pretoken_rows(
    keys: pa.RecordBatch,
    pretokens: Spans,
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    rare_indices: np.ndarray,
) -> pa.RecordBatch:
    unique_indices, codes = factorize(
        hashes[rare_indices]
        + doc_indices[rare_indices].astype(np.uint64) * GOLDEN_RATIO
    )
    indices = rare_indices[unique_indices]
    null_sizes = pa.nulls(len(indices), pa.int32())
    return _build_frequency_rows(
        keys.take(doc_indices[indices]),
        pretokens.strings(indices),
        np.bincount(codes),
        null_sizes,
    )


def _build_frequency_rows(
    keys: pa.RecordBatch, pretokens: pa.Array, counts: np.ndarray, n_bytes: pa.Array
) -> pa.RecordBatch:
    columns = [*keys.columns, pretokens, pa.array(counts.astype(np.int32)), n_bytes]
    return pa.record_batch(
        columns, names=[*keys.schema.names, "pretoken", "frequency", "n_bytes"]
    )

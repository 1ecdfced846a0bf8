"""Named corpus queries, each applying one operator to a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    sha2,
    size,
    transform,
    unhex,
)

from holdback.llm.decontamination import find_contamination
from holdback.llm.language_model import train_and_score
from holdback.llm.near_duplicates import find_near_duplicates
from holdback.llm.packing import pack_sequences, explode_chunks
from holdback.llm.quality import calibrate
from holdback.llm.secret_scan import BASE_RULES, LISTING_RULES, find_secrets
from holdback.llm.sharding import assign_shards, build_edges_by_key, text_size
from holdback.llm.tables import read_table
from holdback.llm.tasks import select_documents, materialize_to_parquet
from holdback.llm.token_counts import count_tokens
from holdback.llm.token_store import write_tokens
from holdback.llm.web_archive import write_archive
from holdback.sources.scratch import create_scratch_folder

TOKEN_LIMIT = 512
STORED_END_ID = 2
FOLDS, HELD_OUT_FOLD = 5, 1


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using thresholds calibrated for its language."""
    docs = read_table(spark, data_dir, "documents")
    results = calibrate(docs, read_table(spark, data_dir, "labels")).judge(docs)
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *signal_cols, "base_failed", "kept", "reason")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and return the matching records."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages, create_scratch_folder(spark, "archive"))
    records = archive.fetch(archive.index.of_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    digests = crc32("text").alias("text_crc32"), unhex(md5("text")).alias("text_md5")
    texts = select_documents(read_table(spark, data_dir, "documents"))
    docs = materialize_to_parquet(
        texts.select("doc_id", text_size().alias("size"), *digests), "sizes"
    )
    sharded_df = assign_shards(
        docs, build_edges_by_key(docs, col("text_md5")), size=col("size")
    )
    # Adding a shard recomputes a size-balanced layout from scratch, so grown_shard is unknown.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four fifths of the corpus."""
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model, scores = train_and_score(
        read_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "model"),
        ~is_held_out,
    )
    return scores.select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and benchmark item, with how much of it matched and was edited."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.withColumn("contaminated", lit(True))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    return list_packed_chunks(
        pack_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to seekable files, read them back, and return each document's offset and checksum."""
    token_store = write_tokens(
        read_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "tokens"),
        STORED_END_ID,
    )
    return token_store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is retained after deduplication."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), LISTING_RULES).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def list_packed_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its token ids and their checksum."""
    return explode_chunks(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


QUERIES = (
    token_counts,
    quality_rules,
    web_archive,
    balanced_shards,
    language_model_scores,
    benchmark_leaks,
    sequence_packing,
    token_files,
    near_duplicates,
    secret_scan,
)

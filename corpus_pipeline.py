"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to Parquet and reloaded, so an
executor failure recomputes at most part of one stage. A stage's table is deleted once the next stage completes.

Every stage processes texts without truncation and returns an empty table for empty input. All stages except the
last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdback.llm.decontamination import drop_contaminated_documents
from holdback.llm.near_duplicates import drop_near_duplicates
from holdback.llm.packing import pack_sequences
from holdback.llm.quality import calibrate
from holdback.llm.queries import list_packed_chunks
from holdback.llm.secret_scan import redact_secrets
from holdback.llm.tables import read_table
from holdback.llm.tasks import write_and_reload
from holdback.sources.files import HadoopFolder, join_path
from holdback.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, with thresholds calibrated on the labelled subset.

    Null and empty texts are dropped. Duplicate rows get the same result, and a null language is its own stratum.
    """
    return calibrate(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    One row is kept per id. Rows with a null id are kept, and texts without words are not treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names or units.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars`` for the redacted texts. No documents are dropped.

    Rows without secrets are unchanged, including those with null or empty text. Duplicate rows are preserved.
    """
    return redact_secrets(docs, length_column="n_chars")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its ids and position.

    Every row is packed, even if its id is null or duplicated. A null or empty text yields only the EOS token.
    """
    return list_packed_chunks(pack_sequences(docs))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_folder = HadoopFolder(spark, create_scratch_folder(spark, "pipeline"))
    for stage_name, stage in PIPELINE_STAGES:
        table_name = scratch_folder.reserve(stage_name)
        docs = write_and_reload(
            stage(spark, docs, sf_dir), join_path(scratch_folder.path, table_name)
        )
        scratch_folder.discard_own(keep={table_name})
    return docs

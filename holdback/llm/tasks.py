"""Helpers for running this package's Arrow functions in Spark tasks and materializing their results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from holdback.llm.shared_files import write_file
from holdback.sources.files import join_path, generate_unique_name
from holdback.sources.scratch import create_scratch_folder, get_app_checkpoint_folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's Arrow record batches through ``func``."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_partitions(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition as a single Arrow table. The caller must bound the partition size."""

    def apply_to_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return map_batches(df, apply_to_partition, schema)


def pin_shuffle(df: DataFrame) -> DataFrame:
    """Pin a shuffled DataFrame's partitions so that later jobs reuse its shuffle files without copying the data."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def apply_arrow_udf(
    df: DataFrame, func: Callable[..., pa.Array], return_type: str, *input_cols: Column
) -> Column:
    """Return a column for ``df`` that applies ``func`` to ``input_cols`` as an Arrow UDF."""
    _prepare_session(df.sparkSession)
    return arrow_udf(lambda *arrays: func(*arrays), return_type)(*input_cols)


def materialize_to_parquet(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch folder, where it survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    return write_and_reload(
        df, create_scratch_folder(df.sparkSession, label), partition_by
    )


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and, unless already configured, cap the Arrow batch size, as text rows are wide."""
    _ship_package(spark.sparkContext, get_app_checkpoint_folder(spark))
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@cache
def _ship_package(context: SparkContext, folder: str) -> None:
    """Make the package importable on executors. Skipped when running from an archive, which was already submitted."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = join_path(folder, f"{generate_unique_name(package_dir.name)}.zip")
    write_file(path, buffer.getvalue())
    context.addPyFile(path)

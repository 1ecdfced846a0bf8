"""Checkpointing, caching and scratch folders for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdback.sources.files import join_path, generate_unique_name


def get_app_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdback-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path for one run's temporary files."""
    return join_path(get_app_checkpoint_folder(spark), generate_unique_name(purpose))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so it can be reused without recomputation."""
    get_app_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

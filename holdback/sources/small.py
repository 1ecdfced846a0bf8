"""Helpers for moving small tables, such as settings, between Spark and the Python driver."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_TABLE_ROWS = 10_000


def collect_small(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows.

    ``limit`` defaults to the session setting ``spark.holdback.maxSmallRows``.
    """
    limit = limit or int(
        df.sparkSession.conf.get(
            "spark.holdback.maxSmallRows", str(MAX_SMALL_TABLE_ROWS)
        )
    )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of scalars or dicts, passed to Spark as a single JSON literal regardless of length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_small(df: DataFrame, description: str) -> DataFrame:
    """Collect a small DataFrame once, enforce the row limit and mark the result for a broadcast join."""
    return broadcast(
        create_small_df(df.sparkSession, collect_small(df, description), df.schema)
    )

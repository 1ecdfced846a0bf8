"""Exact running aggregates over ordered groups of any size.

A plain window function processes each group in a single task. Here, each group is split into contiguous slices
that are scanned in parallel, each starting from an offset: the aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    first,
    lit,
    spark_partition_id,
)

from holdback.sources.scratch import materialize

SLICE_COL = "_slice"
_OFFSET_COL = "_opening"


def assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``SLICE_COL``, giving evenly sized, ordered slices.

    The range boundaries are sampled, so the result is checkpointed to keep them the same for every reader.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COL, spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``running_<measure>``, up to and including each row, and ``overall_<measure>`` for its group.

    ``df`` must have a ``SLICE_COL`` column that is non-decreasing along ``order_by``; it may be null for an entire
    group that is small enough for one task. ``agg_func`` must be an associative aggregate, such as sum or max.
    """
    slice_totals = (
        df.filter(col(SLICE_COL).isNotNull())
        .groupBy(*by, SLICE_COL)
        .agg(*[agg_func(name).alias(name) for name in measures])
    )
    # This window has one row per slice, so it stays small even when ``by`` is empty.
    group_window = Window.partitionBy(*by).orderBy(SLICE_COL)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    offsets = slice_totals.select(
        *by,
        SLICE_COL,
        lit(True).alias(_OFFSET_COL),
        *[
            agg_func(name).over(group_window.rowsBetween(start, -1)).alias(name)
            for name in measures
        ],
        *[
            agg_func(name)
            .over(group_window.rowsBetween(start, end))
            .alias(f"overall_{name}")
            for name in measures
        ],
    )

    slice_window = Window.partitionBy(*by, SLICE_COL).orderBy(
        asc_nulls_last(_OFFSET_COL), *order_by
    )
    running_frame = slice_window.rowsBetween(start, 0)
    full_frame = slice_window.rowsBetween(start, end)
    window_exprs = {}
    for name in measures:
        overall_col = f"overall_{name}"
        window_exprs[f"running_{name}"] = agg_func(name).over(running_frame)
        window_exprs[overall_col] = coalesce(
            first(overall_col).over(running_frame), agg_func(name).over(full_frame)
        )
    with_aggregates = df.unionByName(offsets, allowMissingColumns=True).withColumns(
        window_exprs
    )
    return with_aggregates.filter(col(_OFFSET_COL).isNull()).drop(
        _OFFSET_COL, SLICE_COL
    )

"""Route range lookups to the sorted files whose key ranges overlap them."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from holdback.llm.tasks import Batches, map_batches
from holdback.sources.small import collect_small

MAX_FILES = 2_000_000


def find_overlapping_ranges(min_keys: Sequence, max_keys: Sequence, low, high) -> range:
    """Binary-search consecutive, ascending key ranges for the indices of those overlapping ``[low, high]``."""
    return range(bisect_left(max_keys, low), bisect_right(min_keys, high))


def route_to_files(lookups: DataFrame, files: DataFrame) -> DataFrame:
    """Return each lookup (``low``, ``high``) once per ``file`` whose key range (``first``, ``last``) it overlaps.

    Only these three file columns are broadcast, after checking the file count. A lookup with a null bound
    matches no files.
    """
    file_ranges = sorted(
        map(
            tuple,
            collect_small(
                files.select("first", "last", "file"), "sorted files", MAX_FILES
            ),
        )
    )
    broadcast_ranges = lookups.sparkSession.sparkContext.broadcast(
        [[file_range[i] for file_range in file_ranges] for i in range(3)]
    )
    valid_lookups = lookups.select("low", "high").dropna()
    return map_batches(
        valid_lookups,
        partial(_route_batches, broadcast_ranges),
        f"{valid_lookups.schema.toDDL()}, file string",
    )


def _route_batches(fences: Broadcast, batches: Batches) -> Batches:
    min_keys, max_keys, file_names = fences.value
    for batch in batches:
        row_indices, matched_files = [], []
        for row_index, bounds in enumerate(
            zip(batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True)
        ):
            for file_index in find_overlapping_ranges(min_keys, max_keys, *bounds):
                row_indices.append(row_index)
                matched_files.append(file_names[file_index])
        yield batch.take(pa.array(row_indices, pa.int64())).append_column(
            "file", pa.array(matched_files, pa.string())
        )

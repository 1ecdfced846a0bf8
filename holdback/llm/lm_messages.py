"""Scatter-gather messaging of arrays between corpus segments and language model shards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from holdback.llm.array_codec import pack_arrays, unpack_arrays
from holdback.llm.text import lengths_to_offsets, is_run_start

MESSAGE_SCHEMA = "segment string, shard int, payload binary"


def scatter_requests(
    segment: str, shard_ids: np.ndarray, build_payload: Callable[[np.ndarray], bytes]
) -> pa.Table:
    """Build one request per distinct shard. ``build_payload`` receives that shard's entry indices, ascending."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(shard_ids[order]))
    payloads = [build_payload(indices) for indices in np.split(order, starts[1:])]
    return _build_message_table(
        [segment] * len(starts), shard_ids[order[starts]].tolist(), payloads
    )


def decode_messages(
    messages: pa.Table, num_columns: int, decode: Callable = unpack_arrays
) -> tuple[list[np.ndarray], list[int]]:
    """Return ``num_columns`` arrays concatenated across all messages, and the number of entries in each message."""
    decoded = [decode(payload.as_py()) for payload in messages["payload"]]
    columns = [
        np.concatenate([np.empty(0, np.uint8), *(arrays[i] for arrays in decoded)])
        for i in range(num_columns)
    ]
    return columns, [len(arrays[0]) for arrays in decoded]


def build_responses(
    requests: pa.Table, sizes: list[int], columns: list[np.ndarray]
) -> pa.Table:
    """Build one response per request by slicing the columns with the ``sizes`` from ``decode_messages``."""
    spans = zip(lengths_to_offsets(sizes)[:-1], sizes, strict=True)
    payloads = [
        pack_arrays(*(column[start : start + size] for column in columns))
        for start, size in spans
    ]
    return _build_message_table(
        requests["segment"].to_pylist(), requests["shard"].to_pylist(), payloads
    )


def gather_responses(
    responses: pa.Table, shard_ids: np.ndarray, num_columns: int
) -> list[np.ndarray]:
    """Merge the shard responses for one segment, restoring the original order of its entries."""
    inverse_order = np.empty(len(shard_ids), np.int32)
    inverse_order[np.argsort(shard_ids, kind="stable")] = np.arange(len(shard_ids))
    return [
        column[inverse_order]
        for column in decode_messages(responses.sort_by("shard"), num_columns)[0]
    ]


def _build_message_table(
    segments: Sequence[str], shards: Sequence[int], payloads: Sequence[bytes]
) -> pa.Table:
    schema = pa.schema(
        {"segment": pa.string(), "shard": pa.int32(), "payload": pa.binary()}
    )
    return pa.table([segments, shards, payloads], schema)

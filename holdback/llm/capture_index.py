"""A two-level index of web captures that supports URL and domain lookups with a few range reads.

Index lines (CDXJ) are sorted by SURT key, which starts with the reversed host, and stored in shards of gzip blocks.
Each shard has a sparse block index in a sidecar file: one line per block, with its first and last key and byte range.
A lookup is routed to the shards that may contain it, binary-searches their block indexes, and reads only the
matching blocks.
"""

from __future__ import annotations

import gzip
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_json, split, struct, to_json

from holdback.llm.routing import find_overlapping_ranges, route_to_files
from holdback.llm.shared_files import (
    attempt_file_name,
    create_file,
    open_file,
    write_file,
)
from holdback.llm.tasks import Batches, apply_arrow_udf, map_batches, write_and_reload
from holdback.sources.files import join_path
from holdback.sources.small import create_small_df

BLOCK_LINES = 1000
PLACEHOLDER_URL = "about:blank"

_CAPTURE_SCHEMA = "url string, page_id bigint, digest string, filename string, offset bigint, length bigint"
_SHARDS_SCHEMA = "file string, first string, last string"
_BLOCK_INDEX_SUFFIX = ".idx"
_LINES_PER_BATCH = 10_000
_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters. A null or empty URL becomes ``PLACEHOLDER_URL``."""
    return quote(url or PLACEHOLDER_URL, safe=string.punctuation)


def to_surt_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.Example.org/a?y=2&x=1#top`` has ``org,example)/a?x=1&y=2``.

    Text that is no URL with a host is its own key, in lower case.
    """
    uri = encode_target_uri(url).lower()
    if not (url_match := _URL_PATTERN.fullmatch(uri)):
        return uri
    scheme, host, port, path, query = url_match.groups()
    key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    key += f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    return f"{key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder that is accessible to every executor.

    Each capture has a ``key``, ``timestamp``, ``url``, ``page_id`` and ``digest``, plus the ``filename``, ``offset``
    and ``length`` of its record.
    """

    spark: SparkSession
    folder: str

    def of_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches any ``url`` in the DataFrame. Lookup keys are deduplicated."""
        keys = urls.select(
            apply_arrow_udf(
                urls, _to_surt_keys, "string", col("url").cast("string")
            ).alias("low")
        )
        return self.between(keys.distinct().withColumn("high", col("low")))

    def of_domain(self, domain: str) -> DataFrame:
        """Return the captures of a domain and its subdomains, on any port."""
        host = to_surt_key(f"http://{domain}").removesuffix(")/")
        ranges = [(host + sep, host + sep + "\x7f") for sep in "),:"]
        return self.between(
            create_small_df(self.spark, ranges, "low string, high string")
        )

    def between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures with a key between ``low`` and ``high``, for each row of ``ranges``."""
        shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(
            join_path(self.folder, "shards")
        )
        routed = (
            route_to_files(ranges, shards)
            .repartition("file")
            .sortWithinPartitions("file", "low")
        )
        lines = map_batches(routed, partial(_search_shards, self.folder), "line string")
        key, timestamp, fields = (split("line", " ", 3)[i] for i in range(3))
        parsed = lines.select(
            key.alias("key"),
            timestamp.alias("timestamp"),
            from_json(fields, _CAPTURE_SCHEMA).alias("at"),
        )
        return parsed.select("key", "timestamp", "at.*")


def build_capture_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> CaptureIndex:
    """Build a sorted index of stored captures. The captures of a hot URL may span any number of blocks and shards."""
    sort_cols = ["key", "timestamp", "filename", "offset"]
    fields = to_json(struct("url", "page_id", "digest", "filename", "offset", "length"))
    sorted_df = captures.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    lines = sorted_df.select(concat_ws(" ", "key", "timestamp", fields).alias("line"))
    write_and_reload(
        map_batches(lines, partial(_write_shard, folder, block_lines), _SHARDS_SCHEMA),
        join_path(folder, "shards"),
    )
    return CaptureIndex(captures.sparkSession, folder)


class IndexShard:
    """A reader for one shard and its block index, usable inside or outside Spark."""

    def __init__(self, shard_file: pa.NativeFile, block_index: bytes):
        entries = [line.split("\t") for line in block_index.decode().splitlines()]
        self._firsts, self._lasts, self._offsets, self._lengths = zip(
            *entries, strict=True
        )
        self._blocks = shard_file
        self._latest = (-1, [], [])

    def lines(self, low: str, high: str) -> Iterator[str]:
        """Yield the index lines with a key between ``low`` and ``high``."""
        for block_id in find_overlapping_ranges(self._firsts, self._lasts, low, high):
            if self._latest[0] != block_id:
                block = self._blocks.read_at(
                    int(self._lengths[block_id]), int(self._offsets[block_id])
                )
                lines = gzip.decompress(block).decode().splitlines()
                self._latest = (
                    block_id,
                    [_parse_line_key(line) for line in lines],
                    lines,
                )
            _, keys, lines = self._latest
            yield from (
                lines[i] for i in find_overlapping_ranges(keys, keys, low, high)
            )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _to_surt_keys(urls: pa.Array) -> pa.Array:
    return pa.array([to_surt_key(url) for url in urls.to_pylist()], pa.string())


def _write_shard(folder: str, block_lines: int, batches: Batches) -> Batches:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if not (block := list(islice(lines, block_lines))):
        return
    file_name = attempt_file_name("cdx", 0, ".gz")
    block_index = []
    with create_file(join_path(folder, file_name)) as sink:
        while block:
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            block_index.append(
                (
                    _parse_line_key(block[0]),
                    _parse_line_key(block[-1]),
                    str(sink.tell()),
                    str(len(compressed)),
                )
            )
            sink.write(compressed)
            block = list(islice(lines, block_lines))
    write_file(
        join_path(folder, file_name + _BLOCK_INDEX_SUFFIX),
        "\n".join(map("\t".join, block_index)).encode(),
    )
    yield pa.record_batch(
        {
            "file": [file_name],
            "first": [block_index[0][0]],
            "last": [block_index[-1][1]],
        }
    )


def _search_shards(folder: str, batches: Batches) -> Batches:
    lookups = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, ranges in groupby(lookups, itemgetter("file")):
        with open_file(join_path(folder, file_name)) as shard_file, open_file(
            join_path(folder, file_name + _BLOCK_INDEX_SUFFIX)
        ) as index_file:
            shard = IndexShard(shard_file, index_file.read())
            lines = chain.from_iterable(
                shard.lines(key_range["low"], key_range["high"]) for key_range in ranges
            )
            while matches := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch({"line": matches})

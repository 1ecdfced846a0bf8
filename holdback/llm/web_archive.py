"""Store web pages in WARC files with deduplicated payloads and a capture index for reading individual records."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    length,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdback.llm.capture_index import (
    BLOCK_LINES,
    CaptureIndex,
    build_capture_index,
    encode_target_uri,
    to_surt_key,
)
from holdback.llm.shared_files import attempt_file_name, create_file, open_file
from holdback.llm.tasks import (
    Batches,
    map_batches,
    materialize_to_parquet,
    text_or_empty,
)
from holdback.llm.warc_records import (
    PageRef,
    format_record,
    parse_record,
    payload_digest,
)
from holdback.operators.skew import lookup_join
from holdback.sources.files import join_path

MAX_FILE_BYTES = 1 << 30

_CAPTURE_SCHEMA = (
    "key string, timestamp string, url string, page_id bigint, digest string, "
    "filename string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_ROWS_PER_BATCH = 256
# Records that start in the same file chunk of this size are read by the same task.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class WebArchive:
    """WARC files and their index, stored in a folder accessible to every executor."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        """The index used to look up captures to ``fetch``."""
        return CaptureIndex(self.spark, join_path(self.folder, "index"))

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Fetch the record for each capture with a byte-range read.

        A revisit has a null ``payload`` but reports the size and digest of the full payload. Its ``refers_to`` is the
        id of the page whose response record contains that payload.
        """
        locations = captures.select("filename", "offset", "length")
        # Each small row expands to a full record, so set the partition count explicitly rather than by input size.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        locations = locations.repartition(
            num_partitions, "filename", floor(col("offset") / _CHUNK_BYTES)
        )
        return _map_partitions(
            locations.sortWithinPartitions("filename", "offset"),
            partial(_read_records, self.folder),
            _RECORD_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = MAX_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> WebArchive:
    """Write a record for every row (``page_id``, ``url``, ``html``) to a new archive, and index it.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become responses
    and the rest become revisits, with null ids ordered last. Null HTML is written as an empty payload, and a null or
    empty URL as ``about:blank``. ``captured_at`` defaults to the current time.
    """
    html = text_or_empty("html")
    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        html.cast("binary").alias("payload"),
    ).withColumn("sha1", sha1("payload"))
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = payloads.where(length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = originals.agg(
        first_page.alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(payloads, originals.drop("copies"), "sha1", "left").drop(
        "sha1"
    )

    write_partition = partial(
        _write, folder, (captured_at or datetime.now(UTC)).astimezone(UTC), file_bytes
    )
    archive = WebArchive(pages.sparkSession, folder)
    build_capture_index(
        materialize_to_parquet(
            _map_partitions(joined, write_partition, _CAPTURE_SCHEMA), "captures"
        ),
        archive.index.folder,
        block_lines,
    )
    return archive


def _map_partitions(rows: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition through ``func``, which takes and returns an iterator of row dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(chain.from_iterable(chunk.to_pylist() for chunk in chunks))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return map_batches(rows, process_batches, schema)


def _write(
    folder: str, captured_at: datetime, file_bytes: int, rows: Iterator[dict]
) -> Iterator[dict]:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    for file_index, first_row in enumerate(rows):
        filename = attempt_file_name("pages", file_index, ".warc.gz")
        with create_file(join_path(folder, filename)) as sink:
            for row in chain([first_row], rows):
                page = _to_page_ref(row)
                is_revisit = (
                    row["original"] and row["original"]["page_id"] != page.page_id
                )
                record = format_record(
                    page,
                    row["payload"],
                    date,
                    _to_page_ref(row["original"]) if is_revisit else None,
                )
                yield {
                    "key": to_surt_key(page.uri),
                    "timestamp": timestamp,
                    "url": page.uri,
                    "page_id": page.page_id,
                    "digest": payload_digest(row["payload"]),
                    "filename": filename,
                    "offset": sink.tell(),
                    "length": len(record),
                }
                sink.write(record)
                if sink.tell() >= file_bytes:
                    break


def _to_page_ref(row: dict) -> PageRef:
    return PageRef(row["page_id"], encode_target_uri(row["url"]))


def _read_records(folder: str, places: Iterator[dict]) -> Iterator[dict]:
    for filename, byte_ranges in groupby(places, itemgetter("filename")):
        with open_file(join_path(folder, filename)) as source:
            for byte_range in byte_ranges:
                yield parse_record(
                    source.read_at(byte_range["length"], byte_range["offset"])
                )

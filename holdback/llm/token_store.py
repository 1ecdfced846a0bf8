"""Compressed on-disk storage for token ids, sorted by ``doc_id``, with random access to individual documents.

A store is a folder of seekable Zstandard files and a ``manifest`` table with one row per file. Token ids are stored
as little-endian integers: 16-bit if the vocabulary fits, otherwise 32-bit. Documents never span frames, and a
metadata frame before the seek table holds the document index, so each file is self-describing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id, xxhash64

from holdback.llm.routing import route_to_files
from holdback.llm.seekable import SeekableReader, SeekableWriter
from holdback.llm.shared_files import attempt_file_name, create_file, open_file
from holdback.llm.tasks import Batches, select_documents, map_batches, write_and_reload
from holdback.llm.text import lengths_to_offsets, iter_text_blocks
from holdback.llm.tokenizer import encoder_for, broadcast_tokenizer
from holdback.sources.files import join_path

FRAME_TOKENS = 1 << 15
FILE_TOKENS = 1 << 28

_FILES_SCHEMA = (
    "file string, first bigint, last bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20

_EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files, which must be accessible to every executor."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``doc_id`` range, document and token counts, and global token offset."""
        return self.spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
            join_path(self.folder, "manifest")
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only for those in ``doc_ids``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers. Only the
        frames containing the requested documents are read. Null and unknown ids produce no rows, and duplicate
        requests are deduplicated. A corrupt frame raises an error.
        """
        files = self.manifest().select("file", "start")
        if doc_ids is not None:
            doc_id = col("doc_id").cast("bigint")
            lookups = doc_ids.select(
                doc_id.alias("low"), doc_id.alias("high")
            ).distinct()
            routed = route_to_files(lookups, self.manifest().dropna())
            per_task = routed.groupBy("file", spark_partition_id().alias("task"))
            files = per_task.agg(collect_list("low").alias("wanted")).join(
                files, "file"
            )
        # Each row represents a whole file, so set the partition count explicitly rather than by row size.
        num_partitions = max(1, self.manifest().count())
        return map_batches(
            files.repartition(num_partitions),
            partial(_read_token_files, self.folder),
            _DOCUMENTS_SCHEMA,
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    frame_tokens: int = FRAME_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> TokenStore:
    """Tokenize every row, append ``end_id`` and write a new store. The manifest is written last.

    An empty or null text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
    kept, ordered by a hash of their text. A frame ends with the document that reaches the next multiple of
    ``frame_tokens``, and a file rolls over shortly after it reaches ``file_tokens``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_documents(docs).withColumn("version", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "version").sortWithinPartitions(
        "doc_id", "version"
    )
    write_partition = partial(
        _write_token_partition, tokenizer, folder, end_id, frame_tokens, file_tokens
    )
    files = map_batches(sorted_texts.drop("version"), write_partition, _FILES_SCHEMA)
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    write_and_reload(
        files.withColumn("start", start_offset), join_path(folder, "manifest")
    )
    return TokenStore(docs.sparkSession, folder)


class TokenFile:
    """Reader for a single token file, usable with or without Spark."""

    def __init__(self, source: pa.NativeFile):
        self._frames = SeekableReader(source)
        doc_index = pa.ipc.open_stream(self._frames.last_note()).read_all()
        self._id_type = np.dtype(doc_index.schema.metadata[b"id_type"].decode())
        self.doc_ids = doc_index["doc_id"].combine_chunks()
        self.bounds = lengths_to_offsets(doc_index["n_tokens"].to_numpy())

    def ids(self, position: int) -> np.ndarray:
        """Read the token ids of the document at ``position`` in ``doc_ids``."""
        start, end = self.bounds[position : position + 2] * self._id_type.itemsize
        return np.frombuffer(self._frames.read(start, end), self._id_type)


def _write_token_partition(
    tokenizer: Broadcast,
    folder: str,
    end_id: int,
    frame_tokens: int,
    file_tokens: int,
    batches: Batches,
) -> Batches:
    encoder = encoder_for(tokenizer.value)
    id_type = np.dtype(
        "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
    )
    blocks = (
        (batch["doc_id"].take(np.r_[block.rows]), *encoder.encode(block, end_id))
        for batch in batches
        for block in iter_text_blocks(batch["text"])
    )
    for file_number, first_block in enumerate(blocks):
        file_name = attempt_file_name("tokens", file_number, ".zst")
        with create_file(join_path(folder, file_name)) as sink:
            doc_index = _write_token_file(
                sink, chain([first_block], blocks), id_type, frame_tokens, file_tokens
            )
        doc_ids = doc_index["doc_id"]
        n_tokens = pc.sum(doc_index["n_tokens"])
        stats = {
            "first": pc.min(doc_ids),
            "last": pc.max(doc_ids),
            "n_documents": len(doc_ids),
            "n_tokens": n_tokens,
        }
        yield pa.record_batch(
            {"file": [file_name]}
            | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
        )


def _write_token_file(
    sink: pa.NativeFile,
    blocks: Iterator[_EncodedDocuments],
    id_type: np.dtype,
    frame_tokens: int,
    file_tokens: int,
) -> pa.Table:
    """Write blocks until the file reaches ``file_tokens`` or the input ends, and return its document index."""
    writer = SeekableWriter(sink)
    index_batches = []
    tokens_written = 0
    for doc_ids, token_ids, bounds in blocks:
        frame_starts = bounds[1:-1][np.diff(bounds[:-1] // frame_tokens) > 0]
        for frame in np.split(token_ids.astype(id_type), frame_starts):
            writer.add(frame.tobytes())
        index_batches.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(bounds)})
        )
        tokens_written += len(token_ids)
        if tokens_written >= file_tokens:
            break
    doc_index = (
        pa.Table.from_batches(index_batches)
        .combine_chunks()
        .replace_schema_metadata({"id_type": id_type.str})
    )
    index_buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(index_buffer, doc_index.schema) as stream:
        stream.write_table(doc_index)
    writer.add_note(index_buffer.getvalue().to_pybytes())
    writer.finish()
    return doc_index


def _read_token_files(folder: str, batches: Batches) -> Batches:
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(join_path(folder, request["file"])) as source:
            file = TokenFile(source)
            positions = np.arange(len(file.doc_ids))
            if "wanted" in request:
                positions = np.flatnonzero(
                    pc.is_in(file.doc_ids, pa.array(request["wanted"], pa.int64()))
                )
            lengths = np.diff(file.bounds)
            batch_starts = (
                np.flatnonzero(
                    np.diff(np.cumsum(lengths[positions]) // _TOKENS_PER_BATCH)
                )
                + 1
            )
            for chunk in np.split(positions, batch_starts):
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids.take(chunk),
                        "start": request["start"] + file.bounds[chunk],
                        "n_tokens": lengths[chunk],
                        "ids": pa.array(
                            [
                                file.ids(position).astype("<u4").tobytes()
                                for position in chunk
                            ],
                            pa.binary(),
                        ),
                    }
                )

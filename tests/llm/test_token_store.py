import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from holdback.llm import queries
from holdback.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from holdback.llm.token_store import write_tokens
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    library_ids,
    make_edge_case_rows,
)

FRAMES = [b"first " * 50, b"second " * 50, b"third " * 50]


def make_seekable_file() -> bytearray:
    sink = io.BytesIO()
    writer = SeekableWriter(sink)
    for frame in FRAMES:
        writer.add(frame)
    writer.add_note(b"a note")
    writer.finish()
    return bytearray(sink.getvalue())


def decompress_frames(content: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )


def test_seekable_file_supports_range_reads_metadata_and_standard_decoders():
    reader = SeekableReader(pa.BufferReader(make_seekable_file()))
    content = b"".join(FRAMES)
    for start, end in [(0, 1), (0, 300), (299, 301), (300, 650), (10, len(content))]:
        assert reader.read(start, end) == content[start:end]
    assert reader.last_note() == b"a note"
    assert decompress_frames(make_seekable_file()) == content


def test_corrupt_frame_is_detected_and_other_frames_stay_readable():
    corrupted = make_seekable_file()
    corrupted[
        corrupted.index(b"second")
    ] ^= 1  # Flip one bit to corrupt the second frame.
    reader = SeekableReader(pa.BufferReader(corrupted))
    assert (reader.read(0, 300), reader.read(650, 950)) == (FRAMES[0], FRAMES[2])
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(300, 301)


@pytest.mark.parametrize("length", [0, 5, -3])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptFileError, match="seek table"):
        SeekableReader(pa.BufferReader(make_seekable_file()[:length]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order(spark, many_slices, tmp_path, end_id):
    store = write_tokens(
        make_corpus_df(spark, make_edge_case_rows()),
        str(tmp_path / "to kens"),
        end_id,
        frame_tokens=100,
    )
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, [*library_ids(text), end_id]) for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in make_edge_case_rows() if i is not None),
    ]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]

    content = b"".join(
        decompress_frames(file.read_bytes())
        for file in sorted(Path(store.folder).glob("*.zst"))
    )
    assert np.frombuffer(content, "<u2" if end_id == 2 else "<u4").tolist() == [
        i for _, ids in actual for i in ids
    ]

    doc_ids_df = create_small_df(
        spark, [(21,), (21,), (-7,), (3,), (15,), (None,), (999,)], "doc_id int"
    )
    assert to_sorted_tuples(store.read(doc_ids_df).collect()) == to_sorted_tuples(
        row for row in rows if row.doc_id in (21, -7, 3)
    )


def test_splits_large_partition_into_multiple_files(spark, tmp_path):
    rows = [(doc_id, "word " * 150_000) for doc_id in range(3)]
    store = write_tokens(
        make_corpus_df(spark, rows), str(tmp_path / "tokens"), 2, file_tokens=1000
    )
    assert sorted((file.first, file.start) for file in store.manifest().collect()) == [
        (doc_id, 150_002 * doc_id) for doc_id in range(3)
    ]


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = write_tokens(make_corpus_df(spark, []), str(tmp_path / "tokens"), 2)
    assert (
        store.read().collect()
        == store.read(create_small_df(spark, [(1,)], "doc_id int")).collect()
        == []
    )


def test_query_round_trips_every_document(spark):
    expected, offset = [], 0
    for row in sorted(read_fixture_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_tuples(
        queries.token_files(spark, data_dir()).collect()
    ) == to_sorted_tuples(expected)

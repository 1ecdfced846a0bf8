import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdback.llm import queries
from holdback.llm.packing import (
    BestFitPacker,
    PackingSettings,
    DocumentChunk,
    merge_partial_bins,
    pack_sequences,
    explode_chunks,
)
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    library_ids,
    make_edge_case_rows,
)


def packed(lengths, settings):
    packer = BestFitPacker(settings, count())
    closed_bins = []
    for doc_id, length in enumerate(lengths):
        closed_bins += packer.place(DocumentChunk(doc_id, 0, length, np.arange(length)))
        assert len(packer.windows) <= settings.open_windows
    return closed_bins, packer.windows


def get_piece_lengths(bins):
    return [[len(chunk.ids) for chunk in bin_.pieces] for bin_ in bins]


def test_selects_best_fit_and_evicts_fullest_bin():
    closed_bins, open_bins = packed(
        [5, 7, 2, 6], PackingSettings(length=10, open_windows=2, max_padding=10)
    )
    assert (get_piece_lengths(closed_bins), get_piece_lengths(open_bins)) == (
        [[7, 2]],
        [[6], [5]],
    )


def test_splits_document_to_fill_bin_exceeding_max_padding():
    closed_bins, open_bins = packed(
        [6, 7, 8], PackingSettings(length=10, open_windows=2, max_padding=1)
    )
    assert (get_piece_lengths(closed_bins), get_piece_lengths(open_bins)) == (
        [[7, 3]],
        [[6], [5]],
    )


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_every_token_is_packed_once_and_padding_is_bounded(
    lengths, max_open_bins, max_padding
):
    closed_bins, open_bins = packed(
        lengths, PackingSettings(16, max_open_bins, max_padding)
    )
    bins = closed_bins + merge_partial_bins(open_bins, max_padding)
    chunks = [chunk for bin_ in bins for chunk in bin_.pieces]
    assert sorted(
        (chunk.doc_id, int(token_id)) for chunk in chunks for token_id in chunk.ids
    ) == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(chunk.ids[0] == chunk.start for chunk in chunks)
    assert all(
        0 <= bin_.room == 16 - sum(chunk_lengths)
        for bin_, chunk_lengths in zip(bins, get_piece_lengths(bins), strict=True)
    )
    assert sum(bin_.room > max_padding for bin_ in bins) <= 1
    if max_padding == 16:
        assert all(
            len(chunk.ids) == chunk.doc_tokens
            for chunk in chunks
            if chunk.doc_tokens <= 16
        )


def test_preserves_all_tokens_of_edge_case_rows(spark):
    sequences_df = pack_sequences(
        make_corpus_df(spark, make_edge_case_rows()),
        settings=PackingSettings(256, 4, 0, end_id=9, pad_id=70_000),
    )
    actual = Counter()
    for chunk in explode_chunks(sequences_df).collect():
        actual.update(
            (chunk.doc_id, chunk.start + n, int(token_id))
            for n, token_id in enumerate(np.frombuffer(chunk.ids, "<u4"))
        )
    assert actual == Counter(
        (i, n, token_id)
        for i, text in make_edge_case_rows()
        for n, token_id in enumerate([*library_ids(text), 9])
    )

    [padded_row] = sequences_df.filter("n_tokens < 256").collect()
    assert np.frombuffer(padded_row.ids, "<u4")[padded_row.n_tokens :].tolist() == [
        70_000
    ] * (256 - padded_row.n_tokens)


def test_empty_corpus_produces_no_sequences(spark):
    assert pack_sequences(make_corpus_df(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="positive"):
        PackingSettings(open_windows=0)


def test_query_chunks_cover_documents_and_sequences_contiguously(spark):
    token_ids_by_doc = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 0], "<u4")
        for row in read_fixture_rows("documents")
    }
    chunks = queries.sequence_packing(spark, data_dir()).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_offsets[chunk.sequence_id]
        sequence_offsets[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(sequence_offsets.values()) == 1024 and sum(
        sequence_offsets.values()
    ) > 0.99 * 1024 * len(sequence_offsets)

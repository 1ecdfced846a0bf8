from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdback.llm import queries
from holdback.llm.text import iter_text_blocks
from holdback.llm.token_counts import count_tokens
from holdback.llm.tokenizer import CachingEncoder, PreTokenizer
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    library_ids,
    make_edge_case_rows,
    tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,<|>-1²aZéß漢🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "\n\n",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=2)), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(Path(tokenizer_path()).read_text(), slot_bits=5, pool_ids=300)


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(forgetful_encoder, texts):
    [block] = iter_text_blocks(pa.array(texts))
    ids, offsets = forgetful_encoder.encode(block, 7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*library_ids(text), 7] for text in texts
    ]


def test_splits_plain_text_into_pretokens(forgetful_encoder):
    [block] = iter_text_blocks(pa.array(["It's 12 km,  they said.\n\nGo!"]))
    spans = forgetful_encoder.pre_tokenizer.split(block)
    pretokens = spans.strings(np.arange(len(spans.starts))).to_pylist()
    assert pretokens == [
        "It's",
        " 12",
        " km",
        ", ",
        " they",
        " said",
        ".\n",
        "\n",
        "Go",
        "!",
    ]


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        PreTokenizer(Path(tokenizer_path("word_bpe_49k.json")).read_text())


@pytest.mark.parametrize("common_pretokens", [0, 40, 100_000])
def test_counts_are_independent_of_join_split(spark, common_pretokens):
    counts_df = count_tokens(
        make_corpus_df(spark, make_edge_case_rows()), common_pretokens=common_pretokens
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(expected)


def test_count_tokens_handles_empty_corpus(spark):
    assert count_tokens(make_corpus_df(spark, [])).collect() == []


def test_query_counts_tokens_for_every_document(spark):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(ids := library_ids(row["text"])),
            len(ids) > 512,
        )
        for row in read_fixture_rows("documents")
    ]
    assert to_sorted_tuples(
        queries.token_counts(spark, data_dir()).collect()
    ) == to_sorted_tuples(expected)

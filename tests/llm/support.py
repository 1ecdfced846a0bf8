"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import os
import random
import re
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from holdback.llm.tokenizer import DEFAULT_TOKENIZER
from holdback.sources.small import create_small_df
from tests import support

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé ДОМ 漢字　かな 🙂🙂  non breaking\x85line\x1f\x00nul",
    "it's  they'll\n\n\n<|endoftext|>after  <|endoftext|> 3.14, a1b2 ...'d",
    "x" * 70_000,
    " ".join(f"w{number % 9973}" for number in range(60_000)),
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "version",
    "size",
    "kept",
    "n_tokens",
    "ids",
    "group",
    "shard",
    "count",
    "spans",
    "stratum",
    "a.b",
]


def data_dir(scale: str = "sf0.001") -> str:
    return support.data_dir(scale)


def read_fixture_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet")).to_pylist()


def prose(seed: int, words: int = 120) -> str:
    """Generate seeded random lowercase text from a vocabulary of a few thousand words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "un",
        "ves",
        "ro",
        "dä",
        "pi",
        "sho",
        "an",
        "el",
        "tu",
        "gri",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a duplicate row, a duplicate ID, a duplicate text, and null and negative IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        (20, prose(1)),
        (20, prose(1)),
        (21, prose(2)),
        (21, prose(3)),
        (22, prose(4)),
        (23, prose(4)),
    ]
    return [*rows, (None, prose(5)), (None, None), (-7, prose(6))]


def make_corpus_df(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from the rows, padding missing metadata with nulls and adding conflicting columns."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [
        (*row, *[None] * (5 - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ]
    return create_small_df(spark, padded_rows, schema + extra_schema).repartition(
        partitions
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@cache
def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids

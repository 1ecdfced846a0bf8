"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from holdback.llm.tasks import apply_arrow_udf
from holdback.llm.text import (
    GOLDEN_RATIO,
    Spans,
    TextBlock,
    factorize,
    segment_sums,
    iter_text_blocks,
    hash_word_windows,
)

REPEAT_NGRAM_SIZE = 3

# Byte values counted by each signal. UTF-8 continuation bytes are excluded so that each code point counts once.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    np.int64,
)
SIGNALS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def compute_text_signals(df: DataFrame, text_col: Column) -> Column:
    """Compute the ``SIGNALS`` of a non-null text column and return them as a struct column.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any occurrence of a word trigram that repeats within the text.
    """
    return apply_arrow_udf(
        df,
        _compute_batch_signals,
        ", ".join(f"{name} bigint" for name in SIGNALS),
        text_col,
    )


def _compute_batch_signals(texts: pa.Array) -> pa.Array:
    signals = np.hstack(
        [
            np.empty((len(SIGNALS), 0), np.int64),
            *map(_compute_block_signals, iter_text_blocks(texts)),
        ]
    )
    return pa.StructArray.from_arrays(list(signals), SIGNALS)


def _compute_block_signals(block: TextBlock) -> np.ndarray:
    words, texts = block.words(), block.texts()
    histograms = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    )
    char_counts = np.transpose(
        [_BYTE_CLASS_MASKS @ histogram for histogram in histograms]
    )
    line_counts = np.transpose([_count_lines(text) for text in texts])
    return np.vstack(
        [np.diff(words.bounds), char_counts, line_counts, _count_repeated_words(words)]
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Spans) -> np.ndarray:
    ngram_starts = np.flatnonzero(words.remaining() >= REPEAT_NGRAM_SIZE)
    keys = (
        hash_word_windows(words, REPEAT_NGRAM_SIZE)
        + words.owners().astype(np.uint64) * GOLDEN_RATIO
    )
    _, codes = factorize(keys[ngram_starts])
    repeated_starts = ngram_starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(keys), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.bounds)

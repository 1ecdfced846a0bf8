"""Encoding with a byte-level BPE of the ``tokenizers`` library, which is asked once per distinct pre-token.

Such a tokenizer first splits a text into pre-tokens (a word with the space before it, a number, a run of
punctuation or of white space) and never merges across them. Most of those boundaries show in the ASCII bytes
around them and are found here for a whole block at once. Where a boundary would take Unicode tables to see, or
may belong to a special string, the neighbours stay together and the library parts them itself. The ids are
therefore those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from holdback.llm.shared_files import read_file
from holdback.llm.text import (
    Spans,
    TextBlock,
    lengths_to_offsets,
    factorize,
    expand_ranges,
    iter_text_blocks,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _DIGIT, _MARK, _BLANK, _BREAK, _VISIBLE = (
    np.uint8(1 << bit) for bit in range(6)
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_PRETOKENS_PER_CALL = 8192


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a tokenizer file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    definition = read_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).decode()
    PreTokenizer(definition)
    return spark.sparkContext.broadcast(definition)


class PreTokenizer:
    """Splits texts at the pre-token boundaries that can be determined from ASCII bytes alone."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        special_tokens = [token["content"] for token in added_tokens]
        self._classes = _build_byte_class_table(
            [token.encode() for token in special_tokens]
        )
        if (
            pre_tokenizer_config.get("type") != "ByteLevel"
            or pre_tokenizer_config["add_prefix_space"]
            or not pre_tokenizer_config.get("use_regex", True)
            or config["normalizer"]
            or config["model"].get("dropout")
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(token.split() != [token] for token in special_tokens)
            or any(
                len(self.split(block).starts) > len(block)
                for block in iter_text_blocks(pa.array(special_tokens, "string"))
            )
        ):
            raise ValueError(
                "only a byte-level BPE with the standard split and no normalizer is supported"
            )

    def split(self, block: TextBlock) -> Spans:
        """Split every text in the block into contiguous spans of one or more complete pre-tokens."""
        classes = np.frombuffer(block.data.translate(self._classes), np.uint8)
        before, after = classes[:-1], classes[1:]
        kind = classes & (_LETTER | _DIGIT | _MARK)
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[block.bounds] = True
        next_is_visible = (after & _VISIBLE != 0) & ~is_boundary[1:-1]

        # Split before the last whitespace byte of a run, after it unless it is a space, and between letters/digits/punctuation.
        is_boundary[:-2] |= (before & _BLANK != 0) & next_is_visible
        is_boundary[1:-1] |= (before & _BREAK != 0) & next_is_visible
        is_boundary[1:-1] |= (
            (kind[:-1] != kind[1:]) & (kind[:-1] != 0) & (kind[1:] != 0)
        )
        boundaries = np.flatnonzero(is_boundary)
        return block.spans(boundaries[:-1], boundaries[1:])


class CachingEncoder:
    """A tokenizer with a fixed-size cache of token ids, keyed by pre-token hash."""

    def __init__(self, definition: str, slot_bits: int = 21, pool_ids: int = 1 << 23):
        self.pre_tokenizer = PreTokenizer(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = self._library.get_vocab_size()
        self._slot_shift = np.uint64(64 - slot_bits)
        self._hashes = np.zeros(1 << slot_bits, np.uint64)
        self._places = np.zeros((1 << slot_bits, 2), np.int32)
        self._pool = np.empty(pool_ids, np.uint32)
        self._pooled = 0

    def piece_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(
            map(len, self._encodings(pretokens)), np.int32, len(pretokens)
        )

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's token ids, with ``end_id`` appended to each text, and the text offsets into them."""
        self._make_room(len(block.data))
        pretokens = self.pre_tokenizer.split(block)
        hashes = pretokens.hashes() | np.uint64(1)
        slots = (hashes >> self._slot_shift).astype(np.intp)
        pool_ranges = self._places.take(slots, axis=0)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        unique_indices, codes = factorize(hashes[misses])
        unique_misses = misses[unique_indices]
        new_ranges = self._add_to_pool(pretokens.strings(unique_misses))
        pool_ranges[misses] = new_ranges[codes]
        to_cache, _ = factorize(slots[unique_misses])
        self._hashes[slots[unique_misses[to_cache]]] = hashes[unique_misses[to_cache]]
        self._places[slots[unique_misses[to_cache]]] = new_ranges[to_cache]

        token_ids = self._pool[expand_ranges(pool_ranges[:, 0], pool_ranges[:, 1])]
        bounds = lengths_to_offsets(pool_ranges[:, 1])[pretokens.bounds]
        return np.insert(token_ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encodings(self, pretokens: pa.Array) -> Iterator[Encoding]:
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            texts = (
                pretokens.slice(start, _PRETOKENS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield from self._library.encode_batch_fast(texts, add_special_tokens=False)

    def _add_to_pool(self, pretokens: pa.Array) -> np.ndarray:
        token_ids = [encoding.ids for encoding in self._encodings(pretokens)]
        lengths = np.fromiter(map(len, token_ids), np.int32, len(token_ids))
        bounds = self._pooled + lengths_to_offsets(lengths)
        self._pool[self._pooled : bounds[-1]] = np.fromiter(
            chain.from_iterable(token_ids), np.uint32
        )
        self._pooled = int(bounds[-1])
        return np.column_stack([bounds[:-1], lengths])

    def _make_room(self, max_new_tokens: int) -> None:
        """Clear the cache if the pool could overflow. A text's byte length is an upper bound on its token count."""
        if self._pooled + max_new_tokens > len(self._pool):
            self._hashes[:], self._pooled = 0, 0
            if max_new_tokens > len(self._pool):
                self._pool = np.empty(max_new_tokens, np.uint32)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the per-process encoder, reused across tasks. Parallelism defaults to off as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _build_byte_class_table(special_tokens: list[bytes]) -> bytes:
    """Map each byte value to its class flags. Apostrophes may start a contraction, so no split follows them."""
    punctuation = (
        set(string.punctuation.encode()) - set(b"'") - set(b"".join(special_tokens))
    )
    visible = (
        set(range(33, 256))
        - _UNICODE_SPACE_LEAD_BYTES
        - {token[0] for token in special_tokens}
    )
    classes = np.zeros(256, np.uint8)
    for byte_values, flag in [
        (string.ascii_letters.encode(), _LETTER),
        (string.digits.encode(), _DIGIT),
        (punctuation, _MARK),
        (b" \t\n\v\f\r", _BLANK),
        (b"\t\n\v\f\r", _BREAK),
        (visible, _VISIBLE),
    ]:
        classes[list(byte_values)] |= flag
    return classes.tobytes()

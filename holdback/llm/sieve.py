"""A Bloom filter built from DataFrame operations, used to prefilter a corpus before expensive processing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, shiftright

# Maximum number of 64-bit words, one per row. With ten million keys, the false positive rate is about 1 in 18.
_BLOOM_FILTER_WORDS = 1 << 20
# Shifts that extract the three bit positions from a key.
_BLOOM_BIT_SHIFTS = (40, 48, 56)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Return rows of ``df`` whose ``key`` is in ``keys_df``, plus false positives; an exact join must follow.

    ``key`` is a 64-bit hash computable on both DataFrames, and null keys never match. The broadcast size is bounded
    regardless of the size of ``keys_df``: more keys only raise the false positive rate.
    """
    word_index = key.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BLOOM_BIT_SHIFTS
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == bloom_df["sieve_word"]) & (
        mask.bitwiseAND(bloom_df["sieve_bits"]) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")

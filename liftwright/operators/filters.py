"""Approximate semi-joins and anti-joins that use a Bloom filter to avoid key skew."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20

# Offsets of the three 6-bit hash slices that select a key's bits within a word.
_BIT_SLICES = (46, 52, 58)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key_col: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key_col`` occurs in ``keys_df``, plus all rows of any false-positive keys.

    Once the keys are too many to broadcast, an exact semi-join shuffles by key and sends a hot key
    to a single task. This blocked Bloom filter has a fixed size and runs in the scan stage. Its
    false-positive rate is about 7% at ten million keys, and a saturated filter passes every row.
    """
    return df.join(*_build_bloom_filter(keys_df, key_col, n_words), "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key_col: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops."""
    return df.join(*_build_bloom_filter(keys_df, key_col, n_words), "left_anti")


def _build_bloom_filter(
    keys_df: DataFrame, key_col: str, n_words: int
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(key_col)
    word_index = pmod(key_hash, lit(n_words))
    bit_positions = [
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_SLICES
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    bits_are_set = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return broadcast(bitmap_df), bits_are_set

"""A Bloom filter built from DataFrame operations, used to drop unmatched rows before a join's shuffle.

Spark only injects runtime Bloom filters for certain predicates, and not for outer or salted joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Each key sets four bits of one 64-bit word. At five keys per word, the false positive rate is about 1%.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 5

# Caps the broadcast size. Beyond ten million keys the filter stays correct, but false positives increase.
_MAX_FILTER_WORDS = 1 << 21


def bloom_semi_join(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], expected_keys: int
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``build_df``, plus some false positives, without shuffling ``df``."""
    return _bloom_join(df, build_df, keys, expected_keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], expected_keys: int
) -> DataFrame:
    """Return exactly the rows of ``df`` that :func:`bloom_semi_join` drops."""
    return _bloom_join(df, build_df, keys, expected_keys, "left_anti")


def _bloom_join(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    expected_keys: int,
    how: str,
) -> DataFrame:
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys)
    )
    num_words = min(expected_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(num_words))

    def set_bit(mask: Column, hash_index: int) -> Column:
        bit_position = shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )

    mask = reduce(set_bit, range(_BITS_PER_KEY), lit(0).cast("long"))
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)

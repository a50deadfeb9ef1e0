"""Bloom filter joins that avoid shuffling most rows of a large table.

The lookup keys are hashed into a blocked Bloom filter: a table of 64-bit words with at most
``_BLOOM_FILTER_WORDS`` rows regardless of the number of keys, so it is safe to broadcast. Only
rows that pass the filter reach the exact join. A saturated filter produces more false positives
but does not change the join result.

``keys_df`` must have a single column of the same type as ``key``. It is read twice, so it should
be materialized. No columns are added to the input, so its column names cannot conflict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 1 << 21


def bloom_filter_candidates(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return rows with ``key`` in ``keys_df``, plus false positives, without shuffling ``df``."""
    return _apply_bloom_filter(df, key, keys_df, "left_semi")


def bloom_filter_misses(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_filter_candidates`` excludes."""
    return _apply_bloom_filter(df, key, keys_df, "left_anti")


def bloom_semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``keys_df``."""
    return bloom_filter_candidates(df, key, keys_df).join(
        keys_df, key == keys_df[0], "left_semi"
    )


def bloom_anti_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows with ``key`` not in ``keys_df``, trading a shuffle for a rescan."""
    false_positives_df = bloom_filter_candidates(df, key, keys_df).join(
        keys_df, key == keys_df[0], "left_anti"
    )
    return bloom_filter_misses(df, key, keys_df).union(false_positives_df)


def _apply_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(keys_df[0])
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = _bloom_word_and_mask(key)
    might_contain = (word_index == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and a mask of the two bits it sets."""
    key_hash = F.xxhash64(key)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_part.bitwiseAND(63).cast("int")
        )
        for hash_part in (key_hash, F.shiftright(key_hash, 6))
    )
    return F.shiftright(key_hash, 12).bitwiseAND(
        _BLOOM_FILTER_WORDS - 1
    ), first_bit.bitwiseOR(second_bit)

"""Bloom filters that pre-filter a wide table at scan time, before a join shuffles it."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter. Bounds the broadcast size for any number of keys.
FILTER_WORDS = 1 << 19

_BITS_PER_KEY = 3


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` (null-safe), plus false positives.

    `df` is not shuffled. The result is approximate, so an exact join must follow, and the false
    positive rate grows with the number of keys. Columns whose types differ between the two
    DataFrames are ignored, because equal values would hash differently.
    """
    key_columns = [name for name, dtype in keys_df.dtypes if (name, dtype) in df.dtypes]
    return (
        _bloom_filter_join(df, keys_df, key_columns, "left_semi") if key_columns else df
    )


def resolve_duplicates(
    df: DataFrame, key: Sequence[str], resolve_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of `resolve_fn(df)`, applying it only to potential duplicates.

    `resolve_fn` must process each key independently and leave rows with a unique key unchanged.
    Only the key columns are shuffled to find duplicates, so most unique rows avoid the shuffle.
    `df` is scanned three times, so it should be materialised or cached.
    """
    duplicate_keys_df = (
        df.groupBy(*key).agg(F.count("*").alias("key_rows")).filter("key_rows > 1")
    )
    candidates_df, unique_df = (
        _bloom_filter_join(df, duplicate_keys_df, key, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_df.unionByName(resolve_fn(candidates_df))


def _bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    digest = F.xxhash64(*key_columns)
    word_index = F.pmod(F.shiftright(digest, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(digest, i) for i in range(_BITS_PER_KEY)),
    )
    filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        mask.bitwiseAND(F.col("filter_bits")) == mask
    )
    return df.join(F.broadcast(filter_df), might_contain, how)


def _bit_mask(digest: Column, hash_index: int) -> Column:
    position = F.shiftright(digest, 6 * hash_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

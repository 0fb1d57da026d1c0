"""Skew-tolerant joins and join prefilters."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.session import checkpointed

# For short keys, this is a few tens of megabytes as a broadcast hash table.
MAX_BROADCAST_KEYS = 500_000
# Bloom filter size in 64-bit words. With 4 million keys the false positive rate is about 4%.
SIEVE_WORDS = 1 << 19


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just grouped by the join keys needs no shuffle, which silently disables splitting in the most
    common case: joining rows to a per-key aggregate. Adding a hash of the keys as an extra join
    key leaves the result unchanged but forces a separate shuffle on both sides.

    No broadcast hint is applied; Spark still broadcasts a side that turns out to be small.
    In a left, semi or anti join the skewed side must be on the left. Null keys never match, so
    left rows with a null key are salted by another column, preferably an id.
    """
    routing_hash = F.xxhash64(*keys)
    right = right.withColumn("_route", routing_hash)
    non_key_cols = [name for name in left.columns if name not in keys]
    if non_key_cols and how in ("left", "left_anti"):
        has_null_key = reduce(operator.or_, map(F.isnull, keys))
        salt_col = min(non_key_cols, key=lambda name: not name.endswith("_id"))
        routing_hash = F.when(has_null_key, F.xxhash64(salt_col)).otherwise(
            routing_hash
        )
    left = left.withColumn("_route", routing_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; they are null for rows with a null key.

    Unlike a window function, this never moves a whole group to one task. `df` is evaluated twice.
    """
    return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def prefilter_by_broadcast(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in `keys_df` using a broadcast semi join, ahead of expensive work.

    The keys are counted first. If there are too many to broadcast, `df` is returned unfiltered to
    avoid a shuffle.
    """
    keys_df = checkpointed(keys_df)
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def prefilter_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, spared: Column | None = None
) -> DataFrame:
    """Drop most rows with no match in `keys_df` ahead of an exact join, without shuffling `df`.

    The keys are aggregated into a Bloom filter of at most `SIEVE_WORDS` rows, which is broadcast.
    There are no false negatives; the false positive rate grows with the number of keys. The columns
    of `keys_df` must have the same names and types in `df`. Rows matching `spared` are always kept.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    if spared is None:
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    joined = df.join(F.broadcast(bloom_filter), might_contain, "left")
    return joined.filter(F.col("_word").isNotNull() | spared).drop(
        *bloom_filter.columns
    )

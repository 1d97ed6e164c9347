"""Generalized suffix array and longest common prefix (LCP) construction on DataFrames.

The input has one row per symbol: its bigint value `symbol`, a unique bigint position `at` that
increases by one along its sequence, and the suffix length `remaining`. Ranks are computed by
range-partitioned sorts of distinct values and are materialized before use, so no step runs on a
single partition and task retries do not change the result.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize, materialize_and_count

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def build_suffix_sort_keys(symbols: DataFrame) -> DataFrame:
    """Return each suffix's position `at` and lexicographic sort `key`, using prefix doubling.

    Element j of a key is the rank of the suffix's first 2 ** j symbols. A key stops growing once
    it covers its suffix, so each sequence is processed for only as many iterations as its length
    requires.
    """
    suffixes = symbols.selectExpr(
        "at", "remaining", "symbol AS rank", "array(symbol) AS key"
    )
    sequence_window = Window.partitionBy(F.col("at") + F.col("remaining")).orderBy("at")
    completed, prefix_length = [], 1
    while True:
        next_rank = (
            F.lead("rank", prefix_length, -1).over(sequence_window).alias("next")
        )
        paired = suffixes.select(
            "at",
            "remaining",
            "key",
            F.struct("rank", next_rank).alias("pair"),
            (F.first("remaining").over(sequence_window) > prefix_length).alias(
                "active"
            ),
        )
        paired, active_count = materialize_and_count(paired, "active")
        completed.append(paired.filter("NOT active").select("at", "key"))
        if not active_count:
            return reduce(DataFrame.union, completed)
        ranked = _rank_pairs(paired.filter("active"), active_count)
        extended_key = F.when(
            F.col("remaining") > prefix_length, F.array_append("key", F.col("rank"))
        )
        suffixes = ranked.withColumn("key", extended_key.otherwise(F.col("key")))
        prefix_length = 2 * prefix_length


def build_suffix_array(suffixes: DataFrame, *aggregates: Column) -> DataFrame:
    """Build the suffix array from materialized rows with `at`, `remaining` and `key`.

    Returns one row per distinct suffix, with its zero-based sort position `place`, the range
    partition `block` containing it, its occurrence count `copies`, the `aggregates` over those
    occurrences, and `lcp`, the length of its longest common prefix with the preceding suffix.
    """
    distinct_suffixes = suffixes.groupBy("key").agg(
        F.min("at").alias("at"),
        F.min("remaining").alias("remaining"),
        F.count("*").alias("copies"),
        *aggregates,
    )
    ordered = _with_dense_positions(_assign_ranks(distinct_suffixes, "key"))
    previous = ordered.selectExpr(
        "place + 1 AS place",
        "at AS other_at",
        "remaining AS other_remaining",
        "key AS other_key",
    )
    adjacent_pairs = ordered.select("place", "at", "remaining", "key").join(
        previous, "place"
    )
    return ordered.join(_compute_lcp(adjacent_pairs, suffixes), "place", "left").fillna(
        {"lcp": 0}
    )


def _assign_ranks(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort and materialize the rows with an increasing, but not consecutive, `rank`."""
    return materialize(
        df.orderBy(*sort_columns).withColumn("rank", F.monotonically_increasing_id())
    )


def _rank_pairs(df: DataFrame, row_count: int) -> DataFrame:
    pair_counts = df.groupBy("pair").agg(F.count("*").alias("copies"))
    ranks = _assign_ranks(pair_counts, "pair.rank", "pair.next")
    hot_keys = HotKeys.counted(ranks, "pair", "copies", row_count)
    return hot_keys.lookup(df, ranks.drop("copies"), "inner", by=["at"])


def _with_dense_positions(ranked: DataFrame) -> DataFrame:
    """Convert ranks to consecutive positions using the row count of each sort partition."""
    df = ranked.withColumn("block", F.shiftright("rank", _ROW_BITS).cast("int"))
    partition_sizes = dict(df.groupBy("block").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[block]"
    )
    position = partition_offset + F.col("rank").bitwiseAND((1 << _ROW_BITS) - 1)
    return df.withColumn("place", position).drop("rank")


def _compute_lcp(adjacent_pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the `lcp` for each `place` by binary lifting.

    Each iteration advances both suffixes past the longest prefix on which their keys match. Step
    sizes strictly decrease, so a common prefix takes one iteration per set bit in its length.
    """
    left = suffixes.select("at", "remaining", "key")
    right = left.toDF("other_at", "other_remaining", "other_key")
    key_matches = F.array_append(
        F.zip_with("key", "other_key", lambda a, b: a.eqNullSafe(b)), False
    )
    matched_levels = F.array_position(key_matches, False).cast("int") - 1
    matched_length = F.shiftright(
        F.call_function("shiftleft", F.expr("1L"), matched_levels), 1
    )
    min_remaining = F.least("remaining", "other_remaining")

    pairs = adjacent_pairs.withColumn("lcp", F.expr("0L"))
    completed = []
    while True:
        step = F.col("jump")
        advanced = pairs.withColumn(
            "jump", F.least(matched_length, min_remaining)
        ).select(
            "place",
            *((F.col(name) + step).alias(name) for name in ("at", "other_at", "lcp")),
            ((step > 1) & (step < min_remaining)).alias("open"),
        )
        advanced, active_count = materialize_and_count(advanced, "open")
        completed.append(advanced.filter("NOT open").select("place", "lcp"))
        if not active_count:
            return reduce(DataFrame.union, completed)
        pairs = advanced.filter("open").join(left, "at").join(right, "other_at")

"""Approximate distinct counts and quantiles using bounded-size sketches instead of whole groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName
from stancetide.functions.times import (
    MICROS_PER_MILLISECOND,
    from_epoch_seconds,
    utc_day,
    floor_to_units,
)

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
AUTHOR_SKETCH_BITS = 14

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000


def build_daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of authors per subreddit and UTC day, for storage."""
    # Hash author names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), AUTHOR_SKETCH_BITS)
    return (
        comments.filter(F.col("author").isNotNull())
        .groupBy("subreddit", utc_day(from_epoch_seconds("created_utc")).alias("day"))
        .agg(F.count("*").alias("rows_read"), sketch.alias("sketch"))
    )


def estimate_distinct_authors(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct authors per subreddit and `period`, which is any expression over `day`."""
    return sketches.groupBy("subreddit", period.cast("string").alias("period")).agg(
        F.sum("rows_read").alias("rows_read"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
    )


def estimate_upvote_quantiles(
    labelled: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate upvote percentiles per subreddit and label."""
    return (
        labelled.filter(F.col("ups").isNotNull())
        .groupBy("subreddit", "label")
        .agg(
            F.count("*").alias("messages"), *_percentile_aggregates("ups", percentiles)
        )
    )


def estimate_arrival_delays(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-broker latency in milliseconds, per UTC day of arrival."""
    delay_micros = F.unix_micros("published_at") - F.unix_micros("event_time")
    return (
        messages.withColumn(
            "delay", floor_to_units(delay_micros, MICROS_PER_MILLISECOND)
        )
        .groupBy(utc_day("published_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            *_percentile_aggregates("delay", percentiles, suffix="_ms"),
            F.max("delay").alias("max_ms"),
        )
    )


def _percentile_aggregates(
    column: ColumnOrName, percentiles: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return one aggregate per percentile, named like `p50`, all computed from a single sketch."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(percentiles)
    ]

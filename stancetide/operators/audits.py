"""Data quality audits of the hourly totals: duplicates, late messages and stale upvotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import sum_or_zero
from stancetide.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_hour,
    utc_hour,
    floor_to_units,
)
from stancetide.operators.messages import arrival_order
from stancetide.sources.scratch import materialize, materialize_and_count

CANDIDATE_DELAY_MINUTES = (0, 5, 15, 60, 360, 1440)


def audit_duplicate_inflation(messages: DataFrame) -> DataFrame:
    """Return the hours and communities whose totals are inflated by duplicate messages.

    Duplicates are computed as all messages minus each comment's first message. This takes two
    aggregations and avoids sorting the messages of each comment.
    """
    messages_with_id = materialize(
        messages.filter(F.col("id").isNotNull()).select(
            "id",
            "published_at",
            "msg_id",
            utc_hour("event_time").alias("date"),
            "subreddit",
            F.coalesce(F.col("ups").cast("bigint"), F.lit(0)).alias("ups"),
        )
    )
    first_messages = (
        messages_with_id.groupBy("id")
        .agg(
            F.min_by(F.struct("date", "subreddit", "ups"), arrival_order()).alias(
                "first"
            )
        )
        .select("first.*", F.lit(-1).alias("sign"))
    )
    return (
        messages_with_id.select("date", "subreddit", "ups", F.lit(1).alias("sign"))
        .unionByName(first_messages)
        .groupBy("date", "subreddit")
        .agg(
            F.count_if(F.col("sign") > 0).alias("messages"),
            F.sum("sign").alias("repeats"),
            F.sum(F.col("sign") * F.col("ups")).alias("repeat_ups"),
        )
        .filter(F.col("repeats") > 0)
        .withColumn("repeat_share", F.col("repeats") / F.col("messages"))
    )


def audit_watermark_loss(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the late messages that each candidate watermark delay would drop.

    Assumes the watermark advances after every message. A message is dropped if it arrives after
    the one that closes its hourly window. Those closing arrivals form a lookup table with one row
    per delay and hour, which avoids a global sort of the messages.
    """
    arrivals, message_count = materialize_and_count(
        messages.select(arrival_order().alias("arrival"), "event_time", "ups")
    )
    delays = F.lit(sorted(set(delay_minutes))).cast("array<int>")
    losses = (
        arrivals.withColumn("hour", epoch_hour("event_time"))
        .join(materialize(_find_window_closing_arrivals(arrivals, delays)), "hour")
        .filter(F.col("arrival") > F.col("closed_by"))
        .groupBy("delay_minutes")
        .agg(F.count("*").alias("lost_messages"), F.sum("ups").alias("lost_ups"))
    )
    return (
        arrivals.sparkSession.tvf.explode(delays)
        .toDF("delay_minutes")
        .withColumn("messages", F.lit(message_count).cast("bigint"))
        .join(losses, "delay_minutes", "left")
        .fillna(0)
        .withColumn("lost_share", F.try_divide("lost_messages", "messages"))
    )


def audit_upvote_staleness(fetched_comments: DataFrame) -> DataFrame:
    """Summarize, per community, how re-fetched comments changed since their first fetch.

    The hourly totals keep the upvotes a comment had at collection time. `mean_gain` is the average
    increase since then, over re-fetched comments with non-null upvotes in the first and last fetch.
    """
    snapshot = F.struct(
        "retrieved_at", "subreddit", "ups", F.sha2("body", 256).alias("text")
    )
    is_refetched = F.col("last.retrieved_at") > F.col("first.retrieved_at")
    is_edited = ~F.col("last.text").eqNullSafe(F.col("first.text"))
    ups_gain = F.when(
        is_refetched, F.col("last.ups").cast("bigint") - F.col("first.ups")
    )
    return (
        fetched_comments.withColumn("copy", snapshot)
        .groupBy("id")
        .agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
        .groupBy(F.lower("last.subreddit").alias("community"))
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_refetched).alias("refetched"),
            F.count_if(is_edited).alias("reworded"),
            sum_or_zero(ups_gain).alias("ups_gained"),
            F.avg(ups_gain).alias("mean_gain"),
        )
    )


def _find_window_closing_arrivals(arrivals: DataFrame, delays: Column) -> DataFrame:
    """Find, per delay and hour, the first arrival that advances the watermark past that hour."""
    minute = F.col("minute")
    by_minute = (
        arrivals.groupBy(
            floor_to_units(F.unix_micros("event_time"), MICROS_PER_MINUTE).alias(
                "minute"
            )
        )
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("delay_minutes", F.explode(delays))
    )

    def build_hour_entry(epoch_minute: Column, arrival: Column) -> Column:
        hour = floor_to_units(epoch_minute * MICROS_PER_MINUTE, MICROS_PER_HOUR)
        return F.struct(hour.alias("hour"), arrival.alias("reached_by"))

    watermark_entry = build_hour_entry(
        minute - F.col("delay_minutes"), F.col("arrival")
    )
    # Every hour with messages needs a row, even if the watermark never falls within it.
    hour_entries = F.array(watermark_entry, build_hour_entry(minute, F.lit(None)))
    later_hours_window = (
        Window.partitionBy("delay_minutes")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_minute.select("delay_minutes", F.inline(hour_entries))
        .groupBy("delay_minutes", "hour")
        .agg(F.min("reached_by").alias("reached_by"))
        .select(
            "delay_minutes",
            "hour",
            F.min("reached_by").over(later_hours_window).alias("closed_by"),
        )
    )

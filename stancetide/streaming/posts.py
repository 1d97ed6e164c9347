"""Streaming jobs that aggregate and archive posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.prompts import topic_text
from stancetide.operators.archives import PostArchive
from stancetide.operators.hourly import WINDOW_DURATION, with_window_date
from stancetide.operators.messages import get_accepted_messages, get_rejected_messages
from stancetide.operators.topic import TopicFilter
from stancetide.schemas import (
    BIGINT,
    DOUBLE,
    POST_MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable, ResultTable
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch
from stancetide.streaming.sinks import upsert_into, with_quarantine

HOURLY_POSTS_SCHEMA = build_schema(
    date=TIMESTAMP,
    subreddit=STRING,
    posts_count=BIGINT,
    topic_count=BIGINT,
    preview_count=BIGINT,
    total_ups=BIGINT,
    mean_upvote_ratio=DOUBLE,
)


def open_hourly_posts_table(folder: Folder) -> KeyedTable:
    """Open the output table of `start_hourly_posts`."""
    return KeyedTable(folder, HOURLY_POSTS_SCHEMA, ["date", "subreddit"])


def start_hourly_posts(
    envelopes: DataFrame,
    topic_filter: TopicFilter,
    table: ResultTable,
    options: RunOptions,
    quarantine: Folder | None = None,
) -> Job:
    """Upsert hourly totals per community from a stream of post messages, including duplicates."""
    totals_df = (
        topic_filter.apply(
            get_accepted_messages(envelopes, POST_MESSAGE_SCHEMA),
            topic_text("title", "text"),
        )
        .withWatermark("event_time", options.watermark)
        .groupBy(F.window("event_time", WINDOW_DURATION), "subreddit")
        .agg(
            F.count("*").alias("posts_count"),
            F.count_if("on_topic").alias("topic_count"),
            F.count("preview").alias("preview_count"),
            F.sum("ups").alias("total_ups"),
            F.avg("upvote_ratio").alias("mean_upvote_ratio"),
        )
    )
    job = upsert_into(with_window_date(totals_df), table, options.part("totals"))
    return with_quarantine(
        job, get_rejected_messages(envelopes, POST_MESSAGE_SCHEMA), quarantine, options
    )


def start_post_archive(
    feed: DataFrame,
    topic_filter: TopicFilter,
    archive: PostArchive,
    options: RunOptions,
) -> Job:
    """Merge each micro-batch of fetched posts into the post archive."""
    archive.create()
    return for_each_batch(
        feed, lambda batch_df, _: archive.load(batch_df, topic_filter), options
    )

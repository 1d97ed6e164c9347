"""Queries that ingest and archive raw comments and posts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.records import ALL_COMMUNITIES
from stancetide.operators import audits, collection
from stancetide.operators.archives import PostArchive
from stancetide.operators.context import with_parent_context
from stancetide.plans.inputs import Inputs
from stancetide.session import run_concurrently
from stancetide.sources.append_log import generate_entry_name
from stancetide.streaming.collector import COMMENTS, POSTS
from stancetide.streaming.posts import start_post_archive


def collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the watched communities' on-topic comments to a topic, and return its messages."""
    inputs = Inputs(spark, data_dir)
    collector = inputs.collector(inputs.watched)
    collector.start(COMMENTS, inputs.backlog_run("raw_comments")).wait()
    return collector.published(COMMENTS)


def collect_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the watched communities' posts to a topic, and return its messages."""
    inputs = Inputs(spark, data_dir)
    collector = inputs.collector(inputs.watched)
    collector.start(POSTS, inputs.backlog_run("raw_submissions")).wait()
    return collector.published(POSTS)


def route_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-publish comments and posts for all communities; aggregate by topic and community."""
    collector = Inputs(spark, data_dir).collector(ALL_COMMUNITIES)

    def publish(kind: str) -> DataFrame:
        collector.run(kind)
        messages = collector.published(kind)
        return messages.select(
            F.lit(kind).alias("topic"), "subreddit", "id", "timestamp"
        )

    comments, posts = run_concurrently(
        spark, [partial(publish, COMMENTS), partial(publish, POSTS)]
    )
    return (
        comments.unionByName(posts)
        .groupBy("topic", "subreddit")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def comment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid comments from watched communities and return them with the reason."""
    inputs = Inputs(spark, data_dir)
    quarantine = inputs.collector(inputs.watched).rejects(COMMENTS)
    quarantine.append(inputs.feed.rejects(), generate_entry_name())
    return quarantine.read().select(
        "id", "retrieved_at", "subreddit", "link_id", "reason"
    )


def collector_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw comments per community by outcome: rejected, off topic or on topic."""
    inputs = Inputs(spark, data_dir)
    return collection.compute_collector_funnel(
        inputs.comments, inputs.posts, inputs.gate, inputs.watched
    )


def parent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived comment's parent text, flagging parents missing from the archive."""
    comments = with_parent_context(Inputs(spark, data_dir).comments)
    return comments.select("id", "parent_id", "parent_kind", "parent_content")


def merge_submission_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw posts into the post archive one day at a time, and return the archive."""
    inputs = Inputs(spark, data_dir)
    archive = PostArchive(inputs.work / "archive")
    inputs.replay_daily(
        "raw_submissions",
        lambda stream, options: start_post_archive(
            stream, inputs.gate, archive, options
        ),
    )
    return archive.read()


def upvote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize upvote and text changes since each comment's first fetch, per community."""
    return audits.audit_upvote_staleness(Inputs(spark, data_dir).comments)

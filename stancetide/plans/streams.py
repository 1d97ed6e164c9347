"""Queries that run the streaming jobs over the stored feeds until all input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.operators import dashboard
from stancetide.plans.inputs import Inputs
from stancetide.schemas import BIGINT, DATE, HOURLY_STANCE_SCHEMA, STRING, build_schema
from stancetide.sources.append_log import AppendLog
from stancetide.sources.keyed_table import open_hourly_table
from stancetide.sources.panels import PanelStore
from stancetide.streaming import hourly
from stancetide.streaming.authors import StanceTransitionCounter
from stancetide.streaming.collector import COMMENTS, POSTS
from stancetide.streaming.freshness import open_delay_table, start_arrival_delays
from stancetide.streaming.live_collector import LiveCollector, union_feeds
from stancetide.streaming.posts import open_hourly_posts_table, start_hourly_posts
from stancetide.streaming.reports import JobReport
from stancetide.streaming.stance_job import start_hourly_stance
from stancetide.streaming.threads import (
    EarlyCommentMatcher,
    ParentEnrichment,
    ThreadSessionizer,
)

_PUBLISHED_TOTALS_SCHEMA = build_schema(
    delivery=DATE,
    table_name=STRING,
    table_rows=BIGINT,
    comments=BIGINT,
    total_ups=BIGINT,
)


def stream_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job over the full message log and return its hourly table."""
    inputs = Inputs(spark, data_dir)
    table = open_hourly_table(inputs.work / "hourly")
    stream = inputs.stream("comment_topic")
    run = inputs.backlog_run("comment_topic")
    start_hourly_stance(
        stream, inputs.lexicon, table, run, inputs.work / "quarantine"
    ).wait()
    return table.read()


def stream_feed_to_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: raw feed, collector, topic, subword model and hourly table."""
    inputs = Inputs(spark, data_dir)
    collector = inputs.collector(inputs.watched)
    collector.start(COMMENTS, inputs.backlog_run("raw_comments", "collector")).wait()

    table = open_hourly_table(inputs.work / "hourly")
    stream = collector.topic(COMMENTS).stream()
    run = inputs.backlog_run("raw_comments")
    quarantine_dir = collector.quarantine / "messages"
    start_hourly_stance(stream, inputs.subword_model, table, run, quarantine_dir).wait()
    return table.read()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches and return the hourly table, excluding messages for closed windows."""
    inputs = Inputs(spark, data_dir)
    table = open_hourly_table(inputs.work / "hourly")
    inputs.replay_daily(
        "comment_topic",
        lambda stream, run: start_hourly_stance(stream, inputs.lexicon, table, run),
    )
    return table.read()


def stream_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly job's read, rejected, late, counted and written rows per daily batch."""
    inputs = Inputs(spark, data_dir)
    table = open_hourly_table(inputs.work / "hourly")
    report = JobReport(inputs.work / "report")
    inputs.replay_daily(
        "comment_topic",
        lambda stream, run: start_hourly_stance(
            stream, inputs.lexicon, table, run, report=report
        ),
    )
    return report.read()


def stream_publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly table and panels to fixed paths; return their totals after each day."""
    inputs = Inputs(spark, data_dir)
    table = open_hourly_table(inputs.work / "hourly")
    panels = PanelStore(inputs.work / "published")
    publish = partial(dashboard.refresh, table, panels)
    totals_log = AppendLog(inputs.work / "readings", _PUBLISHED_TOTALS_SCHEMA)

    def record_published_totals(day: str) -> None:
        totals = dashboard.summarize_published_tables(panels)
        totals_log.append(totals.withColumn("delivery", F.lit(day).cast("date")), day)

    inputs.replay_daily(
        "comment_topic",
        lambda stream, run: start_hourly_stance(
            stream, inputs.lexicon, table, run, after_batch=publish
        ),
        after_day=record_published_totals,
    )
    return totals_log.read()


def stream_collect_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect both live feeds, buffering comments until their post arrives; return the outcomes."""
    inputs = Inputs(spark, data_dir)
    collector = LiveCollector(inputs.collector(inputs.watched), inputs.work / "archive")
    inputs.replay_daily(
        "raw_comments", collector.start, union_feeds(inputs.comments, inputs.posts)
    )
    return collector.outcomes()


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly job's change feed: the totals inserted or updated by each daily batch."""
    inputs = Inputs(spark, data_dir)
    change_log = AppendLog(inputs.work / "changes", hourly.HOURLY_CHANGE_SCHEMA)
    inputs.replay_daily(
        "comment_topic",
        lambda stream, run: hourly.start_change_feed(
            stream, inputs.lexicon, change_log, run
        ),
    )
    return change_log.read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly windows finalized by the watermark to Parquet and return them."""
    inputs = Inputs(spark, data_dir)
    output_dir = inputs.work / "closed_hours"
    stream = inputs.stream("comment_topic")
    run = inputs.backlog_run("comment_topic")
    hourly.start_finalized_hourly_totals(stream, inputs.lexicon, output_dir, run).wait()
    return spark.read.schema(HOURLY_STANCE_SCHEMA).parquet(output_dir.path)


def stream_distinct_hourly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches and return hourly totals with comments deduplicated by id."""
    inputs = Inputs(spark, data_dir)
    table = hourly.open_distinct_hourly_table(inputs.work / "hourly")
    inputs.replay_daily(
        "comment_topic",
        lambda stream, run: hourly.start_distinct_hourly(
            stream, inputs.lexicon, table, run
        ),
    )
    return table.read().select(*HOURLY_STANCE_SCHEMA.names)


def stream_sliding_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comments and upvotes per stance in one-hour windows sliding every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    table = hourly.open_sliding_stance_table(inputs.work / "sliding")
    stream = inputs.stream("comment_topic")
    run = inputs.backlog_run("comment_topic")
    hourly.start_sliding_stance(stream, inputs.lexicon, table, run).wait()
    return table.read()


def stream_hourly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts, consume their topic, and return hourly post counts per community."""
    inputs = Inputs(spark, data_dir)
    collector = inputs.collector(inputs.watched)
    collector.start(POSTS, inputs.backlog_run("raw_submissions", "collector")).wait()

    table = open_hourly_posts_table(inputs.work / "hourly_posts")
    stream = collector.topic(POSTS).stream()
    run = inputs.backlog_run("raw_submissions")
    start_hourly_posts(
        stream, inputs.gate, table, run, collector.quarantine / "messages"
    ).wait()
    return table.read()


def stream_parent_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reply with its parent's text as of retrieval, using an archive updated daily."""
    inputs = Inputs(spark, data_dir)
    enrichment = ParentEnrichment(inputs.work)
    inputs.replay_daily("raw_comments", enrichment.start)
    return enrichment.read()


def stream_comment_post_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the comment and post streams to find the comments made in each post's first hour."""
    inputs = Inputs(spark, data_dir)
    matcher = EarlyCommentMatcher(inputs.work)
    feeds = inputs.stream("raw_comments"), inputs.stream("raw_submissions")
    matcher.start(*feeds, inputs.backlog_run("raw_comments")).wait()
    return matcher.read()


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each thread's comments to show when old threads become active again."""
    inputs = Inputs(spark, data_dir)
    sessionizer = ThreadSessionizer(inputs.work / "slots")
    sessionizer.start(
        inputs.stream("raw_comments"), inputs.backlog_run("raw_comments")
    ).wait()
    return sessionizer.read()


def stream_stance_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often authors keep or change their stance, per daily batch."""
    inputs = Inputs(spark, data_dir)
    counter = StanceTransitionCounter(inputs.work)
    inputs.replay_daily(
        "comment_topic", lambda stream, run: counter.start(stream, inputs.lexicon, run)
    )
    return counter.read()


def stream_approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from comment creation to arrival at the broker, per day."""
    inputs = Inputs(spark, data_dir)
    table = open_delay_table(inputs.work / "delays")
    stream = inputs.stream("comment_topic")
    run = inputs.backlog_run("comment_topic")
    start_arrival_delays(stream, table, run).wait()
    return table.read()

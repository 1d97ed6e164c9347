"""Publish fetched comments and posts as JSON messages, with one topic per record kind."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stancetide.functions.records import Communities
from stancetide.operators import collection
from stancetide.operators.messages import decode_messages, encode_messages
from stancetide.operators.topic import TopicFilter
from stancetide.schemas import (
    COMMENT_MESSAGE_SCHEMA,
    POST_MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from stancetide.session import run_concurrently
from stancetide.sources.append_log import AppendLog, generate_entry_name
from stancetide.sources.folders import Folder
from stancetide.sources.tables import TABLE_SCHEMAS, TableReader
from stancetide.sources.topics import Topic, open_topic
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch

logger = logging.getLogger(__name__)

COMMENTS = "comments"
POSTS = "posts"

# Maps each supported record kind, including aliases, to its destination topic.
TOPIC_BY_KIND = {"comments": COMMENTS, "posts": POSTS, "submissions": POSTS}

_SOURCE_TABLE_BY_TOPIC = {COMMENTS: "raw_comments", POSTS: "raw_submissions"}
_MESSAGE_SCHEMAS = {COMMENTS: COMMENT_MESSAGE_SCHEMA, POSTS: POST_MESSAGE_SCHEMA}


def get_topic_name(kind: str) -> str:
    """Return the topic name for a record kind. Raise `ValueError` if the kind is unknown."""
    if kind not in TOPIC_BY_KIND:
        raise ValueError(
            f"unknown record kind {kind!r}; choose from {', '.join(TOPIC_BY_KIND)}"
        )
    return TOPIC_BY_KIND[kind]


@dataclass(frozen=True)
class Collector:
    """Publishes records from the given `communities`, or 'all', and quarantines invalid ones.

    `broker` is a `kafka://` address or the parent directory of the topic directories, and
    `topic_prefix` is prepended to both topic names. The topic filter uses the manually
    maintained word lists in `tables`.
    """

    tables: TableReader
    communities: Communities
    broker: str
    quarantine: Folder
    stem_keywords: bool = True
    topic_prefix: str = ""

    def run(self, kind: str, feed: DataFrame | None = None) -> None:
        """Publish fetched records in batch mode, defaulting to the kind's full source table."""
        topic_name = get_topic_name(kind)
        feed = (
            self.tables.read(_SOURCE_TABLE_BY_TOPIC[topic_name])
            if feed is None
            else feed
        )
        self._publish(topic_name, feed, generate_entry_name())

    def start(
        self, kind: str, options: RunOptions, feed: DataFrame | None = None
    ) -> Job:
        """Start the streaming version of `run`. Each micro-batch re-reads the lookup tables.

        This is intended for complete tables. Use `LiveCollector` if posts can arrive late.
        """
        topic_name = get_topic_name(kind)
        feed = (
            self.tables.stream(_SOURCE_TABLE_BY_TOPIC[topic_name])
            if feed is None
            else feed
        )
        return for_each_batch(
            feed, partial(self._publish, topic_name), options.part(topic_name)
        )

    def topic(self, kind: str) -> Topic:
        """Return a record kind's destination topic, which is created on demand, never truncated."""
        return open_topic(
            self.tables.spark, self.broker, self.topic_prefix + get_topic_name(kind)
        )

    def published(self, kind: str) -> DataFrame:
        """Read and decode all messages in a record kind's topic."""
        return decode_messages(
            self.topic(kind).read(), _MESSAGE_SCHEMAS[get_topic_name(kind)]
        )

    def rejects(self, kind: str) -> AppendLog:
        """Return a record kind's quarantine log, which holds full records and their `reason`."""
        topic_name = get_topic_name(kind)
        return AppendLog(
            self.quarantine / topic_name,
            build_schema(
                TABLE_SCHEMAS[_SOURCE_TABLE_BY_TOPIC[topic_name]], reason=STRING
            ),
        )

    @cached_property
    def gate(self) -> TopicFilter:
        """The topic filter built from the manually maintained keyword list."""
        return TopicFilter.from_tables(self.tables, self.stem_keywords)

    def _publish(self, topic_name: str, feed: DataFrame, entry: str) -> None:
        if topic_name == COMMENTS:
            comments = self.tables.read(_SOURCE_TABLE_BY_TOPIC[COMMENTS])
            posts = self.tables.read(_SOURCE_TABLE_BY_TOPIC[POSTS])
            comment_feed = collection.CommentFeed(
                feed, comments, posts, self.communities
            )
            rejected_df = comment_feed.rejects()
            accepted_df = comment_feed.messages(self.gate)
        else:
            rejected_df = collection.get_rejected_posts(feed, self.communities)
            accepted_df = collection.build_post_messages(feed, self.communities)
        messages = encode_messages(accepted_df, _MESSAGE_SCHEMAS[topic_name])
        write_tasks = [
            partial(
                _write_and_log,
                self.rejects(topic_name).append,
                rejected_df,
                entry,
                f"rejected {topic_name}",
            ),
            partial(
                _write_and_log,
                self.topic(topic_name).publish,
                messages,
                entry,
                f"published {topic_name}",
            ),
        ]
        run_concurrently(feed.sparkSession, write_tasks)


def _write_and_log(write: Callable, rows: DataFrame, entry: str, what: str) -> None:
    """Write rows and log the observed row count. Nothing is logged if the write is skipped."""
    observation = Observation()
    if write(rows.observe(observation, F.count("*").alias("rows")), entry):
        logger.info("%s: %s=%d", entry, what, observation.get["rows"])

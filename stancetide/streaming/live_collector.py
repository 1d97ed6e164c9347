"""Comment collector for live feeds, where a comment can arrive before its post."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.payloads import decode_payload, encode_payload
from stancetide.functions.records import (
    in_communities,
    parent_comment_id,
    post_key,
    thread_post_id,
)
from stancetide.functions.times import utc_day
from stancetide.operators.archives import CommentArchive, PostArchive
from stancetide.operators.collection import NO_AUTHOR, OFF_TOPIC
from stancetide.operators.context import build_parent_lookup, build_post_lookup
from stancetide.operators.rows import latest_copies
from stancetide.operators.skew import HotKeys
from stancetide.schemas import (
    BIGINT,
    COMMENT_MESSAGE_SCHEMA,
    DATE,
    RAW_COMMENT_SCHEMA,
    STRING,
    build_schema,
)
from stancetide.session import run_concurrently
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.key_filter import apply_bloom_filter, resolve_duplicates
from stancetide.sources.keyed_table import KeyedTable
from stancetide.sources.scratch import cached, materialize
from stancetide.streaming.collector import COMMENTS, Collector
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch

logger = logging.getLogger(__name__)

PUBLISHED = "published"
WAITING = "waiting"

# Duplicate rows within a batch are buffered as one row, with their count in `copies`.
_PENDING_COMMENT_SCHEMA = build_schema(
    RAW_COMMENT_SCHEMA, arrived_in=STRING, copies=BIGINT
)
_PENDING_COMMENT_KEY = ("link_id", "id", "retrieved_at", "arrived_in")
_DECISION_SCHEMA = build_schema(
    build_schema(
        **{
            name: _PENDING_COMMENT_SCHEMA[name].dataType
            for name in (*_PENDING_COMMENT_KEY, "copies")
        }
    ),
    outcome=STRING,
    decided_on=DATE,
    message_digest=STRING,
)
_FETCH_KEY = ("id", "retrieved_at")
_LOOKUP_KEYS = ("parent_id", "link_id")
_CONTEXT_COLUMNS = ("parent_content", "submission_text", "submission_title")


def union_feeds(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Union two batch or streaming feeds into rows of `retrieved_at` and a `comment` or `post`."""
    return comments.select("retrieved_at", F.struct("*").alias("comment")).unionByName(
        posts.select("retrieved_at", F.struct("*").alias("post")),
        allowMissingColumns=True,
    )


class LiveCollector:
    """Archives both feeds in `folder`, and publishes each comment once its post has arrived.

    The topic filter runs once per post, when it is archived. Each batch looks up only the posts,
    parents and pending comments it needs, skipping archive data that cannot contain them.
    Comments are classified by key; text columns are carried only for those published or buffered.
    """

    def __init__(self, collector: Collector, folder: Folder):
        self.collector = collector
        self.topic = collector.topic(COMMENTS).create()
        self.comments = CommentArchive(folder / "comments").create()
        self.posts = PostArchive(folder / "posts").create()
        self.waiting = KeyedTable(
            folder / "waiting", _PENDING_COMMENT_SCHEMA, _PENDING_COMMENT_KEY
        ).create()
        self.decisions = AppendLog(folder / "decisions", _DECISION_SCHEMA)

    def start(self, feed: DataFrame, options: RunOptions) -> Job:
        """Start processing a stream built by `union_feeds`."""
        return for_each_batch(feed, self.process, options)

    def process(self, feed: DataFrame, entry: str) -> None:
        """Archive a micro-batch, route its comments and log the outcomes. Each step can be retried.

        Released comments are deleted from the pending table only after their decisions are stored,
        so a retried batch either sees the same comments as before or has nothing left to decide.
        """
        if not self.decisions.has(entry):
            with cached(feed):
                outcomes_df = self._decide(self._archive(feed, entry), entry)
                batch_date = feed.agg(F.max(utc_day("retrieved_at"))).scalar()
                self.decisions.append(
                    outcomes_df.withColumn("decided_on", batch_date), entry
                )
        decisions_df = self.decisions.read_entry(entry)
        self.waiting.delete(decisions_df.filter(F.col("arrived_in") != entry))
        outcome_counts = sorted(decisions_df.groupBy("outcome").sum("copies").collect())
        logger.info(
            "%s: %s",
            entry,
            ", ".join(f"{outcome}={count}" for outcome, count in outcome_counts),
        )

    def outcomes(self) -> DataFrame:
        """Return each in-scope comment's outcome, with the context from its published message."""
        context_df = (
            self.topic.read()
            .select(
                F.sha2("value", 256).alias("message_digest"),
                F.inline(F.array(decode_payload("value", COMMENT_MESSAGE_SCHEMA))),
            )
            .select("message_digest", *_CONTEXT_COLUMNS)
        )
        resolved_df = self.decisions.read().filter(F.col("outcome") != WAITING)
        published_df = resolved_df.join(
            context_df.dropDuplicates(["message_digest"]), "message_digest"
        )
        unpublished_df = resolved_df.filter(F.col("outcome") != PUBLISHED).unionByName(
            self.waiting.read().withColumn("outcome", F.lit(WAITING)),
            allowMissingColumns=True,
        )
        outcomes_df = _explode_duplicates(
            published_df.unionByName(unpublished_df, allowMissingColumns=True)
        )
        return outcomes_df.select(
            *_FETCH_KEY, "outcome", "decided_on", *_CONTEXT_COLUMNS
        )

    def _archive(self, feed: DataFrame, entry: str) -> DataFrame:
        """Archive a batch. Return its in-scope comments and pending ones whose post has arrived."""
        comments = feed.filter("comment IS NOT NULL").select("comment.*")
        posts = feed.filter("post IS NOT NULL").select("post.*")
        incoming_df = comments.filter(
            in_communities(self.collector.communities)
        ).select(
            *RAW_COMMENT_SCHEMA.names,
            F.lit(entry).alias("arrived_in"),
            F.lit(1).alias("copies"),
        )

        def read_released() -> DataFrame:
            return materialize(
                self.waiting.read(only=posts.select(post_key().alias("link_id")))
            )

        topic_filter = self.collector.gate
        latest_df = resolve_duplicates(comments, ["id"], latest_copies)
        archive_tasks = partial(self.comments.upsert, latest_df), partial(
            self.posts.load, posts, topic_filter
        )
        released_df, *_ = run_concurrently(
            feed.sparkSession, [read_released, *archive_tasks]
        )
        return incoming_df.unionByName(released_df)

    def _decide(self, comments: DataFrame, entry: str) -> DataFrame:
        """Publish, reject or buffer comments, and return their keys with each `outcome`."""
        lookup_tasks = partial(self._threads_of, comments), partial(
            HotKeys.of_each, comments, *_LOOKUP_KEYS
        )
        threads, (hot_parents, hot_threads) = run_concurrently(
            comments.sparkSession, lookup_tasks
        )
        valid_df = comments.filter(F.col("author").isNotNull())

        def publish_on_topic() -> DataFrame:
            on_topic_threads = threads.filter("on_topic")
            messages = materialize(
                self._messages(valid_df, on_topic_threads, hot_parents, hot_threads)
            )
            self.topic.publish(_explode_duplicates(messages), entry)
            digest = F.sha2("value", 256)
            return messages.withColumns(
                {"outcome": F.lit(PUBLISHED), "message_digest": digest}
            )

        def buffer_pending() -> DataFrame:
            classified_df = _classify_comments(comments, threads, hot_threads)
            unpublished_df = materialize(
                classified_df.filter(F.col("outcome") != PUBLISHED)
            )
            missing_post_keys = unpublished_df.filter(
                F.col("outcome") == WAITING
            ).select("link_id")
            candidates_df = _collapse_duplicates(
                apply_bloom_filter(valid_df, missing_post_keys)
            )
            self.waiting.upsert(
                hot_threads.lookup(candidates_df, threads, "left_anti", _FETCH_KEY)
            )
            return unpublished_df

        rejected_df = _explode_duplicates(comments.filter("author IS NULL")).withColumn(
            "reason", F.lit(NO_AUTHOR)
        )
        write_rejects = partial(
            self.collector.rejects(COMMENTS).append, rejected_df, entry
        )
        published_df, unpublished_df, _ = run_concurrently(
            comments.sparkSession, [publish_on_topic, buffer_pending, write_rejects]
        )
        return published_df.unionByName(unpublished_df, allowMissingColumns=True)

    def _messages(
        self,
        valid_df: DataFrame,
        threads: DataFrame,
        hot_parents: HotKeys,
        hot_threads: HotKeys,
    ) -> DataFrame:
        """Build the encoded message, as `value`, for each comment in the given threads.

        Posts are joined last, so their text is never shuffled once per comment.
        """
        candidates_df = apply_bloom_filter(valid_df, threads.select("link_id"))
        archived_df = self.comments.read(
            only=candidates_df.select(parent_comment_id().alias("id"))
        )
        parents = build_parent_lookup(archived_df, parent_content="body")
        enriched_df = hot_parents.lookup(candidates_df, parents, by=_FETCH_KEY)
        return (
            hot_threads.lookup(enriched_df, threads, "inner", _FETCH_KEY)
            .withColumnRenamed("created_utc", "timestamp")
            .select(
                *_PENDING_COMMENT_KEY,
                "copies",
                encode_payload(COMMENT_MESSAGE_SCHEMA).alias("value"),
            )
        )

    def _threads_of(self, comments: DataFrame) -> DataFrame:
        """Look up the archived posts for these comments, including text only for on-topic posts."""
        posts = self.posts.read(only=comments.select(thread_post_id().alias("id")))
        on_topic = F.col("on_topic")
        threads = build_post_lookup(
            posts.filter(on_topic.isNotNull()),
            on_topic=on_topic,
            submission_title=F.when(on_topic, F.col("title")),
            submission_text=F.when(on_topic, F.col("selftext")),
        )
        return materialize(threads)


def _classify_comments(
    comments: DataFrame, threads: DataFrame, hot_threads: HotKeys
) -> DataFrame:
    """Return each comment's key with its `copies` count and `outcome`."""
    keys_df = comments.groupBy(
        *_PENDING_COMMENT_KEY, F.col("author").isNull().alias("no_author")
    ).agg(F.sum("copies").alias("copies"))
    outcome = (
        F.when(F.col("no_author"), NO_AUTHOR)
        .when(F.col("on_topic").isNull(), WAITING)
        .when(F.col("on_topic"), PUBLISHED)
        .otherwise(OFF_TOPIC)
    )
    joined_df = hot_threads.lookup(keys_df, threads, by=_FETCH_KEY)
    return joined_df.select(*_PENDING_COMMENT_KEY, "copies", outcome.alias("outcome"))


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*RAW_COMMENT_SCHEMA.names, "arrived_in").agg(
        F.sum("copies").alias("copies")
    )


def _explode_duplicates(df: DataFrame) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))

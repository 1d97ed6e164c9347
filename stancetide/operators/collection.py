"""Collector transformations that filter, enrich, flatten or reject fetched records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import sum_where
from stancetide.functions.prompts import topic_text
from stancetide.functions.records import (
    Communities,
    first_preview_url,
    in_communities,
    parent_comment_id,
    thread_post_id,
)
from stancetide.models.scorer import Scorer
from stancetide.operators.context import TextContext, build_post_lookup
from stancetide.operators.labelling import create_labeller
from stancetide.operators.messages import get_accepted_records
from stancetide.operators.rows import latest_copies
from stancetide.operators.skew import HotKeys
from stancetide.operators.topic import TopicFilter, flag_on_topic_posts
from stancetide.schemas import COMMENT_MESSAGE_SCHEMA, POST_MESSAGE_SCHEMA
from stancetide.sources.key_filter import apply_bloom_filter
from stancetide.sources.scratch import materialize

NO_AUTHOR = "no_author"
NO_POST = "no_post"
OFF_TOPIC = "off_topic"
ON_TOPIC = "on_topic"

_FETCH_KEY = ("id", "retrieved_at")


class CommentFeed:
    """Prepares fetched comments from `communities` for publishing to the message topic.

    `comments` and `posts` are the archives used to look up the latest parent comments and posts.
    """

    def __init__(
        self,
        feed: DataFrame,
        comments: DataFrame,
        posts: DataFrame,
        communities: Communities,
    ):
        self._feed = feed
        self._comments = comments
        self._posts = posts
        self._wanted = feed.filter(in_communities(communities))
        self._row_count = feed.count()
        self._hot_threads = HotKeys.of(feed, "link_id", self._row_count)

    def messages(self, topic_filter: TopicFilter) -> DataFrame:
        """Return the message fields of each comment that has an author and an on-topic post."""
        return self._on_topic(topic_filter, TextContext()).select(
            *COMMENT_MESSAGE_SCHEMA.names
        )

    def labelled(self, topic_filter: TopicFilter, scorer: Scorer) -> DataFrame:
        """Validate and label the messages as a consumer would, bypassing the message topic."""
        labeller = create_labeller(scorer)
        return labeller.label(
            get_accepted_records(self._on_topic(topic_filter, labeller))
        )

    def rejects(self) -> DataFrame:
        """Return comments with a missing author or post, with all columns plus a `reason`."""
        post_keys = build_post_lookup(self._posts).distinct()
        valid_df = self._wanted.filter(_has_author())
        missing_post_keys = (
            valid_df.select("link_id")
            .distinct()
            .join(post_keys, "link_id", "left_anti")
        )
        orphan_candidates = apply_bloom_filter(valid_df, missing_post_keys)
        orphans = self._hot_threads.lookup(
            orphan_candidates, post_keys, "left_anti", _FETCH_KEY
        )
        rejected_df = self._wanted.filter(~_has_author()).unionByName(orphans)
        reason = F.when(_has_author(), NO_POST).otherwise(NO_AUTHOR)
        return rejected_df.select(*self._feed.columns, reason.alias("reason"))

    def _on_topic(self, topic_filter: TopicFilter, context: TextContext) -> DataFrame:
        """Apply the topic filter once per thread and add context to the comments that pass.

        Post columns are joined last to avoid shuffling them once per comment. That join also
        drops the Bloom filter's false positives.
        """
        valid_df = self._wanted.filter(_has_author()).withColumnRenamed(
            "created_utc", "timestamp"
        )
        posts = _lookup_latest_records(
            self._posts, valid_df.select(thread_post_id().alias("id"))
        )
        threads = materialize(
            context.threads(topic_filter.apply(posts, topic_text()).filter("on_topic"))
        )
        candidates = apply_bloom_filter(valid_df, threads.select("link_id"))

        parents = _lookup_latest_records(
            self._comments, candidates.select(parent_comment_id().alias("id"))
        )
        with_parents = HotKeys.of(self._feed, "parent_id", self._row_count).lookup(
            context.own(candidates),
            context.parents(context.own(parents)),
            by=_FETCH_KEY,
        )
        return self._hot_threads.lookup(with_parents, threads, "inner", _FETCH_KEY)


def _lookup_latest_records(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the latest record for each id, Bloom-filtering the archive to reduce the shuffle."""
    ids = ids.filter(F.col("id").isNotNull()).distinct()
    return latest_copies(apply_bloom_filter(archive, ids).join(ids, "id", "left_semi"))


def build_post_messages(feed: DataFrame, communities: Communities) -> DataFrame:
    """Return the message fields of each post with an author. Posts are not filtered by topic."""
    return (
        feed.filter(in_communities(communities) & _has_author())
        .withColumnsRenamed({"created_utc": "timestamp", "selftext": "text"})
        .withColumn("preview", first_preview_url())
        .select(*POST_MESSAGE_SCHEMA.names)
    )


def get_rejected_posts(feed: DataFrame, communities: Communities) -> DataFrame:
    """Return the posts in `feed` with a missing author, with all columns plus a `reason`."""
    rejected_df = feed.filter(in_communities(communities) & ~_has_author())
    return rejected_df.withColumn("reason", F.lit(NO_AUTHOR))


def compute_collector_funnel(
    comments: DataFrame,
    posts: DataFrame,
    topic_filter: TopicFilter,
    communities: Communities,
) -> DataFrame:
    """Count fetched comments by collector outcome for each community, watched or not."""
    outcome = (
        F.when(~F.col("has_author"), NO_AUTHOR)
        .when(F.col("on_topic").isNull(), NO_POST)
        .when(~F.col("on_topic"), OFF_TOPIC)
        .otherwise(ON_TOPIC)
    )
    outcome_counts = [
        sum_where(outcome == name, "count").alias(name)
        for name in (NO_AUTHOR, NO_POST, OFF_TOPIC, ON_TOPIC)
    ]
    # Pre-aggregate so that the join sees only a few rows per thread, regardless of thread size.
    return (
        comments.groupBy(
            F.lower("subreddit").alias("community"),
            "link_id",
            _has_author().alias("has_author"),
        )
        .count()
        .join(
            flag_on_topic_posts(posts, topic_filter).select("link_id", "on_topic"),
            "link_id",
            "left",
        )
        .groupBy("community", in_communities(communities, "community").alias("watched"))
        .agg(F.sum("count").alias("rows_read"), *outcome_counts)
    )


def _has_author() -> Column:
    return F.col("author").isNotNull()

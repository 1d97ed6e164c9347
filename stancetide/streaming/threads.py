"""Stream jobs over the feed of fetched comments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.records import is_reply_to_comment, parent_comment_id
from stancetide.functions.times import from_epoch_seconds, watermark_time
from stancetide.operators.context import build_parent_lookup, build_post_lookup
from stancetide.operators.ordered import with_previous_value
from stancetide.operators.skew import HotKeys
from stancetide.schemas import (
    BIGINT,
    DOUBLE,
    RAW_COMMENT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.key_filter import apply_bloom_filter, resolve_duplicates
from stancetide.sources.keyed_table import KeyedTable
from stancetide.sources.scratch import cached, materialize, materialize_and_count
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch
from stancetide.streaming.sinks import upsert_into

ENRICHED_REPLY_SCHEMA = build_schema(
    id=STRING,
    retrieved_at=TIMESTAMP,
    parent_id=STRING,
    parent_retrieved_at=TIMESTAMP,
    parent_content=STRING,
)
EARLY_COMMENT_SCHEMA = build_schema(
    post_id=STRING, comment_id=STRING, seconds_after=DOUBLE
)
_CREATION_EVENT_SCHEMA = build_schema(
    link_id=STRING, created_utc=DOUBLE, post_id=STRING, comment_id=STRING
)
_THREAD_SLOT_SCHEMA = build_schema(
    link_id=STRING,
    slot=BIGINT,
    first_utc=DOUBLE,
    last_utc=DOUBLE,
    comments_count=BIGINT,
    total_ups=BIGINT,
)
_INDEX_ENTRY_SCHEMA = build_schema(id=STRING, retrieved_at=TIMESTAMP, entry=STRING)

_FETCH_KEY = ["id", "retrieved_at"]


class ParentEnrichment:
    """Adds to each reply the text that its parent had when the reply was fetched.

    A parent can be arbitrarily old, which no stream-stream join allows. So the job keeps every
    copy of every comment in an archive of its own. A batch finds its parents' copies in a narrow
    index, reads only the archive's entries that hold one of them, and shuffles few other texts.
    """

    def __init__(self, folder: Folder):
        self.archive = AppendLog(folder / "archive", RAW_COMMENT_SCHEMA)
        self.index = KeyedTable(
            folder / "index", _INDEX_ENTRY_SCHEMA, _FETCH_KEY
        ).create()
        self.replies = AppendLog(folder / "replies", ENRICHED_REPLY_SCHEMA)

    def start(self, feed: DataFrame, options: RunOptions) -> Job:
        """Process a stream of fetched comments."""
        return for_each_batch(feed, self.process, options)

    def process(self, fetched: DataFrame, entry: str) -> None:
        """Archive the copies not seen before, and write those that are replies."""
        if not self.archive.has(entry):
            # Stored, the few known copies show their true size, and the join moves no texts.
            known = materialize(self.index.read(only=fetched.select(*_FETCH_KEY)))
            distinct = resolve_duplicates(
                fetched, _FETCH_KEY, lambda repeats: repeats.distinct()
            )
            self.archive.append(distinct.join(known, _FETCH_KEY, "left_anti"), entry)
        new = self.archive.read_entry(entry)
        self.index.upsert(new.withColumn("entry", F.lit(entry)))

        replies = new.filter(is_reply_to_comment()).select(*_FETCH_KEY, "parent_id")
        copies = self.index.read(only=replies.select(parent_comment_id().alias("id")))
        located, reply_count = materialize_and_count(
            _join_parent_version_as_of_fetch(replies, copies)
        )
        entries = located.select("entry").dropna().distinct().collect()
        texts = build_parent_lookup(
            self.archive.read_entry(*(name for (name,) in entries)),
            parent_retrieved_at="retrieved_at",
            parent_content="body",
        ).select(_parent_version_key(), "parent_content")
        texts = apply_bloom_filter(texts, located.select("copy"))
        hot_copies = HotKeys.of(located, "copy", reply_count)
        self.replies.append(hot_copies.lookup(located, texts, by=_FETCH_KEY), entry)

    def read(self) -> DataFrame:
        """All enriched replies so far."""
        return self.replies.read()


def _join_parent_version_as_of_fetch(
    replies: DataFrame, copies: DataFrame
) -> DataFrame:
    """Add the `parent_retrieved_at`, archive `entry` and key of the parent's `copy` at the time."""
    found = F.struct(F.col("retrieved_at").alias("parent_retrieved_at"), "entry")
    parents = build_parent_lookup(copies, retrieved_at="retrieved_at", found=found)
    timeline, row_count = materialize_and_count(
        replies.unionByName(parents, allowMissingColumns=True)
    )
    # A parent's rows have no `id` here, so they sort before replies fetched at the same instant.
    return (
        with_previous_value(
            timeline, "parent_id", ["retrieved_at", "id"], "found", row_count
        )
        .filter(F.col("found").isNull())
        .select(*replies.columns, "previous.*")
        .select("*", _parent_version_key())
    )


def _parent_version_key() -> Column:
    return F.struct("parent_id", "parent_retrieved_at").alias("copy")


class EarlyCommentMatcher:
    """Matches each post with the comments of its first `seconds`, whichever arrives first.

    A stream-stream join would keep a pinned thread in one state partition, and pair each of its
    comments with every copy of its post. This job merges both feeds into one timeline instead,
    on which a comment meets only the nearest post before it. Earlier batches are kept in a log,
    of which a batch reads only the stretch of time around its own.
    """

    def __init__(self, folder: Folder, seconds: int = 3600):
        self.creations = AppendLog(folder / "creations", _CREATION_EVENT_SCHEMA)
        self.matches = AppendLog(folder / "matches", EARLY_COMMENT_SCHEMA)
        self.seconds = seconds

    def start(self, comments: DataFrame, posts: DataFrame, options: RunOptions) -> Job:
        """Process the streams of fetched comments and posts."""
        opened = build_post_lookup(posts, created_utc="created_utc", post_id="id")
        answered = comments.select(
            "link_id", "created_utc", F.col("id").alias("comment_id")
        )
        both = opened.unionByName(answered, allowMissingColumns=True)
        return for_each_batch(both, self.process, options)

    def process(self, arrived: DataFrame, entry: str) -> None:
        """Append the matches that involve something new, and only then record it as seen."""
        with cached(self._timeline(arrived)) as timeline:
            self.matches.append(self._new_matches(timeline), entry)
            self.creations.append(timeline.filter("is_new"), entry)

    def read(self) -> DataFrame:
        """One row per matched post and comment, with their least distance in time."""
        closest = F.min("seconds_after").alias("seconds_after")
        return self.matches.read().groupBy("post_id", "comment_id").agg(closest)

    def _timeline(self, arrived: DataFrame) -> DataFrame:
        earliest = arrived.agg(F.min("created_utc") - self.seconds).scalar()
        latest = arrived.agg(F.max("created_utc") + self.seconds).scalar()
        nearby = self.creations.read().filter(
            F.col("created_utc").between(earliest, latest)
        )
        post = F.struct("post_id", "created_utc", "is_new")
        return (
            arrived.withColumn("is_new", F.lit(True))
            .unionByName(nearby.withColumn("is_new", F.lit(False)))
            .groupBy(*_CREATION_EVENT_SCHEMA.names)
            .agg(F.bool_and("is_new").alias("is_new"))
            .withColumn("post", F.when(F.col("post_id").isNotNull(), post))
        )

    def _new_matches(self, timeline: DataFrame) -> DataFrame:
        # Without a `comment_id`, a post sorts before the comments created at the same instant.
        order = ["created_utc", "comment_id"]
        seconds_after = F.col("created_utc") - F.col("previous.created_utc")
        return (
            with_previous_value(
                timeline, "link_id", order, "post", row_bound=timeline.count()
            )
            .filter(F.col("post").isNull() & (seconds_after < self.seconds))
            .filter(F.col("is_new") | F.col("previous.is_new"))
            .select(
                "previous.post_id", "comment_id", seconds_after.alias("seconds_after")
            )
        )


class ThreadSessionizer:
    """Splits each thread's comments into bursts, separated by more than `gap_seconds` of quiet.

    A session window would send all comments of a thread to one task. This job totals them in
    fixed slots as long as the gap instead: no burst can end inside a slot, so reading only has
    to chain neighbouring slots.
    """

    def __init__(self, folder: Folder, gap_seconds: int = 1800):
        self.slots = KeyedTable(folder, _THREAD_SLOT_SCHEMA, ["link_id", "slot"])
        self.gap_seconds = gap_seconds

    def start(self, feed: DataFrame, options: RunOptions) -> Job:
        """Process a stream of fetched comments. A slot's window lets the watermark release it."""
        totals = (
            feed.withColumn("slot", F.floor(F.floor("created_utc") / self.gap_seconds))
            .withColumn("event_time", watermark_time("created_utc"))
            .withWatermark("event_time", options.watermark)
            .groupBy(
                "link_id", "slot", F.window("event_time", f"{self.gap_seconds} seconds")
            )
            .agg(
                F.min("created_utc").alias("first_utc"),
                F.max("created_utc").alias("last_utc"),
                F.count("*").alias("comments_count"),
                F.sum("ups").alias("total_ups"),
            )
        )
        return upsert_into(totals, self.slots, options)

    def read(self) -> DataFrame:
        """One row per burst so far, open ones included."""
        thread = Window.partitionBy("link_id").orderBy("slot")
        quiet = F.col("first_utc") - F.lag("last_utc").over(thread)
        return (
            self.slots.read()
            .withColumn("after_gap", quiet > self.gap_seconds)
            .withColumn("burst", F.count_if("after_gap").over(thread))
            .groupBy("link_id", "burst")
            .agg(
                from_epoch_seconds(F.min("first_utc")).alias("first_time"),
                from_epoch_seconds(F.max("last_utc")).alias("last_time"),
                F.sum("comments_count").alias("comments_count"),
                F.sum("total_ups").alias("total_ups"),
            )
            .drop("burst")
        )

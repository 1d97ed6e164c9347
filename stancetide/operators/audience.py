"""Audience analysis: author activity, community overlap and the most upvoted comments."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.columns import bucket_label, array_argmax, name_at
from stancetide.functions.records import in_communities
from stancetide.functions.times import utc_day
from stancetide.operators.messages import get_latest_messages
from stancetide.operators.rows import get_top_n_rows
from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize_and_count
from stancetide.stances import STANCES, UNLABELLED

# Inclusive lower bound on the comment count of each author activity bucket.
ACTIVITY_BUCKETS = (1, 2, 10, 100)


def get_top_comments(labelled_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most upvoted comments per UTC day and stance, using each one's latest message."""
    candidates = (
        get_latest_messages(labelled_df)
        .filter(F.col("ups").isNotNull() & (F.col("label") != UNLABELLED))
        .withColumn("day", utc_day("event_time"))
    )
    top_comments = get_top_n_rows(
        candidates, limit, [F.desc("ups"), "id"], per=["day", "label"]
    )
    return top_comments.select("day", "label", "rank", "id", "subreddit", "ups", "body")


def summarize_stance_by_activity(
    labelled_df: DataFrame, labels: Sequence[str] = STANCES
) -> DataFrame:
    """Count distinct authors by activity bucket and most frequent stance."""
    label_counts = [F.count_if(F.col("label") == label) for label in labels]
    return (
        get_latest_messages(labelled_df)
        .filter(F.col("author").isNotNull() & (F.col("label") != UNLABELLED))
        .groupBy("author")
        .agg(F.count("*").alias("written"), F.array(*label_counts).alias("per_label"))
        .groupBy(
            bucket_label("written", ACTIVITY_BUCKETS).alias("band"),
            name_at(array_argmax("per_label"), labels).alias("main_label"),
        )
        .agg(
            F.count("*").alias("authors"),
            F.sum("written").alias("comments"),
            F.sum(F.array_max("per_label")).alias("main_comments"),
        )
    )


def compute_community_overlap(
    comments: DataFrame, watchlist: Iterable[str]
) -> DataFrame:
    """Compute shared authors and Jaccard similarity between each watched community and all others.

    Each of an author's communities is paired only with that author's watched communities, so the
    fan-out per membership is bounded by the watchlist size, even for a bot that posts everywhere.
    """
    watchlist = list(watchlist)
    memberships, membership_count = materialize_and_count(
        comments.filter(F.col("author").isNotNull())
        .select("author", F.lower("subreddit").alias("other_community"))
        .distinct()
    )
    is_watched = in_communities(watchlist, "other_community")
    watched_by_author = (
        memberships.filter(is_watched)
        .groupBy("author")
        .agg(F.collect_list("other_community").alias("homes"))
    )
    community_sizes = memberships.groupBy("other_community").agg(
        F.count("*").alias("other_size")
    )
    # Safe to broadcast: at most one row per watchlist entry.
    watched_sizes = F.broadcast(
        community_sizes.filter(is_watched).toDF("community", "size")
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared_authors")
    return (
        HotKeys.of(memberships, "author", membership_count)
        .lookup(memberships, watched_by_author, "inner", by=["other_community"])
        .withColumn(
            "community", F.explode(F.array_remove("homes", F.col("other_community")))
        )
        .groupBy("community", "other_community")
        .agg(F.count("*").alias("shared_authors"))
        .join(community_sizes, "other_community")
        .join(watched_sizes, "community")
        .select(
            "community",
            "other_community",
            is_watched.alias("other_watched"),
            "shared_authors",
            (F.col("shared_authors") / union_size).alias("jaccard"),
        )
    )

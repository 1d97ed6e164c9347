"""Term frequency analysis: overall, by stance and day over day."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.text import (
    content_tokens,
    distinct_stems,
    stem,
    tokenize,
    remove_stop_words,
)
from stancetide.functions.times import utc_day
from stancetide.operators.rows import get_top_n_rows
from stancetide.sources.scratch import checkpoint
from stancetide.stances import UNLABELLED

# Added to the denominator so that rare stems do not dominate the rankings.
RATIO_SMOOTHING = 10


def smoothed_ratio(count_col: str, baseline_col: str) -> Column:
    """Return the ratio of a count to its baseline, with additive smoothing of the denominator."""
    return F.col(count_col) / (F.col(baseline_col) + RATIO_SMOOTHING)


def tokenise(comments: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Return each comment's total token count and its content tokens in their original order."""
    return comments.select("id", tokenize("body").alias("words")).select(
        "id",
        F.size("words").alias("token_count"),
        remove_stop_words("words", stop_words).alias("tokens"),
    )


def build_stemmed_vocabulary(
    comments: DataFrame, stop_words: Iterable[str]
) -> DataFrame:
    """Return each content token with its stem, occurrence count and comment count.

    Both counts are computed in a single pass. Each token is stemmed once, after aggregation.
    """
    all_and_distinct_tokens = F.concat("words", F.array_distinct("words"))
    return (
        comments.select(content_tokens("body", stop_words).alias("words"))
        .select(F.size("words").alias("uses"), all_and_distinct_tokens.alias("listed"))
        .select("uses", F.posexplode_outer("listed").alias("position", "token"))
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count_if(F.col("position") < F.col("uses")).alias("occurrences"),
            F.count_if(F.col("position") >= F.col("uses")).alias("comments"),
        )
        .select("token", stem("token").alias("stem"), "occurrences", "comments")
    )


def find_frequent_stems(
    comments: DataFrame, stop_words: Iterable[str], least_share: float = 0.001
) -> DataFrame:
    """Return the stems with at least `least_share` of all occurrences, and the overall `total`.

    Map-side partial aggregation means that only token counts are shuffled, not the text. This
    costs no more than an approximate sketch and gives exact counts.
    """
    counts = checkpoint(
        comments.select(F.explode(content_tokens("body", stop_words)).alias("token"))
        .groupBy("token")
        .count()
        .groupBy(stem("token").alias("stem"))
        .agg(F.sum("count").alias("occurrences"))
    )
    return counts.withColumn("total", counts.agg(F.sum("occurrences")).scalar()).filter(
        F.col("occurrences") / F.col("total") >= least_share
    )


def find_distinctive_stems(
    labelled: DataFrame, stop_words: Iterable[str], limit: int = 25
) -> DataFrame:
    """Return the top stems per stance, ranked by message count relative to the other stances."""
    total_messages = F.sum("messages").over(Window.partitionBy("stem"))
    scored_df = (
        _count_messages_per_stem(
            labelled.filter(F.col("label") != UNLABELLED), "label", stop_words
        )
        .withColumn("other_messages", total_messages - F.col("messages"))
        .withColumn("score", smoothed_ratio("messages", "other_messages"))
    )
    top_stems = get_top_n_rows(
        scored_df, limit, [F.desc("score"), "stem"], per=["label"]
    )
    return top_stems.select(
        "label", "stem", "rank", "messages", "other_messages", "score"
    )


def find_trending_stems(
    messages: DataFrame, stop_words: Iterable[str], limit: int = 10
) -> DataFrame:
    """Return the top stems per UTC day, ranked by growth over the previous calendar day."""
    prev_day_window = (
        Window.partitionBy("stem").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    scored_df = (
        _count_messages_per_stem(
            messages.withColumn("day", utc_day("event_time")), "day", stop_words
        )
        .withColumn(
            "previous_messages",
            F.coalesce(F.sum("messages").over(prev_day_window), F.lit(0)),
        )
        .withColumn("growth", smoothed_ratio("messages", "previous_messages"))
    )
    top_stems = get_top_n_rows(
        scored_df, limit, [F.desc("growth"), "stem"], per=["day"]
    )
    return top_stems.select(
        "day", "stem", "rank", "messages", "previous_messages", "growth"
    )


def _count_messages_per_stem(
    messages: DataFrame, group_col: str, stop_words: Iterable[str]
) -> DataFrame:
    return (
        messages.select(
            group_col, F.explode(distinct_stems("body", stop_words)).alias("stem")
        )
        .groupBy(group_col, "stem")
        .agg(F.count("*").alias("messages"))
    )

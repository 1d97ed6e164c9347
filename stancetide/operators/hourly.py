"""The core aggregation: comments and upvotes per hour, community and stance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancetide.models.scorer import Scorer
from stancetide.operators.labelling import label_messages
from stancetide.operators.messages import get_accepted_messages

WINDOW_DURATION = "1 hour"


def parse_and_label_messages(envelopes: DataFrame, scorer: Scorer) -> DataFrame:
    """Parse and label comment messages from a batch or streaming DataFrame."""
    return label_messages(get_accepted_messages(envelopes), scorer)


def comment_aggregates() -> list[Column]:
    """Return aggregates that count non-null ids (duplicates included) and sum all upvotes."""
    return [F.count("id").alias("comments_count"), F.sum("ups").alias("total_ups")]


def aggregate_hourly_totals(
    labelled_df: DataFrame, *extra_aggregates: Column, window: str = WINDOW_DURATION
) -> DataFrame:
    """Aggregate labelled messages by `event_time` window, community and label.

    `date` is the start of the window. For streaming input, set the watermark first.
    """
    totals = labelled_df.groupBy(
        F.window("event_time", window), "subreddit", "label"
    ).agg(*comment_aggregates(), *extra_aggregates)
    return with_window_date(totals)


def with_window_date(totals: DataFrame) -> DataFrame:
    """Replace the `window` column with a leading `date` column holding the window start."""
    return totals.select(F.col("window.start").alias("date"), "*").drop("window")

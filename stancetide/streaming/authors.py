"""Streaming jobs that track authors' stances over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.times import utc_day
from stancetide.models.scorer import Scorer
from stancetide.operators.hourly import parse_and_label_messages
from stancetide.operators.messages import ARRIVAL_ORDER_COLUMNS
from stancetide.operators.ordered import with_previous_value
from stancetide.operators.rows import get_latest_per_key
from stancetide.schemas import BIGINT, DATE, STRING, build_schema
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable
from stancetide.sources.scratch import cached
from stancetide.stances import SIDES
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch

_LAST_SIDE_SCHEMA = build_schema(author=STRING, label=STRING)
_AUTHOR_TRANSITIONS_SCHEMA = build_schema(
    delivery=DATE,
    previous_label=STRING,
    label=STRING,
    author=STRING,
    transitions=BIGINT,
)


class StanceTransitionCounter:
    """Counts how often an author keeps or switches stance between consecutive non-neutral comments.

    Each author's latest stance is stored in a table rather than in per-key streaming state,
    because a state handler would have to sort all of a high-volume author's messages in one task.
    """

    def __init__(self, folder: Folder):
        self.last_sides = KeyedTable(
            folder / "last_sides", _LAST_SIDE_SCHEMA, ["author"]
        ).create()
        self.transitions = AppendLog(folder / "transitions", _AUTHOR_TRANSITIONS_SCHEMA)

    def start(self, envelopes: DataFrame, scorer: Scorer, options: RunOptions) -> Job:
        """Start processing a stream of comment messages."""
        non_neutral_df = (
            parse_and_label_messages(envelopes, scorer)
            .filter(F.col("author").isNotNull() & F.col("label").isin(*SIDES))
            .select("author", *ARRIVAL_ORDER_COLUMNS, "label")
        )
        return for_each_batch(non_neutral_df, self.process, options)

    def process(self, batch_df: DataFrame, entry: str) -> None:
        """Append a batch's transition counts, then upsert each author's latest stance.

        This order ensures that a retried batch never counts against stances it stored itself.
        """
        with cached(batch_df):
            last_stances_df = self.last_sides.read(only=batch_df.select("author"))
            self.transitions.append(
                _count_transitions(batch_df, last_stances_df), entry
            )
            self.last_sides.upsert(
                get_latest_per_key(batch_df, "author", ARRIVAL_ORDER_COLUMNS)
            )

    def read(self) -> DataFrame:
        """Return transition and distinct author counts per UTC arrival date and stance pair."""
        return (
            self.transitions.read()
            .groupBy("delivery", "previous_label", "label")
            .agg(
                F.sum("transitions").alias("transitions"),
                F.count_distinct("author").alias("authors"),
            )
        )


def _count_transitions(batch_df: DataFrame, last_stances_df: DataFrame) -> DataFrame:
    message_count = batch_df.count()
    # Stored stances have a null arrival time, so they sort before the batch's messages.
    history_df = batch_df.unionByName(last_stances_df, allowMissingColumns=True)
    return (
        with_previous_value(
            history_df,
            "author",
            ARRIVAL_ORDER_COLUMNS,
            "label",
            row_bound=message_count + 1,
        )
        .filter(F.col("previous").isNotNull())
        .withColumnRenamed("previous", "previous_label")
        .groupBy(
            utc_day("published_at").alias("delivery"),
            "previous_label",
            "label",
            "author",
        )
        .agg(F.count("*").alias("transitions"))
    )

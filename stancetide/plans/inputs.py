"""Shared inputs for the built-in queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame

from stancetide.functions.records import Communities
from stancetide.models.lexicon import LexiconScorer
from stancetide.models.subwords import SubwordEncoder, SubwordScorer
from stancetide.operators.collection import CommentFeed
from stancetide.operators.evaluation import filter_valid_examples
from stancetide.operators.hourly import (
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.operators.labelling import label_archive
from stancetide.operators.messages import get_accepted_messages
from stancetide.operators.topic import TopicFilter
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable, open_hourly_table
from stancetide.sources.replay import DailyReplay
from stancetide.sources.scratch import new_scratch_folder
from stancetide.sources.tables import TableReader
from stancetide.streaming.collector import Collector
from stancetide.streaming.jobs import Job, RunOptions

_ARRIVAL_TIME_COLUMNS = {
    "raw_comments": "retrieved_at",
    "raw_submissions": "retrieved_at",
    "comment_topic": "published_at",
}
_DAYS_PER_RUN = 5


@dataclass(frozen=True)
class Inputs(TableReader):
    """Lazily loaded tables, models and word lists for one query run, plus its working directory."""

    @cached_property
    def work(self) -> Folder:
        """The working directory for this run's topics, tables and checkpoints."""
        return new_scratch_folder(self.spark, "run")

    @cached_property
    def comments(self) -> DataFrame:
        """The raw comments, before deduplication."""
        return self.read("raw_comments")

    @cached_property
    def posts(self) -> DataFrame:
        """The raw posts, before deduplication."""
        return self.read("raw_submissions")

    @cached_property
    def log(self) -> DataFrame:
        """The broker's log of comment messages."""
        return self.read("comment_topic")

    @cached_property
    def messages(self) -> DataFrame:
        """The accepted messages parsed from the log."""
        return get_accepted_messages(self.log)

    @cached_property
    def labelled(self) -> DataFrame:
        """The accepted messages, labelled by the lexicon scorer."""
        return parse_and_label_messages(self.log, self.lexicon)

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly totals of the labelled messages."""
        return aggregate_hourly_totals(self.labelled)

    @cached_property
    def stored_hourly(self) -> KeyedTable:
        """A result table in the working directory, populated with the hourly totals."""
        table = open_hourly_table(self.work / "hourly").create()
        table.upsert(self.hourly)
        return table

    @cached_property
    def labelled_archive(self) -> DataFrame:
        """The latest version of each raw comment, labelled by the lexicon scorer."""
        return label_archive(self.comments, self.posts, self.lexicon)

    @cached_property
    def examples(self) -> DataFrame:
        """The hand-labelled examples that pass validation."""
        return filter_valid_examples(self.read("stance_examples"))

    @cached_property
    def lexicon(self) -> LexiconScorer:
        """The scorer for the saved stance lexicon."""
        return LexiconScorer(self.read("stance_lexicon"))

    @cached_property
    def subword_model(self) -> SubwordScorer:
        """The saved subword model."""
        return SubwordScorer(self.read("model_vocab"))

    @cached_property
    def encoder(self) -> SubwordEncoder:
        """The encoder for the saved subword vocabulary."""
        return SubwordEncoder.from_table(self.read("model_vocab"))

    @cached_property
    def gate(self) -> TopicFilter:
        """The topic filter built from the manually maintained keyword list."""
        return TopicFilter.from_tables(self)

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The manually maintained stop word list."""
        return self.word_list("stop_words")

    @cached_property
    def watched(self) -> tuple[str, ...]:
        """The communities to collect from."""
        return self.word_list("watched_communities")

    @cached_property
    def feed(self) -> CommentFeed:
        """The collector's input feed: all raw comments from the watched communities."""
        return CommentFeed(self.comments, self.comments, self.posts, self.watched)

    def collector(self, communities: Communities) -> Collector:
        """Create a collector that writes its topics and quarantine to the working directory."""
        return Collector(
            self, communities, (self.work / "topics").path, self.work / "quarantine"
        )

    def backlog_run(self, table_name: str, job_name: str = "job") -> RunOptions:
        """Return options, sized for the table, for a job that drains its backlog and stops."""
        options = RunOptions(self.work / "checkpoints" / job_name, interval=None)
        return options.sized_for(self.size(table_name))

    def replay_daily(
        self,
        table_name: str,
        start_job: Callable[[DataFrame, RunOptions], Job],
        source_df: DataFrame | None = None,
        after_day: Callable[[str], None] = lambda day: None,
    ) -> None:
        """Replay a table through a streaming job, one UTC arrival day at a time.

        Pass `source_df` to replay a DataFrame derived from the table instead. To simulate
        scheduled runs, the job is stopped every few days and resumed from its checkpoint.
        """
        source_df = self.read(table_name) if source_df is None else source_df
        replay = DailyReplay(
            source_df, _ARRIVAL_TIME_COLUMNS[table_name], self.work / "replay"
        )
        options = replace(self.backlog_run(table_name), interval="0 seconds")
        # Run the job once even if the input is empty, so that its outputs are created.
        for days in list(batched(replay.waiting_days(), _DAYS_PER_RUN)) or [()]:
            with start_job(replay.stream(), options) as job:
                for day in days:
                    replay.deliver(day)
                    job.catch_up()
                    after_day(day)

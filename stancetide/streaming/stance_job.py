"""Main streaming job: aggregate comment messages into a table of hourly totals.

The job runs two queries. The first reads, decodes and labels each message once, quarantines
rejected messages and stages a few columns of every message. The second aggregates the staged rows.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.times import utc_hour
from stancetide.models.scorer import Scorer
from stancetide.operators.hourly import aggregate_hourly_totals
from stancetide.operators.labelling import label_messages
from stancetide.operators.messages import REJECTED_MESSAGE_SCHEMA, validate_messages
from stancetide.schemas import INT, STRING, TIMESTAMP, build_schema
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder, OwnFolder
from stancetide.sources.keyed_table import ResultTable
from stancetide.sources.scratch import cached
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch
from stancetide.streaming.reports import COUNT_COLUMNS, JobReport, compute_batch_metrics

logger = logging.getLogger(__name__)

_STAGED_MESSAGE_SCHEMA = build_schema(
    REJECTED_MESSAGE_SCHEMA,
    build_schema(
        event_time=TIMESTAMP,
        id=STRING,
        subreddit=STRING,
        ups=INT,
        label=STRING,
        entry=STRING,
    ),
)


def start_hourly_stance(
    envelopes_df: DataFrame,
    scorer: Scorer,
    table: ResultTable,
    options: RunOptions,
    quarantine: Folder | None = None,
    report: JobReport | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> Job:
    """Upsert the hourly totals of a message stream into `table` and log per-batch metrics.

    The initial backlog is processed as one batch, so none of it is late. After that, a message is
    counted until the watermark passes the end of its hour, when that hour's state is evicted. If
    provided, `quarantine` receives the rejected messages and `report` also receives the metrics.
    Without a trigger interval, the call blocks until the backlog is labelled.
    """
    staging = _StagingLog(options.checkpoint / "staged", quarantine)
    table.create()
    if report:
        report.resume(table)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            metrics = compute_batch_metrics(batch_df)
            if not metrics.messages:
                return
            updated_totals_df = batch_df.filter(F.col("comments_count").isNotNull())
            if report:
                report.add(
                    batch_name, metrics, updated_totals_df, table, options.watermark
                )
            table.upsert(updated_totals_df)
        logger.info(
            "%s: %s",
            batch_name,
            ", ".join(f"{key}={metrics[key]}" for key in COUNT_COLUMNS),
        )
        staging.free_before(metrics.first_entry)
        after_batch()

    labelled_df = label_messages(validate_messages(envelopes_df), scorer)
    columns = [name for name in _STAGED_MESSAGE_SCHEMA.names if name != "entry"]
    labelling_job = for_each_batch(
        labelled_df.select(*columns), staging.add, options.part("labels")
    )
    combined_df = _union_totals_and_messages(staging.log.stream(), options.watermark)
    start_totals_job = partial(
        for_each_batch, combined_df, write_batch, options.part("totals"), "update"
    )
    if options.interval:
        return labelling_job.alongside(start_totals_job)
    labelling_job.wait()
    return start_totals_job()


def _union_totals_and_messages(staged_df: DataFrame, watermark: str) -> DataFrame:
    valid_df = staged_df.filter(F.col("reason").isNull()).withWatermark(
        "event_time", watermark
    )
    messages_df = staged_df.select(
        utc_hour("event_time").alias("date"),
        "event_time",
        "published_at",
        "reason",
        "entry",
    )
    return aggregate_hourly_totals(valid_df).unionByName(
        messages_df, allowMissingColumns=True
    )


class _StagingLog:
    """Append log that passes messages from the labelling query to the aggregation query."""

    def __init__(self, folder: Folder, quarantine: Folder | None):
        self.log = AppendLog(folder, _STAGED_MESSAGE_SCHEMA)
        self._quarantine = quarantine and AppendLog(quarantine, REJECTED_MESSAGE_SCHEMA)
        self._written: dict[str, OwnFolder] = {}

    def add(self, messages_df: DataFrame, entry: str) -> None:
        if entry_folder := self.log.append(
            messages_df.withColumn("entry", F.lit(entry)), entry
        ):
            self._written[entry] = entry_folder
        if self._quarantine:
            self._quarantine.append(
                self.log.read_entry(entry).filter("reason IS NOT NULL"), entry
            )

    def free_before(self, entry: str) -> None:
        """Delete entries before `entry`; once it is being aggregated, neither query replays them."""
        for name in sorted(self._written):
            if name < entry:
                self._written.pop(name).remove()

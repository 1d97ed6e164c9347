"""Per-batch metrics for the hourly job: messages read, rejected, dropped as late and counted."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stancetide.functions.columns import sum_or_zero, sum_where
from stancetide.functions.times import utc_day
from stancetide.operators.messages import REJECT_REASONS
from stancetide.schemas import BIGINT, DATE, HOURLY_KEY, TIMESTAMP, build_schema
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import ResultTable

COUNT_COLUMNS = ("messages", *REJECT_REASONS, "late", "counted", "keys_written")

JOB_REPORT_SCHEMA = build_schema(
    delivery=DATE,
    **dict.fromkeys(COUNT_COLUMNS, BIGINT),
    watermark=TIMESTAMP,
    stored_comments=BIGINT,
)


def compute_batch_metrics(batch_df: DataFrame) -> Row:
    """Compute `COUNT_COLUMNS` for a batch containing both messages and the totals they updated.

    Spark's own late-row metric counts partially aggregated groups. Here a message is late if its
    hour has no updated total, since the watermark keeps or drops an hour's messages together.
    """
    reason = F.col("reason")
    is_window_open = F.col("keys_written") > 0
    hourly_metrics_df = batch_df.groupBy("date").agg(
        F.count("entry").alias("messages"),
        *(F.count_if(reason == name).alias(name) for name in REJECT_REASONS),
        F.count("event_time").alias("accepted"),
        F.count("comments_count").alias("keys_written"),
        F.max(utc_day("published_at")).alias("delivery"),
        F.max(F.unix_micros("event_time")).alias("latest_event"),
        F.min("entry").alias("first_entry"),
    )
    return hourly_metrics_df.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("messages", *REJECT_REASONS, "keys_written")
        ),
        sum_where(~is_window_open, "accepted").alias("late"),
        sum_where(is_window_open, "accepted").alias("counted"),
        F.max("delivery").alias("delivery"),
        F.max("latest_event").alias("latest_event"),
        F.min("first_entry").alias("first_entry"),
    ).first()


class JobReport:
    """A checkpoint's metrics log, one row per batch. `delivery` is the latest UTC arrival date."""

    def __init__(self, folder: Folder):
        self._log = AppendLog(
            folder, build_schema(JOB_REPORT_SCHEMA, latest_event=BIGINT)
        )
        self._stored_comments = 0
        self._latest_event = None

    def resume(self, table: ResultTable) -> None:
        """Restore running state once per run, so that a batch reads only the rows it replaces."""
        self._stored_comments = _sum_comment_counts(table.read())
        self._latest_event = self._log.read().agg(F.max("latest_event")).first()[0]

    def add(
        self,
        batch_name: str,
        metrics: Row,
        updates_df: DataFrame,
        table: ResultTable,
        watermark_delay: str,
    ) -> None:
        """Record a batch's metrics once per `batch_name`. Call before upserting `updates_df`."""
        negated_counts_df = table.read(only=updates_df.select(*HOURLY_KEY)).select(
            -F.col("comments_count")
        )
        self._stored_comments += _sum_comment_counts(
            updates_df.select("comments_count").union(negated_counts_df)
        )
        previous_max_event_time = F.timestamp_micros(
            F.lit(self._latest_event).cast("bigint")
        )
        values = {
            **metrics.asDict(),
            "watermark": previous_max_event_time
            - F.lit(watermark_delay).cast("interval"),
            "stored_comments": self._stored_comments,
        }
        single_row_df = updates_df.sparkSession.range(1, numPartitions=1)
        self._log.append(
            single_row_df.withColumns({key: F.lit(values[key]) for key in values}),
            batch_name,
        )
        self._latest_event = max(
            {self._latest_event, metrics.latest_event} - {None}, default=None
        )

    def read(self) -> DataFrame:
        """Read all report rows recorded so far."""
        return self._log.read().select(*JOB_REPORT_SCHEMA.names)


def _sum_comment_counts(totals_df: DataFrame) -> int:
    return totals_df.agg(sum_or_zero("comments_count")).first()[0]

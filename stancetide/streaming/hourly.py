"""Hourly job variants: stored labels, change feed, and finalized, sliding or distinct totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.functions.times import utc_day, utc_hour
from stancetide.models.scorer import Scorer
from stancetide.operators.hourly import (
    comment_aggregates,
    aggregate_hourly_totals,
    parse_and_label_messages,
)
from stancetide.operators.messages import arrival_order
from stancetide.schemas import (
    BIGINT,
    DATE,
    HOURLY_KEY,
    HOURLY_STANCE_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable, ResultTable, partition_by_day
from stancetide.sources.scratch import cached
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch
from stancetide.streaming.sinks import append_to_folder, log_changes, upsert_into

HOURLY_CHANGE_SCHEMA = build_schema(build_schema(delivery=DATE), HOURLY_STANCE_SCHEMA)
LABELLED_MESSAGE_SCHEMA = build_schema(
    msg_id=BIGINT,
    event_time=TIMESTAMP,
    id=STRING,
    subreddit=STRING,
    ups=INT,
    label=STRING,
)
SLIDING_STANCE_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    label=STRING,
    comments_count=BIGINT,
    total_ups=BIGINT,
)


def start_hourly_aggregation(
    labelled_df: DataFrame, table: ResultTable, options: RunOptions
) -> Job:
    """Upsert the hourly totals of a stream of already labelled messages into `table`."""
    return upsert_into(
        aggregate_hourly_totals(_with_watermark(labelled_df, options)), table, options
    )


def start_labelling(
    envelopes: DataFrame, scorer: Scorer, folder: Folder, options: RunOptions
) -> Job:
    """Store each message's label, so that expensive inference runs once for all consumers."""
    labelled_df = parse_and_label_messages(envelopes, scorer).select(
        *LABELLED_MESSAGE_SCHEMA.names
    )
    return append_to_folder(labelled_df, folder, options)


def start_change_feed(
    envelopes: DataFrame,
    scorer: Scorer,
    log: AppendLog,
    options: RunOptions,
    echo: bool = False,
) -> Job:
    """Append each updated hourly total to `log`, with its latest UTC arrival date as `delivery`."""
    labelled_df = _with_watermark(parse_and_label_messages(envelopes, scorer), options)
    totals_df = aggregate_hourly_totals(
        labelled_df, F.max(utc_day("published_at")).alias("delivery")
    )
    return log_changes(totals_df, log, options, echo)


def start_finalized_hourly_totals(
    envelopes: DataFrame, scorer: Scorer, folder: Folder, options: RunOptions
) -> Job:
    """Append each hour's totals to `folder` once, after the watermark has closed the window."""
    labelled_df = _with_watermark(parse_and_label_messages(envelopes, scorer), options)
    return append_to_folder(aggregate_hourly_totals(labelled_df), folder, options)


def open_sliding_stance_table(folder: Folder) -> KeyedTable:
    """Open the output table of `start_sliding_stance`."""
    return KeyedTable(
        folder,
        SLIDING_STANCE_SCHEMA,
        ["window_start", "label"],
        partition_by_day("window_start"),
    )


def start_sliding_stance(
    envelopes: DataFrame,
    scorer: Scorer,
    table: ResultTable,
    options: RunOptions,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> Job:
    """Upsert sliding-window totals per label, aggregated across all communities."""
    totals_df = (
        _with_watermark(parse_and_label_messages(envelopes, scorer), options)
        .groupBy(F.window("event_time", window_duration, slide_duration), "label")
        .agg(*comment_aggregates())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return upsert_into(totals_df, table, options)


def open_distinct_hourly_table(folder: Folder) -> KeyedTable:
    """Open the output table of `start_distinct_hourly`. Each row records its last merged batch."""
    return KeyedTable(
        folder,
        build_schema(HOURLY_STANCE_SCHEMA, last_batch=STRING),
        HOURLY_KEY,
        partition_by_day("date"),
    )


def start_distinct_hourly(
    envelopes: DataFrame, scorer: Scorer, table: KeyedTable, options: RunOptions
) -> Job:
    """Upsert deduplicated hourly totals that count only the first message for each comment.

    A duplicate can arrive at any time, so ids are never evicted from state and no message is
    dropped as late.
    """

    def merge_batch(deduplicated_df: DataFrame, batch_name: str) -> None:
        with cached(
            deduplicated_df.groupBy(*HOURLY_KEY).agg(*comment_aggregates())
        ) as batch_totals_df:
            stored_df = table.read(only=batch_totals_df.select(*HOURLY_KEY))
            table.upsert(_merge_batch_totals(stored_df, batch_totals_df, batch_name))

    table.create()
    deduplicated_df = _deduplicate_messages(parse_and_label_messages(envelopes, scorer))
    return for_each_batch(deduplicated_df, merge_batch, options, "update")


def _with_watermark(messages: DataFrame, options: RunOptions) -> DataFrame:
    return messages.withWatermark("event_time", options.watermark)


def _deduplicate_messages(labelled_df: DataFrame) -> DataFrame:
    """Emit each comment's first message, only in the batch where the comment first appears.

    Unlike `dropDuplicates`, an aggregation picks the earliest message within a batch and combines
    duplicates before the shuffle. In a stream, `current_timestamp` is constant per micro-batch.
    """
    message = F.struct(
        utc_hour("event_time").alias("date"), "subreddit", "label", "ups"
    )
    return (
        labelled_df.filter(F.col("id").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min_by(message, arrival_order()).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("id", "first.*")
    )


def _merge_batch_totals(
    stored_df: DataFrame, batch_totals_df: DataFrame, batch_name: str
) -> DataFrame:
    """Add a batch's totals to the stored totals, omitting keys that already include this batch."""
    previous_df = stored_df.withColumnsRenamed(
        {"comments_count": "old_count", "total_ups": "old_ups"}
    )
    return (
        batch_totals_df.join(previous_df, list(HOURLY_KEY), "left")
        .filter(~F.col("last_batch").eqNullSafe(batch_name))
        .selectExpr(
            *HOURLY_KEY,
            "comments_count + coalesce(old_count, 0) AS comments_count",
            "coalesce(total_ups + old_ups, total_ups, old_ups) AS total_ups",
        )
        .withColumn("last_batch", F.lit(batch_name))
    )

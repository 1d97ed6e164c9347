"""Streaming sinks. Writes are idempotent, so replaying a batch leaves stored results unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.sources.append_log import AppendLog
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import ResultTable
from stancetide.streaming.jobs import Job, RunOptions, for_each_batch, start


def upsert_into(totals_df: DataFrame, table: ResultTable, options: RunOptions) -> Job:
    """Upsert the updated rows of a streaming aggregation into `table` by key."""
    table.create()
    return for_each_batch(
        totals_df, lambda updates_df, _: table.upsert(updates_df), options, "update"
    )


def log_changes(
    totals_df: DataFrame, log: AppendLog, options: RunOptions, echo: bool = False
) -> Job:
    """Append the updated rows of a streaming aggregation to `log`. `echo` also prints them."""

    def append_batch(updates_df: DataFrame, entry: str) -> None:
        if not log.append(updates_df, entry):
            # Force evaluation, since the aggregation state only advances if the batch is computed.
            updates_df.write.format("noop").mode("append").save()
        if echo:
            _print_batch(log.read_entry(entry), entry)

    return for_each_batch(totals_df, append_batch, options, "update")


def append_to_folder(rows: DataFrame, folder: Folder, options: RunOptions) -> Job:
    """Append a stream's finalized rows to a Parquet directory with exactly-once semantics."""
    return start(
        rows.writeStream.format("parquet").option("path", folder.create().path), options
    )


def with_quarantine(
    job: Job, rejected_df: DataFrame, quarantine: Folder | None, options: RunOptions
) -> Job:
    """Add a query to `job` that writes rejected rows to `quarantine`, if one is given."""
    if quarantine is None:
        return job
    return job.alongside(
        lambda: append_to_folder(rejected_df, quarantine, options.part("rejects"))
    )


def print_changes(stream: DataFrame, options: RunOptions) -> Job:
    """Print each batch's new or updated rows without truncation, for debugging."""
    return for_each_batch(stream, _print_batch, options, "update")


def _print_batch(rows: DataFrame, batch_name: str) -> None:
    """Print each row as a JSON line, fetching one partition at a time."""
    print(batch_name)
    for (line,) in rows.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line)

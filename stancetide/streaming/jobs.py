"""Configure, start and stop streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stancetide.session import (
    SHUFFLE_PARTITIONS_KEY,
    choose_num_partitions,
    session_settings,
)
from stancetide.sources.folders import Folder
from stancetide.sources.scratch import temporary_steps

LIVE_INTERVAL = "5 seconds"
WATERMARK_DELAY = "15 minutes"

_STREAMING = "spark.sql.streaming"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

_BASE_SETTINGS = {
    # No-data micro-batches let a new watermark take effect without waiting for more input.
    f"{_STREAMING}.noDataMicroBatches.enabled": "true",
    # Unlike Spark's default encoding, this one has the statistics needed for data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_ROCKSDB_STATE_SETTINGS = {
    f"{_STREAMING}.stateStore.providerClass": (
        f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    ),
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A plain rename is atomic on POSIX file systems. There, Spark's default manager spawns
# subprocesses for every checkpoint file, which takes longer than processing a small batch.
_POSIX_SETTINGS = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_MIN_BYTES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class RunOptions:
    """Streaming job options. A checkpoint's first run fixes `partitions` and `state_on_disk`.

    `checkpoint` stores progress and state, and must be accessible to every executor.
    `interval` is the trigger interval; with None the job processes the available data and stops.
    `watermark` is how long after its end a window still accepts late messages.
    `partitions` is the number of shuffle and state partitions; it defaults to the session's.
    `state_on_disk` stores state in RocksDB, so that it can exceed executor memory.
    """

    checkpoint: Folder
    interval: str | None = LIVE_INTERVAL
    watermark: str = WATERMARK_DELAY
    partitions: int | None = None
    state_on_disk: bool = True

    def part(self, name: str) -> Self:
        """Return options for one query of a multi-query job, with its own checkpoint directory."""
        return replace(self, checkpoint=self.checkpoint / name)

    def sized_for(self, input_bytes: int) -> Self:
        """Reduce partitions to fit a bounded input, since each writes state files every batch."""
        partitions = choose_num_partitions(
            self.checkpoint.spark, input_bytes, _MIN_BYTES_PER_TASK
        )
        return replace(self, partitions=partitions)

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark settings that a query inherits from its session at startup."""
        return {
            **_BASE_SETTINGS,
            **(
                {SHUFFLE_PARTITIONS_KEY: str(self.partitions)}
                if self.partitions
                else {}
            ),
            **(_ROCKSDB_STATE_SETTINGS if self.state_on_disk else {}),
            **(_POSIX_SETTINGS if self.checkpoint.is_posix() else {}),
        }


class Job:
    """A group of running streaming queries. As a context manager, it stops them on exit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def alongside(self, start_other: Callable[[], Self]) -> Self:
        """Start another job and return both as one. Stop this job if the other fails to start."""
        try:
            return Job(*self.queries, *start_other().queries)
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until all available input is processed and its watermark has taken effect."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the job ends. If one query fails, stop the others and raise its error."""
        with self:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def stop(self) -> None:
        """Stop all queries, preserving their checkpoints so that they can be resumed."""
        for query in self.queries:
            query.stop()


def start(writer: DataStreamWriter, options: RunOptions) -> Job:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger_kwargs = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", options.checkpoint.path).trigger(
        **trigger_kwargs
    )
    with session_settings(options.checkpoint.spark, options.spark_settings()):
        return Job(writer.start())


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], None],
    options: RunOptions,
    mode: str = "append",
) -> Job:
    """Call `handle` with each micro-batch and its unique batch name.

    A retried batch keeps its name, so sinks can use it as an idempotency key. Names never collide
    across checkpoints, even though batch ids start at 0 in each. Data materialized by `handle`
    is released after the batch.
    """
    writer_id = _get_writer_id(options.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            handle(batch_df, f"batch-{writer_id}-{batch_id:010d}")

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), options
    )


def _get_writer_id(checkpoint: Folder) -> str:
    writer_dir = checkpoint / "writer"
    if not writer_dir.names():
        (writer_dir / uuid.uuid4().hex).create()
    return writer_dir.names()[0]

"""Replay a stored log as a stream, to reprocess history the way a live job would see it."""

from pyspark.sql import DataFrame

from stancetide.functions.times import utc_day
from stancetide.sources.folders import Folder

_ARRIVAL_DAY_COLUMN = "arrival_day"


class DailyReplay:
    """Replays the unmodified rows of a log as a stream, one UTC arrival day at a time.

    The log is partitioned by day in a single pass. Each day is then delivered by renaming its
    partition folder, so all of its files become visible to the stream at once.
    """

    def __init__(self, log_df: DataFrame, arrival_time_column: str, folder: Folder):
        self._schema = log_df.schema
        self._waiting = folder / "waiting"
        self._delivered = (folder / "delivered").create()
        dated_df = log_df.withColumn(_ARRIVAL_DAY_COLUMN, utc_day(arrival_time_column))
        dated_df.write.partitionBy(_ARRIVAL_DAY_COLUMN).parquet(
            self._waiting.path, compression="zstd"
        )

    def stream(self) -> DataFrame:
        """Read the delivered rows as a stream."""
        reader = self._delivered.spark.readStream.schema(self._schema)
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)

    def waiting_days(self) -> list[str]:
        """List the days not yet delivered, as YYYY-MM-DD, oldest first."""
        return [
            name.removeprefix(f"{_ARRIVAL_DAY_COLUMN}=")
            for name in self._waiting.names()
        ]

    def deliver(self, day: str) -> None:
        """Move the partition for `day` into the stream's source folder."""
        partition_name = f"{_ARRIVAL_DAY_COLUMN}={day}"
        (self._waiting / partition_name).move_to(self._delivered / partition_name)

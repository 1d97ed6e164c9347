"""Message topics backed by JSON Lines files or Kafka. Both return `ENVELOPE_SCHEMA` rows."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stancetide.sources.folders import Folder

KAFKA_SCHEME = "kafka://"

# Messages repeat field names and post content, so they compress well even at the fastest level.
# Gzip files are not splittable, so a large entry is written as multiple files.
_FILE_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 25_000,
}


class Topic(Protocol):
    """An append-only sequence of unkeyed messages."""

    def create(self) -> Self:
        """Ensure that the topic exists, preserving any existing messages."""

    def publish(self, messages: DataFrame, entry: str) -> bool:
        """Publish the `value` of each row. `entry` identifies this write across retries.

        Return whether the messages were sent.
        """

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest.

        A backlog is always read as one micro-batch. Topics are not ordered by event time, so
        reading only part of it would advance the watermark past the remaining messages.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as text files with one message per line. Publishing is idempotent per entry.

    Files are written with gzip, but uncompressed files can be read as well.
    Files have no broker offsets, so `msg_id` is null and `published_at` is the modification time.
    """

    folder: Folder

    def create(self) -> Self:
        """Create the directory if it does not exist."""
        self.folder.create()
        return self

    def publish(self, messages: DataFrame, entry: str) -> bool:
        """Publish the `value` of each row, unless this entry has already been published."""
        if (self.folder / entry).exists():
            return False
        lines = messages.select(F.col("value").cast("string"))
        self.folder.publish(entry, lines.write.options(**_FILE_WRITE_OPTIONS).text)
        return True

    def read(self) -> DataFrame:
        """Read all messages. A missing topic raises, so it is not mistaken for an empty one."""
        return self._load(self.folder.spark.read)

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest. The stream may start before the producer."""
        self.folder.create()
        return self._load(self.folder.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.folder.path, recursiveFileLookup=True).select(
            F.lit(None).cast("bigint").alias("msg_id"),
            F.col("_metadata.file_modification_time").alias("published_at"),
            F.col("value").cast("binary"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str

    def create(self) -> Self:
        """Do nothing, since Kafka topics are created by the broker or its administrator."""
        return self

    def publish(self, messages: DataFrame, entry: str) -> bool:
        """Publish the `value` of each row. Kafka does not deduplicate a retried entry."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("value").write.format("kafka").options(**options).mode(
            "append"
        ).save()
        return True

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, skipping any offsets that have expired."""
        return self._load(self.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        records = reader.format("kafka").options(**options).load()
        return records.select(
            F.col("offset").alias("msg_id"),
            F.col("timestamp").alias("published_at"),
            "value",
        )


def open_topic(spark: SparkSession, broker: str, name: str) -> Topic:
    """Open a topic at `kafka://host:port[,host:port]`, or in a subdirectory of a `broker` path."""
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, broker.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(Folder(spark, broker) / name)

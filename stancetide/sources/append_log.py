"""Append-only Parquet logs for quarantined records, change feeds and archives."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stancetide.schemas import conform
from stancetide.sources.folders import Folder, OwnFolder


def generate_entry_name() -> str:
    """Generate a unique entry name, for an append that is not a retry of an earlier one."""
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class AppendLog:
    """A folder of named entries. Appends are atomic and idempotent per entry name."""

    folder: Folder
    schema: StructType

    def has(self, entry_name: str) -> bool:
        """Return whether the entry has been written."""
        return (self.folder / entry_name).exists()

    def append(self, df: DataFrame, entry_name: str) -> OwnFolder | None:
        """Write `df` as a new entry and return its folder, or None if the entry already exists."""
        if self.has(entry_name):
            return None
        writer = conform(df, self.schema).write.option("compression", "zstd")
        return self.folder.publish(entry_name, writer.parquet)

    def read(self) -> DataFrame:
        """Read all existing entries."""
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.create().path)

    def stream(self) -> DataFrame:
        """Read all existing and future entries as a stream."""
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)

    def read_entry(self, *entry_names: str) -> DataFrame:
        """Read one or more entries by name."""
        paths = ((self.folder / entry_name).path for entry_name in entry_names)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

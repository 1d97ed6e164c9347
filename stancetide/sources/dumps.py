"""Dumps of fetched comments or posts, stored as JSON Lines and partitioned by UTC fetch date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancetide.functions.columns import evaluate_once
from stancetide.functions.payloads import decode_payload
from stancetide.functions.times import utc_day
from stancetide.schemas import BINARY, STRING, build_schema
from stancetide.sources.folders import Folder

CORRUPT_RECORD_SCHEMA = build_schema(file=STRING, value=BINARY, reason=STRING)

_DAY_COLUMN = "day"
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class DumpStore:
    """A dump of records with `schema`. Corrupt records are split out and do not fail the read."""

    folder: Folder
    schema: StructType

    def write(self, df: DataFrame) -> None:
        """Export records to the folder, which must not exist yet. Timestamps keep microseconds."""
        dated_df = df.select(
            *self.schema.names, utc_day("retrieved_at").alias(_DAY_COLUMN)
        )
        dated_df.write.partitionBy(_DAY_COLUMN).options(**_WRITE_OPTIONS).json(
            self.folder.path
        )

    def days(self) -> list[str]:
        """List the days that have a dump, as YYYY-MM-DD, oldest first."""
        return [name.removeprefix(f"{_DAY_COLUMN}=") for name in self.folder.names()]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the valid records fetched on the given days (all days by default)."""
        return self._split(self._lines(days))[0]

    def damaged(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the corrupt records: 'malformed', or 'incomplete' (no `id` or `retrieved_at`)."""
        return self._split(self._lines(days))[1]

    def stream(self) -> DataFrame:
        """Stream the valid records from all existing and future dump files."""
        return self._split(self._line_stream())[0]

    def damaged_stream(self) -> DataFrame:
        """Stream the corrupt records that `stream` excludes, so they can be quarantined."""
        return self._split(self._line_stream())[1]

    def _lines(self, days: Sequence[str] | None) -> DataFrame:
        folders = (
            [self.folder]
            if days is None
            else [self.folder / f"{_DAY_COLUMN}={day}" for day in days]
        )
        return self.folder.spark.read.text(
            [folder.path for folder in folders], recursiveFileLookup=True
        )

    def _line_stream(self) -> DataFrame:
        return self.folder.spark.readStream.text(
            self.folder.path, recursiveFileLookup=True
        )

    def _split(self, lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        record = F.col("fetched")
        reason = F.when(record.isNull(), "malformed").when(
            record["id"].isNull() | record["retrieved_at"].isNull(), "incomplete"
        )
        parsed_df = (
            lines_df.filter(F.trim("value") != "")
            .select(
                F.col("_metadata.file_path").alias("file"),
                F.col("value").cast("binary"),
            )
            .withColumn("fetched", evaluate_once(decode_payload("value", self.schema)))
            .withColumn("reason", reason)
        )
        valid_df = parsed_df.filter("reason IS NULL")
        corrupt_df = parsed_df.filter("reason IS NOT NULL")
        return valid_df.select("fetched.*"), corrupt_df.select(
            *CORRUPT_RECORD_SCHEMA.names
        )

"""Readers for the input tables, each stored as a Parquet file or directory under one data root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from stancetide import schemas
from stancetide.sources.folders import Folder

TABLE_SCHEMAS = {
    "raw_comments": schemas.RAW_COMMENT_SCHEMA,
    "raw_submissions": schemas.RAW_POST_SCHEMA,
    "comment_topic": schemas.ENVELOPE_SCHEMA,
    "stance_examples": schemas.STANCE_EXAMPLE_SCHEMA,
    "stance_lexicon": schemas.LEXICON_ENTRY_SCHEMA,
    "model_vocab": schemas.VOCABULARY_ENTRY_SCHEMA,
    "stance_transformer": schemas.build_schema(
        name=schemas.STRING, model=schemas.BINARY
    ),
    "stop_words": schemas.build_schema(word=schemas.STRING),
    "topic_keywords": schemas.build_schema(keyword=schemas.STRING),
    "watched_communities": schemas.build_schema(community=schemas.STRING),
}

# Unique keys for repartitioning tables whose rows all go straight into expensive text processing.
_REPARTITION_KEYS = {"comment_topic": "msg_id", "stance_examples": "example_id"}
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Maximum number of rows in a manually maintained list or a model vocabulary.
MAX_PARAMETER_ROWS = 250_000


def collect_parameter_rows(df: DataFrame, limit: int = MAX_PARAMETER_ROWS) -> list[Row]:
    """Collect a table that every task needs in full. Raise rather than truncate above `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"the parameter table {df.columns} has more than {limit} rows")
    return rows


def repartition_for_parallelism(df: DataFrame, location: Folder, key: str) -> DataFrame:
    """Repartition by a unique key if the table's files have fewer row groups than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_row_groups = max(
        location.file_count(), location.size() / _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, key) if estimated_row_groups < num_cores else df


@dataclass(frozen=True)
class TableReader:
    """Batch and streaming readers for the tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._spread(self._scan(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. Existing files form the first batch, and new files follow."""
        # The streaming file source only accepts a single file if its path is a glob pattern.
        pattern = self._location(f"{{{name}}}").path
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        return self._spread(reader.parquet(pattern), name)

    def word_list(self, name: str) -> tuple[str, ...]:
        """Return the distinct lowercased entries of a word list, sorted by code point."""
        return tuple(
            sorted(
                {word.lower() for (word,) in collect_parameter_rows(self.read(name))}
            )
        )

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return self._location(name).size()

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.data_dir) / f"{name}.parquet"

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._location(name).path
        )

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        if name not in _REPARTITION_KEYS:
            return df
        return repartition_for_parallelism(
            df, self._location(name), _REPARTITION_KEYS[name]
        )

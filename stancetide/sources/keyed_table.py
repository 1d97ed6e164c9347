"""Result tables that support upserts and expose one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stancetide.functions.times import utc_day
from stancetide.schemas import (
    BOOLEAN,
    HOURLY_KEY,
    HOURLY_STANCE_SCHEMA,
    INT,
    STRING,
    conform,
    build_schema,
)
from stancetide.sources.folders import Folder, OwnFolder
from stancetide.sources.key_filter import apply_bloom_filter

_NUM_HASH_BUCKETS = 4096

# Above this many buckets, pruning skips too little data, so a lookup also applies a Bloom filter.
_BUCKET_PRUNING_THRESHOLD = _NUM_HASH_BUCKETS // 16

_COMMITS_DIR = "commits"
_PARTITION_COLUMN = "part"
_BUCKET_COLUMN = "bucket"
_TOMBSTONE_COLUMN = "is_deleted"

# An older folder is compacted again only once the newer ones total this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class ResultTable(Protocol):
    """The interface a job requires of the table it maintains."""

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys matching `only`."""


class PartitionSpec(NamedTuple):
    """The storage layout: rows are partitioned by `part` and sorted by `bucket` within files."""

    part: Column
    bucket: Column


def partition_by_day(time_key: str) -> PartitionSpec:
    """Partition by UTC day, for tables where most changes affect recent data."""
    return PartitionSpec(F.unix_date(utc_day(time_key)), F.lit(0))


def bucket_by_hash(key: str) -> PartitionSpec:
    """Bucket by hash for pruning via Parquet statistics. Partitioning would create small files."""
    return PartitionSpec(F.lit(0), F.pmod(F.hash(key), F.lit(_NUM_HASH_BUCKETS)))


class KeyedTable:
    """A merge-on-read result table on plain Parquet, for a single writer and multiple readers.

    Each write atomically adds one folder containing only the changed rows, so its cost does not
    grow with the table. Reads return the latest row for each key. Rows are partitioned by day or
    bucketed by hash (of the first key column, unless `partition_spec` says otherwise), so lookups
    can skip most of the data:

        <folder>/commits=0000000000-0000000032/part=19800/part-....parquet

    Once enough folders accumulate, the newest are compacted into one that spans their commit range.
    Superseded folders written by this instance are deleted at the next compaction, by which time
    no reader should need them.
    """

    # Whether writes rebalance rows into a few evenly sized files. If not, they skip that shuffle.
    rebalanced = True

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        partition_spec: PartitionSpec | None = None,
        compact_after: int = 24,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.filing = partition_spec or bucket_by_hash(self.keys[0])
        self.compact_after = compact_after
        self._written: dict[range, OwnFolder] = {}

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""
        self.folder.create()
        return self

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        self._commit(conform(df, self.schema))

    def delete(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in `df`."""
        self._commit(self._markers(df))

    def merge(self, upserts: DataFrame, deletes: DataFrame) -> None:
        """Apply `upserts` and delete the keys in `deletes` in a single commit."""
        df = conform(upserts, self.schema)
        self._commit(df.unionByName(self._markers(deletes), allowMissingColumns=True))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        `only` limits the read to matching rows. It holds a subset of the key columns, which must
        include those used by the partition spec.
        """
        live_ranges = self._live()
        df = self._versions(live_ranges)
        if only is not None:
            partitions, buckets = only.agg(*map(F.collect_set, self.filing)).first()
            for name, values in (
                (_PARTITION_COLUMN, partitions),
                (_BUCKET_COLUMN, buckets),
            ):
                df = df.filter(f"{name} IN ({', '.join(map(str, values)) or 'NULL'})")
            if len(buckets) > _BUCKET_PRUNING_THRESHOLD:
                df = apply_bloom_filter(df, only)
            df = df.join(only.distinct(), only.columns, "semi")
        df = self._newest(df) if len(live_ranges) > 1 else df
        return df.filter(F.col(_TOMBSTONE_COLUMN).isNull()).select(*self.schema.names)

    def current(self, column: str) -> Column:
        """Return an aggregate expression for the latest value of `column` among a key's versions."""
        return F.max_by(column, F.substring_index(_COMMITS_DIR, "-", 1).cast("bigint"))

    def compact(self) -> None:
        """Compact the newer half of the folders, plus older ones unless they are much larger."""
        live_ranges = self._live()
        for commits in self._written.keys() - live_ranges:
            self._written.pop(commits).remove()
        if len(live_ranges) < 2:
            return
        sizes = [self._folder_of(commits).size() for commits in live_ranges]
        start_index = (len(live_ranges) - 1) // 2
        while (
            start_index
            and sum(sizes[start_index:])
            >= _COMPACTION_THRESHOLD * sizes[start_index - 1]
        ):
            start_index -= 1
        df = self._newest(self._versions(live_ranges[start_index:]))
        df = df if start_index else df.filter(F.col(_TOMBSTONE_COLUMN).isNull())
        self._reveal(
            self._draft(df), range(live_ranges[start_index].start, live_ranges[-1].stop)
        )

    def superseded(self) -> list[str]:
        """Return the paths that reads no longer use, which a retention policy can safely expire."""
        live_ranges = self._live()
        return [
            self._folder_of(commits).path
            for commits in self._stored()
            if commits not in live_ranges
        ]

    def _stored(self) -> list[range]:
        bounds = (
            name.removeprefix(f"{_COMMITS_DIR}=").split("-")
            for name in self.folder.names()
        )
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _live(self) -> list[range]:
        """Return the commit ranges that have not been superseded by compaction, oldest first."""
        live_ranges = []
        for commits in sorted(
            self._stored(), key=lambda commits: (commits.start, -commits.stop)
        ):
            if not live_ranges or commits.start >= live_ranges[-1].stop:
                live_ranges.append(commits)
        return live_ranges

    def _folder_of(self, commits: range) -> Folder:
        return self.folder / f"{_COMMITS_DIR}={commits[0]:010d}-{commits[-1]:010d}"

    def _versions(self, commit_ranges: Sequence[range]) -> DataFrame:
        metadata_fields = {
            _TOMBSTONE_COLUMN: BOOLEAN,
            _BUCKET_COLUMN: INT,
            _COMMITS_DIR: STRING,
            _PARTITION_COLUMN: INT,
        }
        schema = build_schema(self.schema, **metadata_fields)
        paths = [self._folder_of(commits).path for commits in commit_ranges] or [
            self.folder.path
        ]
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in (*self.schema.names, _TOMBSTONE_COLUMN)
            if name not in self.keys
        ]
        latest_values = [self.current(name).alias(name) for name in value_columns]
        return versions_df.groupBy(*self.keys).agg(*latest_values)

    def _markers(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN))

    def _commit(self, changes_df: DataFrame) -> None:
        """Commit changes. Empty batches are evaluated to update streaming state, then discarded."""
        staging_folder = self._draft(changes_df)
        if not staging_folder.names():
            staging_folder.remove()
            return
        live_ranges = self._live()
        commit_id = live_ranges[-1].stop if live_ranges else 0
        self._reveal(staging_folder, range(commit_id, commit_id + 1))
        if len(live_ranges) >= self.compact_after:
            self.compact()

    def _draft(self, df: DataFrame) -> OwnFolder:
        staging_folder = self.folder.draft()
        bucketed_df = df.withColumns(
            {_PARTITION_COLUMN: self.filing.part, _BUCKET_COLUMN: self.filing.bucket}
        )
        if self.rebalanced:
            bucketed_df = bucketed_df.hint(
                "rebalance", _PARTITION_COLUMN, _BUCKET_COLUMN
            )
        sorted_df = bucketed_df.sortWithinPartitions(
            _PARTITION_COLUMN, _BUCKET_COLUMN, *self.keys
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            staging_folder.path, compression="zstd"
        )
        return staging_folder

    def _reveal(self, staging_folder: OwnFolder, commits: range) -> None:
        self._written[commits] = staging_folder.move_to(self._folder_of(commits))


def open_hourly_table(folder: Folder) -> KeyedTable:
    """Open the table of hourly totals per subreddit and stance stored in `folder`."""
    return KeyedTable(
        folder, HOURLY_STANCE_SCHEMA, HOURLY_KEY, partition_by_day("date")
    )


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog result table backed by a store that upserts by primary key, e.g. Cassandra.

    The first key is the partition key and the others are clustering keys.
    """

    spark: SparkSession
    name: str
    schema: StructType = HOURLY_STANCE_SCHEMA
    keys: Sequence[str] = HOURLY_KEY
    provider: str = "cassandra"

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""
        partition_key, *clustering_keys = self.keys
        clustering = ",".join(f"{key}.asc" for key in clustering_keys)
        properties = (
            f"TBLPROPERTIES (clustering_key = '{clustering}')" if clustering else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING {self.provider} PARTITIONED BY ({partition_key}) {properties}",
            args={"name": self.name},
        )
        return self

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with unique keys, relying on the store to overwrite by primary key."""
        df.select(*self.spark.table(self.name).columns).write.insertInto(self.name)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys matching `only`."""
        df = self.spark.table(self.name)
        df = df if only is None else df.join(only, only.columns, "semi")
        return df.select(*self.schema.names)

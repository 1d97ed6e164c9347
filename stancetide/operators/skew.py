"""Salted many-to-one joins for skewed data, where one key (e.g. a pinned thread) may dominate."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is salted across several tasks.
HOT_KEY_ROWS = 100_000

# A hot key must also hold more than 1 / MAX_HOT_KEYS of all rows, which caps the number of hot keys.
# That cap makes them safe to collect to the driver and to broadcast.
MAX_HOT_KEYS = 10_000

# Salt buckets are this many times smaller than the hot key threshold, so hashing spreads them evenly.
_SPLITS_PER_PARTITION = 8

_ROW_COUNT_COLUMN = "key_rows"
_SALT_COLUMN = "key_slice"
_SALT_COUNT_COLUMN = "key_slices"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a join key, with the number of salt buckets for each in `slices`.

    Its joins salt the rows of hot keys and replicate the matching lookup row for each salt.
    Other keys join as usual. The counts only affect partitioning, never the result, so they can
    come from any table with the same key distribution as the rows being joined. The salt is a
    hash of the row, so it is deterministic across task retries. Skew from fully identical rows is
    left to adaptive query execution, which splits partitions by position.
    """

    key: str
    slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, row_count: int | None = None) -> Self:
        """Detect hot keys by counting rows per key, reading only the key column."""
        row_count = df.count() if row_count is None else row_count
        return cls.counted(
            df.groupBy(key).agg(F.count("*").alias(_ROW_COUNT_COLUMN)),
            key,
            _ROW_COUNT_COLUMN,
            row_count,
        )

    @classmethod
    def counted(
        cls, key_counts: DataFrame, key: str, count_column: str, row_count: int
    ) -> Self:
        """Detect hot keys from precomputed row counts per key."""
        threshold = max(HOT_KEY_ROWS, row_count / MAX_HOT_KEYS)
        if row_count <= threshold:
            return cls(key)
        num_salts = F.ceil(
            F.col(count_column) * _SPLITS_PER_PARTITION / threshold
        ).alias(_SALT_COUNT_COLUMN)
        hot_keys = (
            key_counts.filter(F.col(count_column) > int(threshold))
            .select(key, num_salts)
            .toArrow()
        )
        return cls(
            key,
            (
                key_counts.sparkSession.createDataFrame(hot_keys)
                if hot_keys.num_rows
                else None
            ),
        )

    @classmethod
    def of_each(cls, df: DataFrame, *keys: str) -> list[Self]:
        """Detect hot keys for each of several key columns of one DataFrame."""
        row_count = df.count()
        return [cls.of(df, key, row_count) for key in keys]

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of `split` and `copy`."""
        return [self.key] if self.slices is None else [self.key, _SALT_COLUMN]

    def lookup(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "left",
        by: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Join `df` to a `table` with one row per key, salting on a hash of the `by` columns."""
        return (
            self.split(df, by)
            .join(self.copy(table), self.join_columns, how)
            .drop(_SALT_COLUMN)
        )

    def lookup_shuffled(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "left",
        by: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Run `lookup` as a sort-merge join, for tables far larger in memory than on disk."""
        replicated = self.copy(table).hint("merge")
        return (
            self.split(df, by)
            .join(replicated, self.join_columns, how)
            .drop(_SALT_COLUMN)
        )

    def lookup_apart(self, df: DataFrame, table: DataFrame) -> DataFrame:
        """Run a left `lookup` without reshuffling a table that is already partitioned by the key.

        Hot keys are joined separately, so only their few lookup rows are moved.
        """
        if self.slices is None:
            return self.lookup(df, table)
        hot_keys = F.broadcast(self.slices)
        hot_df, hot_table = (
            side.join(hot_keys, self.key, "left_semi") for side in (df, table)
        )
        non_hot_joined = df.join(hot_keys, self.key, "left_anti").join(
            table, self.key, "left"
        )
        return non_hot_joined.unionByName(self.lookup(hot_df, hot_table))

    def split(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the `by` columns."""
        return self._with_slice(
            df, lambda num_salts: F.pmod(F.xxhash64(*by), num_salts)
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with_slice(
            table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )

    def _with_slice(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.slices is None:
            return df
        with_salt_counts = df.join(F.broadcast(self.slices), self.key, "left")
        return with_salt_counts.withColumn(
            _SALT_COLUMN, salt_fn(F.coalesce(_SALT_COUNT_COLUMN, F.lit(1)))
        ).drop(_SALT_COUNT_COLUMN)

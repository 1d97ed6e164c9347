"""Skew-safe lag over ordered groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.sources.scratch import materialize

# Maximum number of rows that a single window partition can safely hold.
ROWS_PER_WINDOW = 250_000

_RANGE_COLUMN = "row_range"


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, row_bound: int
) -> DataFrame:
    """Add `previous`: the last non-null `value` on an earlier row with the same key.

    This works as `lag` and, over the union of two tables, as an as-of join. `row_bound` is any
    upper bound on the rows per key; a low bound skips the skew check. If a key is too large for one
    task, all rows are range-partitioned and each range carries one value forward to later ranges.
    """
    if row_bound > ROWS_PER_WINDOW:
        df = df if df.is_cached else materialize(df)
        if (
            not df.groupBy(key)
            .count()
            .filter(F.col("count") > ROWS_PER_WINDOW)
            .isEmpty()
        ):
            return _with_previous_value_by_range(df, key, order_by, value)
    return df.withColumn("previous", _lag_ignore_nulls(value, [key], order_by))


def _with_previous_value_by_range(
    df: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sort_key = F.when(F.col(value).isNotNull(), F.struct(key, *order_by))
    # One row per range, so the size is bounded by the number of shuffle partitions.
    carryover = (
        partitioned.groupBy(_RANGE_COLUMN)
        .agg(F.max_by(F.struct(key, value), sort_key).alias("last"))
        .select(
            _RANGE_COLUMN,
            _lag_ignore_nulls("last", [], [_RANGE_COLUMN]).alias("inherited"),
        )
    )
    carried_value = F.when(
        F.col("inherited")[key].eqNullSafe(F.col(key)), F.col("inherited")[value]
    )
    return (
        partitioned.join(F.broadcast(carryover), _RANGE_COLUMN)
        .withColumn(
            "previous",
            F.coalesce(
                _lag_ignore_nulls(value, [_RANGE_COLUMN, key], order_by), carried_value
            ),
        )
        .drop(_RANGE_COLUMN, "inherited")
    )


def _lag_ignore_nulls(
    value: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

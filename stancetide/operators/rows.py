"""Deduplication and top-N selection per group. Map-side reduction keeps skewed groups safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import ColumnOrName


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by `order_by`. Tied rows must be duplicates."""
    return get_top_n_rows(df, 1, [F.desc(name) for name in order_by], per=[key]).drop(
        "rank"
    )


def latest_copies(fetched: DataFrame) -> DataFrame:
    """Deduplicate comments or posts by `id`, keeping the most recently fetched version."""
    return get_latest_per_key(fetched, "id", ["retrieved_at"])


def get_top_n_rows(
    df: DataFrame, limit: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, overall or per group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle (a partial `WindowGroupLimit`), so each task
    emits at most `limit` rows per group, regardless of the group's size.
    """
    if not per:
        df = df.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def argmax_name(name: ColumnOrName, metric: str) -> Column:
    """Return an aggregate for the `name` with the highest `metric`; ties go to the smallest name."""
    return F.min_by(name, F.struct(-F.col(metric), name))

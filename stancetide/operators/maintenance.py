"""Idempotent batch corrections to the stored hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancetide.schemas import HOURLY_KEY
from stancetide.sources.keyed_table import KeyedTable, ResultTable
from stancetide.sources.scratch import checkpoint

_KEY_COLUMNS = list(HOURLY_KEY)
_NEW_TO_STORED_COLUMNS = {"new_count": "comments_count", "new_ups": "total_ups"}


def compare_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Diff two tables by key, returning old and new values and the merge `action` to apply."""

    def nest_metrics(totals: DataFrame, alias: str) -> DataFrame:
        return totals.select(
            *_KEY_COLUMNS, F.struct("comments_count", "total_ups").alias(alias)
        )

    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old").eqNullSafe(F.col("new")), "keep")
        .otherwise("update")
    )
    return (
        nest_metrics(old_totals, "old")
        .join(nest_metrics(new_totals, "new"), _KEY_COLUMNS, "full")
        .select(
            *_KEY_COLUMNS,
            F.col("old.comments_count").alias("old_count"),
            F.col("old.total_ups").alias("old_ups"),
            F.col("new.comments_count").alias("new_count"),
            F.col("new.total_ups").alias("new_ups"),
            action.alias("action"),
        )
    )


def backfill(table: ResultTable, totals: DataFrame) -> DataFrame:
    """Upsert totals computed from dumps, and return the whole table with each row's `origin`."""
    totals = checkpoint(totals)
    table.create().upsert(totals)
    backfilled_keys = totals.select(*_KEY_COLUMNS, F.lit("backfill").alias("origin"))
    return (
        table.read()
        .join(backfilled_keys, _KEY_COLUMNS, "left")
        .fillna({"origin": "live"})
    )


def relabel(table: KeyedTable, totals: DataFrame) -> DataFrame:
    """Sync the table to a new model's totals, deleting stale rows, and return the diff."""
    changes = checkpoint(compare_totals(table.read(), totals))
    table.merge(
        upserts=_filter_upserts(changes).withColumnsRenamed(_NEW_TO_STORED_COLUMNS),
        deletes=changes.filter(F.col("action") == "delete"),
    )
    return changes


def repair(table: ResultTable, recomputed_totals: DataFrame) -> DataFrame:
    """Upsert only the recomputed rows that differ, and return them with their previous values."""
    recovered_count = F.col("new_count") - F.coalesce("old_count", F.lit(0))
    corrections = checkpoint(
        _filter_upserts(compare_totals(table.read(), recomputed_totals))
        .drop("action")
        .withColumn("recovered", recovered_count)
        .withColumnsRenamed(
            {
                "old_count": "stored_count",
                "old_ups": "stored_ups",
                **_NEW_TO_STORED_COLUMNS,
            }
        )
    )
    if not corrections.isEmpty():
        table.upsert(corrections)
    return corrections


def _filter_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("action").isin("insert", "update"))

"""Corpus table reader and column expressions shared by the operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancetide.functions.columns import evaluate_once
from stancetide.operators.skew import HotKeys
from stancetide.sources.folders import Folder
from stancetide.sources.tables import repartition_for_parallelism

# Repartition keys for the tables whose rows all feed directly into expensive text processing.
_REPARTITION_KEYS = {"documents": "doc_id", "pages": "page_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table at `<data_dir>/<name>.parquet`."""
    location = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    return (
        repartition_for_parallelism(df, location, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is reused or used in a loop."""
    return F.transform(F.array(value), func)[0]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would move the filter before a repartition."""
    flagged = df.select(
        F.struct("*").alias("row"), evaluate_once(condition).alias("passes")
    )
    return flagged.filter("passes").select("row.*")


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join a materialized `df` to `lookup_df` (few rows per key), salting hot keys with `by`."""
    return HotKeys.of(df, key).lookup_shuffled(df, lookup_df, how, by)

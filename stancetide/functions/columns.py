"""General-purpose column helpers."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive top-level expression so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline
    the output of a generator, and this generator yields exactly one row.
    """
    return F.explode(F.array(expression))


def nested_literal(value: list | dict, data_type: ArrayType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded by Catalyst."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: apply `sum_or_zero` to the rows that match `condition`."""
    return sum_or_zero(F.when(condition, as_column(value)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def bucket_label(value: ColumnOrName, lower_bounds: Sequence[int]) -> Column:
    """Return an integer's bucket label. Lower bounds 1, 2, 10 give '1', '2-9' and '10+'."""
    value = as_column(value)
    label = F.when(value >= lower_bounds[-1], f"{lower_bounds[-1]}+")
    for lower, next_lower in zip(lower_bounds, lower_bounds[1:]):
        upper = next_lower - 1
        label = label.when(
            value <= upper, str(lower) if lower == upper else f"{lower}-{upper}"
        )
    return label


def array_argmax(scores: ColumnOrName) -> Column:
    """Return the 0-based index of an array's maximum. Ties resolve to the first occurrence."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def name_at(index: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the name at a 0-based index, or null if the index is out of range."""
    return F.get(F.lit(list(names)), as_column(index))


def sum_vectors(vectors: Column, width: int) -> Column:
    """Sum an array of integer arrays element-wise. Return null if any of them is null."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), width)
    return F.aggregate(
        vectors, zeros, lambda acc, vec: F.zip_with(acc, vec, lambda a, b: a + b)
    )

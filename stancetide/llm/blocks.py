"""Helpers for applying Python functions to text columns in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stancetide.functions.ragged import BLOCK_BYTES, iter_blocks

BlockFunction = Callable[[pa.Array], pa.Array]


def map_blocks(
    values: Column,
    func_factory: Callable[[], BlockFunction],
    result_type: pa.DataType,
    size: int = BLOCK_BYTES,
) -> Column:
    """Map a column block by block, using a function that `func_factory` creates once per task."""

    @F.arrow_udf(from_arrow_type(result_type))
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_func = func_factory()
        for batch in batches:
            yield from map(block_func, iter_blocks(batch, size))
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

    return process_blocks(values)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns. Spark still evaluates the struct only once."""
    return df.withColumns({name: struct_col[name] for name in field_names})

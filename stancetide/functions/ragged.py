"""Vectorised helpers for Arrow list arrays inside Python workers."""

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits for the per-task LRU cache that reuses word results across Arrow batches. They cover the
# common words; caching the unbounded long tail would only use up worker memory. The length limit
# matters for scripts without spaces, where a single word can be an entire text.
WORD_CACHE_SIZE = 1 << 15
MAX_CACHED_WORD_LENGTH = 40

BLOCK_BYTES = 1 << 20

# Tokenized text uses many times the memory of raw text, so word-level code uses smaller blocks.
WORD_BLOCK_SIZE = 1 << 18


def vectorize_word_function(
    func: Callable[[str], object], result_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Vectorise a per-word function over an Arrow array, calling it once per distinct word."""
    cached_func = lru_cache(maxsize=WORD_CACHE_SIZE)(func)

    def apply(words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words)
        results = [
            cached_func(word) if len(word) <= MAX_CACHED_WORD_LENGTH else func(word)
            for word in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, result_type).take(encoded.indices)

    return apply


def vectorize_int_list_function(
    func: Callable[[str], list[int]],
) -> Callable[[pa.Array], pa.ListArray]:
    """Like `vectorize_word_function`, for int32 list results, which are cached as packed bytes.

    Caching them as Python lists would use ten times the memory per integer.
    """
    pack_words = vectorize_word_function(
        lambda word: array("i", func(word)).tobytes(), pa.binary()
    )

    def apply(words: pa.Array) -> pa.ListArray:
        _, offsets_buffer, data_buffer = pack_words(words).buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
            // pa.int32().byte_width
        )
        values = pa.array(np.frombuffer(data_buffer, np.int32, offsets[-1]))
        return build_list_array(values, offsets, nulls_like=words)

    return apply


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in `lists.flatten()`, followed by the final end offset."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)])


def build_list_array(
    values: pa.Array, offsets: np.ndarray, nulls_like: pa.Array
) -> pa.ListArray:
    """Build a list array from `values` and `offsets`, using the null mask of `nulls_like`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=nulls_like.is_null()
    )


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment between consecutive offsets."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[offsets])


def matrix_to_list_array(matrix: np.ndarray, nulls_like: pa.Array) -> pa.ListArray:
    """Convert each matrix row to a list of doubles, using the null mask of `nulls_like`."""
    num_rows, num_cols = matrix.shape
    return build_list_array(
        pa.array(matrix.ravel(), pa.float64()),
        np.arange(num_rows + 1) * num_cols,
        nulls_like,
    )


def slices[Rows: (pa.Array, pa.RecordBatch)](rows: Rows, size: int) -> Iterator[Rows]:
    """Yield consecutive slices of at most `size` rows."""
    return (rows.slice(offset, size) for offset in range(0, len(rows), size))


def iter_blocks(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield strings or lists in blocks of about `size` bytes or elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(lengths) - lengths) // size
    _, starts, counts = np.unique(block_ids, return_index=True, return_counts=True)
    return (values.slice(start, count) for start, count in zip(starts, counts))


def iter_word_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield a task's texts or token lists in small blocks, regardless of the Arrow batch size."""
    for batch in batches:
        yield from iter_blocks(batch, WORD_BLOCK_SIZE)
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()

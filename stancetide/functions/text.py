"""Tokenization, stop word removal and stemming."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stancetide.functions.columns import ColumnOrName
from stancetide.functions.porter import porter_stem
from stancetide.functions.ragged import (
    get_list_offsets,
    vectorize_word_function,
    build_list_array,
    iter_word_blocks,
)
from stancetide.schemas import STRING

# Matches alphanumeric runs joined by single hyphens. The quantifiers are possessive, so the JVM
# regex engine neither backtracks nor recurses, regardless of token length.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+"


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, in order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def remove_stop_words(words: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    stop_list = sorted({word.lower() for word in stop_words})
    return F.filter(words, lambda word: ~word.isin(stop_list))


def content_tokens(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Tokenize text and remove stop words."""
    return remove_stop_words(tokenize(text), stop_words)


@F.arrow_udf(STRING)
def stem(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem a column of single tokens."""
    stem_words = vectorize_word_function(porter_stem, pa.string())
    for words in batches:
        yield stem_words(words)


@F.arrow_udf(ArrayType(STRING))
def stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem each token in an array column. This needs no shuffle, so it also works on streams."""
    stem_words = vectorize_word_function(porter_stem, pa.string())
    for token_lists in iter_word_blocks(batches):
        yield build_list_array(
            stem_words(token_lists.flatten()),
            get_list_offsets(token_lists),
            nulls_like=token_lists,
        )


def distinct_stems(text: ColumnOrName, stop_words: Iterable[str]) -> Column:
    """Return the distinct stems of a text's tokens, excluding stop words."""
    return F.array_distinct(stems(content_tokens(text, stop_words)))

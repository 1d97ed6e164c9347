"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Documents and benchmark items are normalised to space-delimited words, with ASCII letters
lower-cased. Each word window (n-gram) of a benchmark item becomes a pattern in an automaton, which
scans each document once without a shuffle. Matches are mapped back to word positions, and then to
offsets in the original text.
"""

import math
import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stancetide.llm.blocks import with_struct_fields
from stancetide.llm.corpus import ascii_lower, sanitize_text
from stancetide.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum pattern bytes per automaton. Memory use per worker can be up to 50 times this size.
MAX_AUTOMATON_BYTES = 4 << 20

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = bytes(
    byte if re.match(_WORD_PATTERN, chr(byte)) else 32 for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `hit_spans` to every row.

    `benchmark` must have an `item_id` and the `item_columns`, such as a question and an answer. A
    window is `window_words` consecutive words from one of these columns, or the whole value if it
    is shorter. `n_hit` counts the words covered by any matching window. `item_ids` are the distinct
    ids of the matched items, as sorted strings. `hit_spans` are the maximal runs of matched words,
    as zero-based half-open ranges in words (`first_word`, `end_word`) and in code points of the
    text (`start`, `end`).

    Rows are scanned independently, so null and duplicate ids have no effect. Null texts and texts
    without words produce no words or windows. Items with a null id still match but are omitted from
    `item_ids`. If the windows exceed `automaton_bytes`, they are hash-partitioned across several
    automata, with one pass each; the result is the same.
    """
    windows = materialize(
        build_benchmark_windows(benchmark, item_columns, window_words)
    )
    total_bytes = windows.agg(
        F.sum(F.octet_length(F.concat_ws("", "pattern", "item_id")))
    ).first()[0]
    num_passes = math.ceil((total_bytes or 1) / automaton_bytes)
    bucket = F.pmod(F.xxhash64("pattern", "item_id"), F.lit(num_passes))

    previous_result = F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    for pass_index in range(num_passes):
        if pass_index:
            docs = materialize(docs)
            previous_result = F.struct(*_SCAN_RESULT_TYPE.names)
        automaton = _build_automaton(windows.where(bucket == pass_index).toArrow())
        scan_result = _scan(
            docs.sparkSession.sparkContext.broadcast(automaton), previous_result
        )
        docs = with_struct_fields(docs, scan_result, _SCAN_RESULT_TYPE.names)
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    rows = docs.select("text", F.struct("*").alias("row"))
    scanned = find_contamination(rows, benchmark, item_columns, window_words)
    return scanned.where("n_hit = 0").select("row.*")


def build_benchmark_windows(
    benchmark: DataFrame, item_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct pairs of normalised window (`pattern`) and `item_id`, cast to string."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    word_lists = [
        F.regexp_extract_all(ascii_lower(sanitize_text(name)), F.lit(_WORD_PATTERN), 0)
        for name in item_columns
    ]
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*word_lists)).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.concat_ws(
        " ", F.lit(""), F.slice("words", F.col("start"), window_words), F.lit("")
    )
    windows = items.withColumn("start", F.explode(starts))
    return windows.select(window.alias("pattern"), "item_id").distinct()


def _build_automaton(
    windows: pa.Table,
) -> tuple[ahocorasick.Automaton, list[list[str | None]]]:
    """Return an automaton yielding (pattern id, word count), and the item ids for each pattern."""
    patterns = windows.group_by("pattern").aggregate([("item_id", "list")])
    automaton = ahocorasick.Automaton()
    for pattern_id, pattern in enumerate(patterns["pattern"].to_pylist()):
        automaton.add_word(pattern, (pattern_id, pattern.count(" ") - 1))
    automaton.make_automaton()
    return automaton, patterns["item_id_list"].to_pylist()


def _scan(matcher: Broadcast, previous_result: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_for_windows(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        results = [
            _scan_text(text.as_py(), previous or {}, *matcher.value)
            for text, previous in zip(texts, previous_results.to_pylist())
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan_for_windows(sanitize_text(), previous_result)


def _scan_text(
    text: str, previous: dict, automaton: ahocorasick.Automaton, pattern_items: list
) -> dict:
    """Scan a text with one automaton and merge the matches with those of previous passes."""
    words = text.encode().translate(_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""]).decode()
    ranges = [
        (span["first_word"], span["end_word"]) for span in previous.get("hit_spans", ())
    ]
    pattern_ids, last_offset, end_word = set(), 0, 0
    for end_offset, (pattern_id, word_count) in (
        automaton.iter(normalised) if pattern_items else ()
    ):
        end_word += normalised.count(" ", last_offset, end_offset)
        last_offset = end_offset
        ranges.append((end_word - word_count, end_word))
        pattern_ids.add(pattern_id)

    spans = _merge_ranges(ranges)
    offsets = (
        [word.span() for word in re.finditer(_WORD_PATTERN, text)] if spans else []
    )
    item_ids = {
        item
        for pattern_id in pattern_ids
        for item in pattern_items[pattern_id]
        if item is not None
    }
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in spans),
        "item_ids": sorted(item_ids.union(previous.get("item_ids", ()))),
        "hit_spans": [
            (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
        ],
    }


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

"""Line-level deduplication of repeated runs of lines, using a suffix array over line ids.

A line that occurs once cannot be part of a repeat, so the suffix array covers only contiguous
sequences of repeated lines. Suffixes that begin with the same run are adjacent in the array: they
form an LCP (longest common prefix) interval whose minimum LCP is the run's full length. The
earliest suffix in an interval is the original and the rest are duplicates. Everything runs in the
JVM.

Lines are compared with surrounding whitespace trimmed. Blank lines are attached to the preceding
line: they are not numbered, and are kept or removed along with it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancetide.functions.columns import evaluate_once
from stancetide.llm.corpus import sanitize_text
from stancetide.llm.suffix_array import build_suffix_sort_keys, build_suffix_array
from stancetide.operators.skew import HotKeys
from stancetide.sources.scratch import materialize, materialize_and_count

# Boilerplate is often short, so runs of any length are deduplicated by default.
MIN_RUN_CHARS = 1

_LINE_BREAK_PATTERN = r"\n(?=[ \t\r]*+[^ \t\r\n])"
_WHITESPACE = " \t\r\n"
_DIGEST_BYTES = 16


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Find duplicate runs of lines that contain at least `min_chars` characters.

    Returns `doc_id`, `first_line` (zero-based), `n_lines`, and the run's first occurrence as
    `source_doc_id` and `source_line`. Runs may overlap, but none is contained in another.
    """
    return _find_duplicate_runs(docs, min_chars).selectExpr(
        "doc.doc_id",
        "line AS first_line",
        "n_lines",
        "source.doc.doc_id AS source_doc_id",
        "source.line AS source_line",
    )


def drop_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove duplicate runs from `text`, adding the original `n_lines` and the `n_removed` count.

    A line is removed if it belongs to a run of at least `min_chars` characters that also starts
    earlier, in the same document or in one with a smaller id. The first occurrence of a line is
    therefore always kept. Null ids sort last, and a hash of the text breaks ties between equal ids.
    Every row is returned; rows with the same id and text count as one document and get the same
    result. Texts with no lines removed are unchanged, including nulls, and texts with all lines
    removed become empty.

    By default every duplicate is removed, even a single "Thanks." or a closing brace. Increase
    `min_chars` to preserve such lines, for example in source code.
    """
    removal_range = F.struct(
        F.col("line").alias("start"), F.expr("int(line + n_lines)").alias("end")
    )
    removal_ranges = (
        _find_duplicate_runs(docs, min_chars)
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(removal_range)).alias("cuts"))
    )
    # A shuffle hash join avoids sorting the texts; the build side has only a few numbers per document.
    joined = docs.select(_document_key(), F.struct("*").alias("row")).join(
        materialize(removal_ranges).hint("shuffle_hash"), "doc", "left"
    )
    retained_slices = F.zip_with(
        F.array_prepend("cuts.end", 0),
        F.array_append("cuts.start", F.size("lines")),
        lambda start, end: F.slice(
            "lines", start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    joined = joined.withColumn("lines", _split_lines("row.text")).withColumn(
        "kept", F.flatten(retained_slices)
    )
    cleaned_row = (
        F.col("row")
        .withField("text", F.coalesce(F.array_join("kept", "\n"), "row.text"))
        .withField("n_lines", F.expr("if(row.text != '', size(lines), 0)"))
        .withField("n_removed", F.expr("coalesce(size(lines) - array_size(kept), 0)"))
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _document_key() -> Column:
    is_null_id = F.col("doc_id").isNull()
    text_hash = F.xxhash64("text")
    return F.struct(
        is_null_id.alias("unnamed"), "doc_id", text_hash.alias("text_hash")
    ).alias("doc")


def _split_lines(column: str) -> Column:
    return F.split(sanitize_text(column), _LINE_BREAK_PATTERN)


def _find_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the `doc`, first `line`, `n_lines` and `source` of each maximal duplicate run."""
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    symbols = materialize(_build_line_sequences(_find_repeated_lines(docs), min_chars))
    suffixes, suffix_count = materialize_and_count(
        symbols.join(build_suffix_sort_keys(symbols), "at")
    )
    position = F.struct("doc", "line")
    suffix_array = materialize(
        build_suffix_array(
            suffixes,
            F.min(position).alias("source"),
            F.min("least_lines").alias("least_lines"),
            F.min("most_lines").alias("most_lines"),
        )
    )
    hot_keys = HotKeys.counted(suffix_array, "key", "copies", suffix_count)
    longest_run = F.array_max(F.filter("runs", lambda run: run["source"] < position))
    duplicates = (
        hot_keys.lookup(
            suffixes,
            materialize(_collect_runs_by_suffix(suffix_array)),
            "inner",
            by=["at"],
        )
        .select("doc", "line", longest_run.alias("run"))
        .filter("run IS NOT NULL")
        .select("doc", "line", "run.*")
    )
    end = F.col("line") + F.col("n_lines")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = F.coalesce(F.max(end).over(preceding_window), F.lit(0))
    return duplicates.withColumn("is_maximal", end > max_preceding_end).filter(
        "is_maximal"
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the `doc`, `line`, `chars` and line id (`symbol`) of lines that occur more than once."""
    trimmed_line = F.btrim(F.col("raw"), F.lit(_WHITESPACE))
    digest = F.substring(F.unhex(F.sha2(trimmed_line, 256)), 1, _DIGEST_BYTES)
    lines, line_count = materialize_and_count(
        docs.select(evaluate_once(_document_key()).alias("doc"), "text")
        .select("doc", F.posexplode(_split_lines("text")).alias("line", "raw"))
        .filter(trimmed_line != "")
        .select(
            "doc", "line", F.length(trimmed_line).alias("chars"), digest.alias("digest")
        )
    )
    line_ids = materialize(
        lines.groupBy("digest")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .withColumn("symbol", F.monotonically_increasing_id())
    )
    hot_keys = HotKeys.counted(line_ids, "digest", "copies", line_count)
    lines_with_ids = hot_keys.lookup(lines, line_ids, "inner", by=["doc", "line"])
    return (
        lines_with_ids.select("doc", "line", "chars", "symbol")
        .repartition("doc")
        .distinct()
    )


def _build_line_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive repeated lines into the input sequences of the suffix array.

    A run starting at a given line needs `least_lines` lines to reach `min_chars`. Runs longer than
    `most_lines` reach it even without their first line, so the next line's runs cover the rest.
    """
    doc_window = Window.partitionBy("doc").orderBy("line")
    lines = lines.withColumns(
        {
            "stretch": F.col("line") - F.row_number().over(doc_window),
            "offset": F.sum("chars").over(doc_window) - F.col("chars"),
        }
    )
    sequence_window = Window.partitionBy("doc", "stretch").orderBy("offset")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_chars = F.max(F.col("offset") + F.col("chars")).over(full_window) - F.col(
        "offset"
    )
    required_lines = F.count("*").over(sequence_window.rangeBetween(0, min_chars - 1))
    lines = lines.withColumns(
        {
            "remaining": F.max("line").over(full_window) - F.col("line") + 1,
            "least_lines": required_lines + (remaining_chars < min_chars).cast("int"),
        }
    )
    max_lines = F.greatest("least_lines", F.lead("least_lines").over(sequence_window))
    return (
        lines.withColumn("most_lines", max_lines)
        .sortWithinPartitions("doc", "stretch", "offset")
        .withColumn("at", F.monotonically_increasing_id())
        .drop("chars", "stretch", "offset")
    )


def _collect_runs_by_suffix(suffix_array: DataFrame) -> DataFrame:
    """Collect the `runs` starting at each suffix `key`, with their `n_lines` and earliest `source`.

    There is one run per LCP interval containing the suffix, so at most one per required character.
    """
    members, member_count = materialize_and_count(_assign_lcp_intervals(suffix_array))
    run = F.struct(
        F.min("shared").alias("n_lines"), F.min("source").alias("source")
    ).alias("run")
    intervals = materialize(
        members.groupBy("interval").agg(run, F.count("*").alias("size"))
    )
    hot_keys = HotKeys.counted(intervals, "interval", "size", member_count)
    joined = hot_keys.lookup(members, intervals, "inner", by=["key"])
    return joined.groupBy("key").agg(F.collect_set("run").alias("runs"))


def _assign_lcp_intervals(suffix_array: DataFrame) -> DataFrame:
    """Assign each suffix an LCP `interval` at each depth, identified by its start position.

    An interval continues while the LCP is at least its depth. Each block of the suffix array is
    scanned independently and carries over the interval left open by the preceding blocks.
    """
    continues_interval = F.col("lcp") >= F.col("depth")
    suffix_depths = (
        suffix_array.filter("least_lines <= remaining")
        .withColumn("depth", F.explode(F.sequence("least_lines", "most_lines")))
        .withColumn("opens", F.when(~continues_interval, F.col("place")))
    )
    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_intervals = materialize(
        suffix_depths.groupBy("depth", "block")
        .agg(F.max("opens").alias("opens"))
        .select(
            "depth", "block", F.max("opens").over(preceding_window).alias("left_open")
        )
    )
    block_window = Window.partitionBy("depth", "block").orderBy("place")
    start = F.coalesce(F.max("opens").over(block_window), "left_open")
    return suffix_depths.join(open_intervals, ["depth", "block"]).select(
        "key",
        "source",
        F.struct(start.alias("start"), "depth").alias("interval"),
        F.when(continues_interval, F.col("lcp"))
        .otherwise(F.col("remaining"))
        .alias("shared"),
    )
